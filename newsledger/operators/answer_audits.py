"""Audit search service answers for misclassification, redundant calls and provenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import (
    ERROR_MARKER,
    NO_NEWS_MARKER,
    call_failed,
    distinct_block_values,
    is_void,
    last_text,
)
from newsledger.functions.text import host_name, wording
from newsledger.operators.feed import get_current_snapshot
from newsledger.operators.responses import ANSWER_ORDER, RUN_ITEM_KEY, accepted, judged
from newsledger.operators.run_reports import USAGE_FIELDS, usage
from newsledger.operators.skew import Sample, salted_lookup_join
from newsledger.schemas import COMMIT_TIMESTAMP, ID, NEWS

_BEFORE_NEWS = "preamble_before_news"


def find_misclassified_answers(
    responses: DataFrame, min_features: int = 5
) -> DataFrame:
    """Find answers likely misclassified by literal marker matching, which only checks the first text block.

    False positives: 'void_text' has no content, 'marker_variant' has the no-news marker with different case or
    spacing, and 'preamble' has the marker in its last block. In 'preamble_before_news', the real answer follows
    boilerplate: text that precedes another block for most of its ids, and for at least ``min_features`` of them.
    False negatives: 'quoted_error' contains the error marker but does not start with it.
    """

    def has_no_news_marker(text: Column) -> Column:
        return wording(text).contains(wording(F.lit(NO_NEWS_MARKER)))

    first = F.col("text")
    last = F.col("last_text")
    is_accepted = F.col("accepted")
    finding = (
        F.when(is_accepted & is_void(first), "void_text")
        .when(is_accepted & has_no_news_marker(first), "marker_variant")
        .when(
            is_accepted & (first != last),
            F.when(has_no_news_marker(last), "preamble").otherwise(_BEFORE_NEWS),
        )
        .when(
            (F.col("outcome") == "error_text") & ~first.startswith(ERROR_MARKER),
            "quoted_error",
        )
    )
    answers = judged(responses.where(~call_failed())).withColumn(
        "last_text", last_text()
    )
    # The explode blocks predicate pushdown, which would otherwise repeat the text extraction for every condition.
    flagged = answers.withColumn("finding", F.explode(F.array(finding))).dropna(
        subset="finding"
    )
    candidates = flagged.select(
        "response_id", *RUN_ITEM_KEY, "finding", first.alias("first_text"), last
    )
    joined = salted_lookup_join(
        candidates,
        _find_boilerplate_preambles(responses, min_features),
        "first_text",
        ["response_id"],
    )
    return (
        joined.where((F.col("finding") != _BEFORE_NEWS) | F.col("is_stock"))
        .select(*candidates.columns)
        .distinct()
    )


def _find_boilerplate_preambles(responses: DataFrame, min_features: int) -> DataFrame:
    has_later_text = (F.col("text") != last_text()).alias("followed")
    answers = (
        accepted(responses)
        .select(F.col("text").alias("first_text"), ID, has_later_text)
        .distinct()
    )
    counts = answers.groupBy("first_text").agg(
        F.count_if("followed").alias("followed"), F.count("*").alias("seen")
    )
    boilerplate = counts.where(
        (F.col("followed") >= min_features) & (2 * F.col("followed") > F.col("seen"))
    )
    return boilerplate.select("first_text", F.lit(True).alias("is_stock"))


def trace_news_provenance(
    feed: DataFrame, responses: DataFrame, initial_load: DataFrame
) -> DataFrame:
    """Return the origin of each current feature's news: 'search', 'first_load' or 'untraced'.

    News is attributed to the latest accepted response with the same text that finished at or before the commit.
    """
    snapshot = get_current_snapshot(feed, (ID, NEWS, COMMIT_TIMESTAMP)).drop(
        "last_version"
    )
    urls = F.array_join(F.sort_array(distinct_block_values("url")), " ").alias(
        "source_urls"
    )
    answers = accepted(responses).select(
        ID, "text", F.struct(*ANSWER_ORDER, "run_id", urls).alias("call")
    )
    joined = salted_lookup_join(
        answers, snapshot, ID, ["call"], "right", Sample.of(responses)
    )
    is_source = (F.col("text") == F.col(NEWS)) & (
        F.col("call.finished_at") <= F.col(COMMIT_TIMESTAMP)
    )
    traced = joined.groupBy(ID, NEWS).agg(
        F.max(F.when(is_source, F.col("call"))).alias("call")
    )
    initial_news = initial_load.select(ID, F.struct(NEWS).alias("loaded")).distinct()
    origin = F.when(F.col("call").isNotNull(), "search").when(
        F.col("loaded") == F.struct(NEWS), "first_load"
    )
    return traced.join(initial_news, ID, "left").select(
        ID,
        NEWS,
        origin.otherwise("untraced").alias("origin"),
        "call.response_id",
        "call.run_id",
        "call.source_urls",
    )


def find_boilerplate_answers(responses: DataFrame, min_features: int = 5) -> DataFrame:
    """Find likely boilerplate: accepted texts returned for at least ``min_features`` distinct ids."""
    answers = (
        accepted(responses).select("response_id", ID, "finished_at", "text").distinct()
    )
    text_stats = answers.groupBy(F.col("text").alias("answer_text")).agg(
        F.count_distinct(ID).alias("feature_count"),
        F.count("*").alias("answer_count"),
        F.min("finished_at").alias("first_seen_at"),
        F.max("finished_at").alias("last_seen_at"),
    )
    return text_stats.where(F.col("feature_count") >= min_features)


def repeated_calls(responses: DataFrame) -> DataFrame:
    """Return the count and cost of calls started after the first successful response, per run and id."""
    item_key = F.struct(*RUN_ITEM_KEY).alias("item")
    first_answer = F.min(
        F.when(~call_failed(), F.struct("finished_at", "response_id"))
    ).alias("answer")
    items = responses.groupBy(item_key).agg(
        first_answer, F.max("requested_at").alias("last_request")
    )
    repeated_items = items.where("last_request > answer.finished_at")

    calls = responses.select(item_key, "response_id", "requested_at", *usage())
    joined = salted_lookup_join(
        calls, repeated_items, "item", ["response_id"], "inner", Sample.of(calls)
    )
    redundant_calls = joined.where(
        "requested_at > answer.finished_at AND response_id <> answer.response_id"
    ).distinct()
    costs = redundant_calls.groupBy("item").agg(
        F.min("answer.finished_at").alias("answered_at"),
        F.count("*").alias("repeated_calls"),
        *(F.sum(name).alias(name) for name in USAGE_FIELDS),
    )
    return costs.select("item.*", "answered_at", "repeated_calls", *USAGE_FIELDS)


def summarize_cited_sources(responses: DataFrame) -> DataFrame:
    """Count distinct cited pages, total citations and citations in accepted answers for each site."""
    cited_url = F.explode(distinct_block_values("url")).alias("url")
    citations = (
        judged(responses).select("response_id", "accepted", cited_url).distinct()
    )
    page_stats = citations.groupBy("url").agg(
        F.count("*").alias("all"), F.count_if("accepted").alias("with_news")
    )
    site_stats = page_stats.groupBy(
        F.coalesce(host_name(F.col("url")), F.lit("unknown")).alias("site")
    ).agg(
        F.count("*").alias("page_count"),
        F.sum("all").alias("citations"),
        F.sum("with_news").alias("news_citations"),
    )
    return site_stats.withColumn(
        "news_share", F.col("news_citations") / F.col("citations")
    )
