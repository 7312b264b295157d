"""Extract news from search service responses. Rows with the same ``response_id`` are duplicates.

Rows are projected to the required columns before deduplication, so content blocks are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import (
    UPDATE,
    TextSelector,
    block_values,
    call_failed,
    distinct_block_values,
    first_text,
    last_text,
    outcome,
)
from newsledger.functions.images import change_rows, image
from newsledger.functions.times import iso_text
from newsledger.operators.skew import get_latest_per_key
from newsledger.schemas import ID, NEWS, NEWS_UPDATED

ANSWER_ORDER = ("finished_at", "response_id")
RUN_ITEM_KEY = ("run_id", ID)
MAX_ATTEMPTS = 3
STATUS_KEY_PREFIX = "processed_feature_"


def judged(responses: DataFrame, text_selector: TextSelector = first_text) -> DataFrame:
    """Add each response's ``text``, its ``outcome``, and the flags ``accepted`` and ``failed``."""
    with_outcome = responses.withColumn("text", text_selector()).withColumn(
        "outcome", outcome(F.col("text"))
    )
    return with_outcome.withColumns(
        {"accepted": F.col("outcome") == UPDATE, "failed": call_failed()}
    )


def accepted(responses: DataFrame) -> DataFrame:
    """Return the responses that contain news, with the extracted ``text``."""
    # explode() evaluates the text once; a plain column would be re-evaluated by each predicate in the filter.
    with_text = responses.where(~call_failed()).withColumn(
        "text", F.explode(F.array(first_text()))
    )
    return with_text.where(outcome(F.col("text")) == UPDATE)


def get_latest_news(responses: DataFrame, keys: Sequence[str] = (ID,)) -> DataFrame:
    """Return the ``text`` and ``finished_at`` of the latest accepted response for each key."""
    return get_latest_per_key(
        accepted(responses).select(*keys, "text", *ANSWER_ORDER), keys, ANSWER_ORDER
    )


def build_news_updates(
    features: DataFrame, news: DataFrame, written_at: Column
) -> DataFrame:
    """Build preimage and postimage rows for features updated with ``text`` from ``news``, which has one row per id."""
    postimage = image(**{NEWS: F.col("text"), NEWS_UPDATED: written_at})
    return features.join(news, ID).select(ID, change_rows(image(), postimage))


def extract_response_texts(responses: DataFrame) -> DataFrame:
    """Return each response's first and last text, text block count and distinct source count."""
    return responses.select(
        "response_id",
        first_text().alias("first_text"),
        last_text().alias("last_text"),
        length_or_zero(block_values("text")).alias("text_blocks"),
        length_or_zero(distinct_block_values("url")).alias("source_count"),
    ).distinct()


def length_or_zero(values: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def classify(responses: DataFrame) -> DataFrame:
    """Return each distinct response with its outcome."""
    return (
        judged(responses)
        .select("response_id", *RUN_ITEM_KEY, "outcome", "accepted")
        .distinct()
    )


def attempt_precedence() -> list[Column | str]:
    """Return sort columns that rank the latest successful attempt highest, or the latest attempt if all failed."""
    return [(~call_failed()).alias("good"), "attempt", *ANSWER_ORDER]


def select_final_answers(
    answers: DataFrame, text_selector: TextSelector = first_text
) -> DataFrame:
    """Return each item's final answer: attempt, response_id, finished_at, failure flag and news ``text``."""
    answer = F.struct(
        "attempt",
        *ANSWER_ORDER,
        "failed",
        F.when(F.col("accepted"), F.col("text")).alias("text")
    )
    final_answer = F.max_by(answer, F.struct(*attempt_precedence())).alias("answer")
    return (
        judged(answers, text_selector)
        .groupBy(*RUN_ITEM_KEY)
        .agg(final_answer)
        .select(*RUN_ITEM_KEY, "answer.*")
    )


def build_status_records(responses: DataFrame) -> DataFrame:
    """Build a status record for each feature in each run from its latest response."""
    latest = F.max_by(
        F.struct("accepted", "finished_at"), F.struct(*ANSWER_ORDER)
    ).alias("last")
    latest_responses = (
        judged(responses)
        .groupBy(*RUN_ITEM_KEY)
        .agg(latest)
        .select(*RUN_ITEM_KEY, "last.*")
    )
    return as_status_records(latest_responses, F.col("accepted"))


def as_status_records(final_answers: DataFrame, updated: Column) -> DataFrame:
    """Convert each item's final answer to a status record."""
    timestamp = iso_text(F.col("finished_at")).alias("timestamp")
    return final_answers.select(
        *RUN_ITEM_KEY,
        F.lit(True).alias("processed"),
        updated.alias("updated"),
        timestamp
    )


def status_key() -> Column:
    """Return the key that downstream tasks use to look up a feature's status record."""
    return F.concat(F.lit(STATUS_KEY_PREFIX), F.col(ID).cast("string")).alias(
        "status_key"
    )


def failed_items(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the items whose calls in a run all failed, with a ``next_step`` of 'retry' or 'give_up'."""
    failed_calls = (
        responses.select(*RUN_ITEM_KEY, *ANSWER_ORDER, "error_message")
        .where(call_failed())
        .distinct()
    )
    failures = failed_calls.groupBy(*RUN_ITEM_KEY).agg(
        F.count("*").alias("attempts"),
        F.max_by("error_message", F.struct(*ANSWER_ORDER)).alias("last_error"),
        F.max("finished_at").alias("last_failed_at"),
    )
    successful_items = responses.where(~call_failed()).select(*RUN_ITEM_KEY).distinct()
    next_step = F.when(F.col("attempts") < max_attempts, "retry").otherwise("give_up")
    return failures.join(successful_items, list(RUN_ITEM_KEY), "left_anti").withColumn(
        "next_step", next_step
    )
