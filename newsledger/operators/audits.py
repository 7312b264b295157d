"""Reconciliation checks that detect data loss between logs and tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.images import differing_columns, image
from newsledger.functions.times import seconds, time_bucket, timestamp_literal
from newsledger.limits import Limits
from newsledger.operators.calendars import build_run_timeline
from newsledger.operators.feed import (
    EVENT_TYPES,
    events,
    is_change_type,
    get_current_snapshot,
)
from newsledger.operators.items import deduplicate_features
from newsledger.operators.ordered import OrderedGroups, Lag
from newsledger.operators.responses import accepted, get_latest_news
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    CHANGE_KEY,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    ID,
    INSERT,
    IS_CURRENT,
    NEWS,
    NEWS_UPDATED,
    POSTIMAGE,
    PREIMAGE,
    COMMIT_VERSION,
)


def find_feed_gaps(feed: DataFrame) -> DataFrame:
    """Detect missing change feed records. Returns one row per id, version and finding, or none for a complete feed."""

    def select_image(fallback_type: str, preferred_type: str) -> Column:
        return F.max_by(
            image(),
            F.when(is_change_type(preferred_type), 2).when(
                is_change_type(fallback_type), 1
            ),
        )

    changes = feed.where(is_change_type(*EVENT_TYPES, PREIMAGE))
    by_version = OrderedGroups(Sample.of(changes), [COMMIT_VERSION], key=ID)
    versions = by_version.ties(changes).agg(
        select_image(DELETE, PREIMAGE).alias("before"),
        select_image(INSERT, POSTIMAGE).alias("after"),
        *(
            F.bool_or(is_change_type(change_type)).alias(change_type)
            for change_type in (INSERT, PREIMAGE, POSTIMAGE)
        ),
    )
    with_previous = by_version.scan(versions, previous=Lag(F.struct("after")))
    before = F.col("before")
    previous = F.col("previous.after")
    checks = {
        "lone_preimage": F.col(PREIMAGE) & ~F.col(POSTIMAGE),
        "lone_postimage": F.col(POSTIMAGE) & ~F.col(PREIMAGE),
        "missing_insert": before.isNotNull() & previous.isNull(),
        "missing_delete": F.col(INSERT) & previous.isNotNull() & before.isNull(),
        "image_mismatch": before != previous,
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return with_previous.select(ID, COMMIT_VERSION, finding.alias("finding")).where(
        F.col("finding").isNotNull()
    )


def find_source_drift(features: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ids whose current history rows differ from the source table, with the type of mismatch."""
    current = (
        history.where(IS_CURRENT)
        .groupBy(ID)
        .agg(F.count("*").alias("current_rows"), F.any_value(image()).alias("stored"))
    )
    joined = (
        deduplicate_features(features)
        .select(ID, image().alias("source"))
        .join(current, ID, "full")
    )
    source, stored = F.col("source"), F.col("stored")
    finding = (
        F.when(source.isNull(), "not_in_source")
        .when(stored.isNull(), "no_current_row")
        .when(F.col("current_rows") > 1, "many_current_rows")
        .when(source != stored, "values_differ")
    )
    return joined.where(finding.isNotNull()).select(
        ID,
        finding.alias("finding"),
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        F.when(finding == "values_differ", differing_columns(source, stored)).alias(
            "differing_columns"
        ),
    )


def verify_news_updates(responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the current row of each feature that received news, and whether it matches the latest accepted text."""
    columns = (ID, "core_feature", NEWS, NEWS_UPDATED)
    joined = get_current_snapshot(feed, columns).join(get_latest_news(responses), ID)
    return joined.select(
        *columns, F.col(NEWS).eqNullSafe(F.col("text")).alias("confirmed")
    )


def find_lost_updates(
    responses: DataFrame, feed: DataFrame, within_seconds: int = Limits.item_seconds
) -> DataFrame:
    """Find accepted responses whose text was not committed for their id in the following ``within_seconds``.

    Timestamps are bucketed by that interval, so only the last commit in the response's bucket and the first
    commit in the next need to be checked. Each response therefore joins to at most one row, no matter how
    often the same text was committed for its id.
    """

    def bucket(time_col: str) -> Column:
        return time_bucket(F.col(time_col), within_seconds)

    commits = feed.where(is_change_type(POSTIMAGE)).select(
        ID,
        F.col(NEWS).alias("text"),
        COMMIT_TIMESTAMP,
        F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"),
    )
    buckets = commits.groupBy(
        ID, "text", (bucket(COMMIT_TIMESTAMP) - F.col("ahead")).alias("cell")
    ).agg(
        F.max(F.when(F.col("ahead") == 0, F.col(COMMIT_TIMESTAMP))).alias("last_here"),
        F.min(F.when(F.col("ahead") == 1, F.col(COMMIT_TIMESTAMP))).alias(
            "first_ahead"
        ),
    )
    answers = (
        accepted(responses)
        .select("response_id", "run_id", ID, "finished_at", "text")
        .distinct()
    )
    joined = answers.withColumn("cell", bucket("finished_at")).join(
        buckets, [ID, "text", "cell"], "left"
    )
    finished_at = F.col("finished_at")
    is_committed = (F.col("last_here") >= finished_at) | (
        F.col("first_ahead") <= finished_at + seconds(within_seconds)
    )
    return joined.where(~is_committed.eqNullSafe(True)).select(
        "response_id", "run_id", ID, "finished_at", F.col("text").alias("lost_news")
    )


def find_coverage_gaps(
    runs: DataFrame, feed: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find the ids that existed at the start of each run but were not queried in that run.

    Events and calls are aggregated by id and the first run they are visible to. That state stays valid until the
    id's next such run, so only the gaps are generated, avoiding a cross join of runs and ids.
    """
    timeline = build_run_timeline(runs)
    changes = events(feed.select(*CHANGE_KEY, COMMIT_TIMESTAMP)).select(
        ID,
        F.col(COMMIT_TIMESTAMP).alias("known_from"),
        F.col(COMMIT_VERSION).alias("version"),
        F.when(F.col(CHANGE_TYPE) != DELETE, F.col(COMMIT_VERSION)).alias(
            "live_version"
        ),
    )
    after_request = F.col("requested_at") + F.lit(timedelta.resolution)
    calls = responses.select(
        ID,
        after_request.alias("known_from"),
        F.col("requested_at").alias("last_asked_at"),
    )
    activity = _with_next_run(
        changes.unionByName(calls, allowMissingColumns=True), timeline
    )
    queried = responses.join(timeline, "run_id").select(
        ID, "slot", "last_slot", F.lit(1).alias("asked")
    )

    state_cols = ("version", "live_version", "last_asked_at")
    per_run = (
        activity.unionByName(queried, allowMissingColumns=True)
        .groupBy(ID, "slot", "last_slot")
        .agg(*(F.max(name).alias(name) for name in (*state_cols, "asked")))
    )
    run_window = Window.partitionBy(ID).orderBy("slot")
    gap_ranges = per_run.select(
        ID,
        *(F.max(name).over(run_window).alias(name) for name in state_cols),
        (F.col("slot") + F.coalesce("asked", F.lit(0))).alias("first"),
        F.coalesce(F.lead("slot").over(run_window) - 1, "last_slot").alias("last"),
    ).where("version = live_version AND first <= last")
    gaps = gap_ranges.select(
        ID, "last_asked_at", F.explode(F.sequence("first", "last")).alias("slot")
    )
    return gaps.join(timeline, "slot").select("run_id", ID, "last_asked_at")


def _with_next_run(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the slot of the first run that starts at or after ``known_from``, using the date as the join key."""
    known_from = F.col("known_from")
    started_at = F.col("started_at")
    prev_start = F.col("previous_time")
    days = F.sequence(
        F.coalesce(prev_start, started_at).cast("date"), started_at.cast("date")
    )
    first_start = timeline.agg(F.min(started_at)).first()[0]
    with_day = df.withColumn(
        "day", F.greatest(known_from, timestamp_literal(first_start)).cast("date")
    )
    candidates = with_day.join(timeline.withColumn("day", F.explode(days)), "day")
    matched = candidates.where(
        (known_from <= started_at) & (prev_start.isNull() | (known_from > prev_start))
    )
    return matched.select(*df.columns, "slot", "last_slot")
