"""Inspect the source table using its commit log and change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.functions.times import timestamp_literal
from newsledger.operators.feed import (
    EVENT_TYPES,
    change_count,
    is_change_type,
    get_current_snapshot,
    filter_versions_after,
)
from newsledger.operators.ordered import with_row_number
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    CHANGE_KEY,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    ID,
    INSERT,
    NEWS_UPDATED,
    POSTIMAGE,
    COMMIT_VERSION,
)

NOTHING_PROCESSED = -1
# Operations that modify rows, so their commits should appear in the change feed.
WRITE_OPERATIONS = ("WRITE", "UPDATE", "MERGE", "DELETE")


def latest_version(commits: DataFrame, before: datetime | None = None) -> int | None:
    """Return the latest commit version, optionally ``before`` a timestamp, or None if there is none."""
    if before is not None:
        commits = commits.where(F.col("committed_at") < timestamp_literal(before))
    return commits.agg(F.max("commit_version")).first()[0]


def table_as_of(commits: DataFrame, feed: DataFrame, before: datetime) -> DataFrame:
    """Return the snapshot at the last version committed ``before`` a timestamp; empty if there is none."""
    version = latest_version(commits, before)
    return get_current_snapshot(
        feed.limit(0) if version is None else filter_versions_after(feed, None, version)
    )


def find_commit_log_mismatches(commits: DataFrame, feed: DataFrame) -> DataFrame:
    """Return versions where the commit log and the feed disagree, including versions missing from the feed."""
    feed_versions = feed.groupBy(F.col(COMMIT_VERSION).alias("commit_version")).agg(
        F.min(COMMIT_TIMESTAMP).alias("first_feed_time"),
        F.max(COMMIT_TIMESTAMP).alias("last_feed_time"),
    )
    committed_at = F.col("committed_at")
    min_feed_time = F.col("first_feed_time")
    max_feed_time = F.col("last_feed_time")
    mismatch_type = (
        F.when(committed_at.isNull(), "not_in_log")
        .when(
            min_feed_time.isNull() & F.col("operation").isin(*WRITE_OPERATIONS),
            "not_in_feed",
        )
        .when(
            (min_feed_time != committed_at) | (max_feed_time != committed_at),
            "times_differ",
        )
    )
    return (
        commits.join(feed_versions, "commit_version", "full")
        .where(mismatch_type.isNotNull())
        .select(
            "commit_version",
            mismatch_type.alias("finding"),
            "operation",
            committed_at,
            min_feed_time,
            max_feed_time,
        )
    )


def commit_history(commits: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the commits, newest first, with their inserted, updated and deleted row counts."""
    change_types = {"inserted": INSERT, "updated": POSTIMAGE, "deleted": DELETE}
    changes = feed.where(is_change_type(*EVENT_TYPES)).select(*CHANGE_KEY).distinct()
    counts = changes.groupBy(F.col(COMMIT_VERSION).alias("commit_version")).agg(
        *(
            F.count_if(is_change_type(change_type)).alias(name)
            for name, change_type in change_types.items()
        )
    )
    commits_with_counts = commits.join(counts, "commit_version", "left").fillna(
        0, list(change_types)
    )
    ranked = with_row_number(
        commits_with_counts,
        [F.bitwise_not("commit_version")],
        "recency",
        Sample.of(commits),
    )
    return ranked.select(
        "commit_version", "committed_at", "operation", "recency", *change_types
    ).orderBy("recency")


def table_detail(commits: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row with the latest commit, the snapshot's row count and value ranges, and the feed size."""
    snapshot_stats = get_current_snapshot(feed, (ID, NEWS_UPDATED)).agg(
        F.count("*").alias("row_count"),
        F.min(ID).alias("min_id"),
        F.max(ID).alias("max_id"),
        F.min(NEWS_UPDATED).alias("oldest_news"),
        F.max(NEWS_UPDATED).alias("newest_news"),
    )
    return snapshot_stats.select(
        commits.agg(F.max("commit_version")).scalar().alias("latest_version"),
        commits.agg(F.max_by("committed_at", "commit_version"))
        .scalar()
        .alias("last_modified"),
        "*",
        change_count(feed).alias("change_rows"),
    )


def pending_changes(runs: DataFrame, commits: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize, per id, the events committed since the last successful run ended."""
    watermark = (
        runs.where(F.col("result_state") == "success").agg(F.max("ended_at")).first()[0]
    )
    version_if_processed = F.when(
        F.col("committed_at") <= timestamp_literal(watermark), F.col("commit_version")
    )
    processed_version, max_version = commits.agg(
        F.coalesce(F.max(version_if_processed), F.lit(NOTHING_PROCESSED)),
        F.coalesce(F.max("commit_version"), F.lit(NOTHING_PROCESSED)),
    ).first()
    pending = filter_versions_after(
        feed.where(is_change_type(*EVENT_TYPES)), processed_version, max_version
    )
    return (
        pending.groupBy(ID, COMMIT_VERSION)
        .agg(F.max(CHANGE_TYPE).alias(CHANGE_TYPE))
        .groupBy(ID)
        .agg(
            F.lit(processed_version).cast("bigint").alias("processed_version"),
            F.count("*").alias("pending_events"),
            F.min(COMMIT_VERSION).alias("first_version"),
            F.max(COMMIT_VERSION).alias("last_version"),
            F.max_by(CHANGE_TYPE, COMMIT_VERSION).alias("last_change_type"),
        )
    )
