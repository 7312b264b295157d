"""Read events, table snapshots and version ranges from a change feed.

Delivery is at-least-once and unordered. Rows with the same id, change type and version are duplicates, and
only the commit version determines the order of changes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.images import change_rows, image
from newsledger.functions.times import timestamp_literal
from newsledger.operators.ordered import OrderedGroups, RowNumber
from newsledger.operators.skew import Sample, get_latest_per_key
from newsledger.schemas import (
    CHANGE_COLUMNS,
    CHANGE_KEY,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    FEATURE_COLUMNS,
    ID,
    INSERT,
    NEWS,
    POSTIMAGE,
    PREIMAGE,
    COMMIT_VERSION,
)

NEW_VALUE_TYPES = (INSERT, POSTIMAGE)
# Precedence within a version is delete < insert < postimage, which matches their alphabetical order.
EVENT_TYPES = (DELETE, INSERT, POSTIMAGE)
EVENT_ORDER = (COMMIT_VERSION, CHANGE_TYPE)


def is_change_type(*change_types: str) -> Column:
    """Return a predicate matching feed rows of the given ``change_types``."""
    return F.col(CHANGE_TYPE).isin(*change_types)


def events(feed: DataFrame) -> DataFrame:
    """Deduplicate to one event per id and version, preferring postimage, then insert, then delete."""
    return get_latest_per_key(
        feed.where(is_change_type(*EVENT_TYPES)), [ID, COMMIT_VERSION], [CHANGE_TYPE]
    )


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest event per id by commit version, including deletes."""
    return get_latest_per_key(
        feed.where(is_change_type(*EVENT_TYPES)), [ID], EVENT_ORDER
    )


def get_current_snapshot(
    feed: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS
) -> DataFrame:
    """Reconstruct the current table from the feed, with ``columns`` and the version that last wrote each row."""
    latest = get_latest_events(feed.select(*columns, *EVENT_ORDER))
    return latest.where(~is_change_type(DELETE)).select(
        *columns, F.col(COMMIT_VERSION).alias("last_version")
    )


def apply_changes(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the feed's changes to a snapshot. Unchanged rows are not shuffled if the feed is small."""
    unchanged = snapshot.join(
        feed.where(is_change_type(*EVENT_TYPES)).select(ID).distinct(), ID, "left_anti"
    )
    return unchanged.unionByName(get_current_snapshot(feed).drop("last_version"))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from the ``old`` snapshot to the ``new`` one. Ids must be unique in each."""
    joined = old.select(ID, image().alias("before")).join(
        new.select(ID, image().alias("after")), ID, "full"
    )
    before, after = F.col("before"), F.col("after")
    return joined.where(~before.eqNullSafe(after)).select(
        ID, change_rows(before, after)
    )


def pair_update_images(feed: DataFrame, before: Column, after: Column) -> DataFrame:
    """Pair the preimage's ``before`` struct with the postimage's ``after`` per id and version; null if missing.

    The two images are usually adjacent, so they are paired map-side, in a single scan.
    """
    images = feed.where(is_change_type(PREIMAGE, POSTIMAGE)).groupBy(ID, COMMIT_VERSION)
    return images.agg(
        F.first(F.when(is_change_type(PREIMAGE), before), ignorenulls=True).alias(
            "before"
        ),
        F.first(F.when(is_change_type(POSTIMAGE), after), ignorenulls=True).alias(
            "after"
        ),
    )


def last_version(feed: DataFrame) -> int | None:
    """Return the highest commit version in the feed, or None if it is empty."""
    return feed.agg(F.max(COMMIT_VERSION)).first()[0]


def filter_versions_after(
    feed: DataFrame, processed_version: int | None, end_version: int | None = None
) -> DataFrame:
    """Filter to versions in ``(processed_version, end_version]``. None leaves that side unbounded."""
    if processed_version is not None:
        feed = feed.where(F.col(COMMIT_VERSION) > processed_version)
    return (
        feed
        if end_version is None
        else feed.where(F.col(COMMIT_VERSION) <= end_version)
    )


def filter_version_range(
    feed: DataFrame, start: int = 0, end: int | None = None
) -> DataFrame:
    """Return deduplicated rows from version ``start`` to ``end`` (default: latest), inclusive."""
    return filter_versions_after(feed, start - 1, end).dropDuplicates(list(CHANGE_KEY))


def filter_time_range(
    feed: DataFrame, commits: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Filter to versions with a commit log timestamp in ``[start_time, end_time)``, never splitting a commit."""
    committed_at = F.col("committed_at")
    version = F.col("commit_version")
    start, end = commits.agg(
        F.min(F.when(committed_at >= timestamp_literal(start_time), version)),
        F.max(F.when(committed_at < timestamp_literal(end_time), version)),
    ).first()
    return (
        feed.limit(0)
        if start is None or end is None
        else filter_version_range(feed, start, end)
    )


def change_count(feed: DataFrame) -> Column:
    """Return the number of distinct feed rows as a scalar subquery."""
    return feed.select(*CHANGE_KEY).distinct().agg(F.count("*")).scalar()


def preview_feed(feed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` distinct feed rows, each with a row number and the total change count."""
    sort_columns = (COMMIT_VERSION, ID, CHANGE_TYPE)
    preview_keys = (
        feed.select(*CHANGE_KEY).distinct().orderBy(*sort_columns).limit(limit)
    )
    preview_rows = feed.join(
        preview_keys, list(CHANGE_KEY), "left_semi"
    ).dropDuplicates(list(CHANGE_KEY))
    return preview_rows.select(
        F.row_number()
        .over(Window.orderBy(*sort_columns))
        .cast("bigint")
        .alias("preview_no"),
        *CHANGE_COLUMNS,
        change_count(feed).alias("total_changes"),
    )


def sequence_changes(feed: DataFrame) -> DataFrame:
    """Number each id's inserts and postimages by commit time, then version, with inserts first on ties."""
    upserts = feed.where(is_change_type(*NEW_VALUE_TYPES)).select(
        *CHANGE_KEY, COMMIT_TIMESTAMP, NEWS
    )
    by_time = OrderedGroups(
        Sample.of(upserts), [COMMIT_TIMESTAMP, *EVENT_ORDER], key=ID
    )
    numbered = by_time.scan(by_time.distinct(upserts), change_no=RowNumber())
    return numbered.select(
        ID, "change_no", CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP, NEWS
    )
