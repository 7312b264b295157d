"""Build an SCD Type 2 history: one row per feature version, with its validity interval."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.times import timestamp_literal
from newsledger.operators.feed import EVENT_TYPES, NEW_VALUE_TYPES, is_change_type
from newsledger.operators.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RowNumber,
    GroupTotal,
    with_row_number,
)
from newsledger.operators.skew import Sample, salted_lookup_join, can_broadcast_pairs
from newsledger.schemas import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    END,
    FEATURE_COLUMNS,
    HISTORY_CHANGE,
    ID,
    INSERT,
    IS_CURRENT,
    NEWS_UPDATED,
    POSTIMAGE,
    PREIMAGE,
    START,
    START_VERSION,
    SURROGATE_KEY,
    TEXT_COLUMNS,
    COMMIT_VERSION,
)

# Gapless keys are assigned in this order, so batches of complete versions get the same keys as a full replay.
KEY_ORDER = (COMMIT_VERSION, ID)


@dataclass(frozen=True)
class HistoryRules:
    """Options for delete handling and surrogate key generation.

    With ``close_deleted`` off, deletes are ignored and a deleted feature stays current. With ``gapless_keys``,
    surrogate keys are sequential by version and id, at the cost of an extra shuffle; otherwise they are only unique.
    """

    close_deleted: bool = True
    gapless_keys: bool = False

    def counted(self, feed: DataFrame) -> DataFrame:
        """Filter the feed to events that can open or close a history row."""
        return feed.where(
            is_change_type(*EVENT_TYPES if self.close_deleted else NEW_VALUE_TYPES)
        )


def validity_columns(start: Column, end: Column) -> list[Column]:
    """Return the validity start, validity end and current flag columns."""
    return [start.alias(START), end.alias(END), end.isNull().alias(IS_CURRENT)]


def generate_surrogate_key(last_key: int = 0) -> Column:
    """Generate a surrogate key above ``last_key`` without a shuffle, using a separate key range per task.

    Use it in the write stage, where a retried task gets the same rows and the same range, and only one
    attempt commits. 64 bits allow ranges for a billion tasks over the lifetime of a table.
    """
    return F.monotonically_increasing_id() + (last_key + 1)


def build_initial_history(
    features: DataFrame, start_version: Column, rules: HistoryRules = HistoryRules()
) -> DataFrame:
    """Build one open row per feature, valid from its news update time. ``features`` must be deduplicated."""
    if rules.gapless_keys:
        keyed = with_row_number(features, [ID], SURROGATE_KEY)
    else:
        keyed = features.withColumn(SURROGATE_KEY, generate_surrogate_key())
    return keyed.select(
        *FEATURE_COLUMNS,
        *validity_columns(F.col(NEWS_UPDATED), timestamp_literal(None)),
        SURROGATE_KEY,
        start_version.cast("bigint").alias(START_VERSION),
    )


def replay(
    feed: DataFrame,
    last_key: int = 0,
    rules: HistoryRules = HistoryRules(),
    event_count: int | None = None,
) -> DataFrame:
    """Build the history from a feed, with surrogate keys above ``last_key``. The rows are shuffled once.

    Each event closes the id's previous row. A delete opens no row, so a later insert leaves a gap.
    Pass ``event_count``, if known, to avoid counting the feed.
    """
    changes = rules.counted(feed)
    sample = Sample.of(changes, event_count)
    by_version = OrderedGroups(sample, [COMMIT_VERSION], key=ID)
    with_end_time = by_version.scan(
        by_version.last_of_ties(changes, CHANGE_TYPE), ends_at=Lead(COMMIT_TIMESTAMP)
    )
    upserts = with_end_time.where(~is_change_type(DELETE))
    if rules.gapless_keys:
        keyed = with_row_number(
            upserts, KEY_ORDER, SURROGATE_KEY, sample, after=last_key
        )
    else:
        keyed = upserts.withColumn(SURROGATE_KEY, generate_surrogate_key(last_key))
    return keyed.select(
        *FEATURE_COLUMNS,
        *validity_columns(F.col(COMMIT_TIMESTAMP), F.col("ends_at")),
        SURROGATE_KEY,
        F.col(COMMIT_VERSION).alias(START_VERSION),
    )


def gapless_keys(feed: DataFrame, last_key: int = 0) -> DataFrame:
    """Compute the gapless key that ``replay`` assigns to each id and version, without reading the value columns."""
    versions = feed.where(is_change_type(*NEW_VALUE_TYPES)).select(ID, COMMIT_VERSION)
    return with_row_number(
        versions.distinct(),
        KEY_ORDER,
        SURROGATE_KEY,
        Sample.of(versions),
        after=last_key,
    )


def merge(
    open_rows: DataFrame,
    feed: DataFrame,
    last_key: int,
    rules: HistoryRules = HistoryRules(),
    open_count: int | None = None,
    event_count: int | None = None,
) -> DataFrame:
    """Incrementally merge a feed into a history's open rows; closed rows are neither read nor modified.

    Returns the open rows and the feed's new rows. ``history_change`` is null for an unchanged row and
    'insert' for a new row; a row closed by the feed is emitted as a preimage and a postimage.
    If ``event_count`` shows the feed is small enough to broadcast, the open rows are not shuffled.
    """
    lowest_version_first = F.struct(F.bitwise_not(COMMIT_VERSION), CHANGE_TYPE)
    close_times = (
        rules.counted(feed)
        .groupBy(ID)
        .agg(F.max_by(COMMIT_TIMESTAMP, lowest_version_first).alias("closed_at"))
    )
    if can_broadcast_pairs(feed.sparkSession, event_count):
        joined = open_rows.join(F.broadcast(close_times), ID, "left")
    else:
        joined = salted_lookup_join(
            open_rows,
            close_times,
            ID,
            [SURROGATE_KEY, START],
            sample=Sample.of(open_rows, open_count),
        )
    return as_inserts(replay(feed, last_key, rules, event_count)).unionByName(
        close_expired_rows(joined)
    )


def close_expired_rows(open_rows: DataFrame) -> DataFrame:
    """Explode each open row that has a ``closed_at`` into a preimage and a closed postimage."""
    change_types = F.when(
        F.col("closed_at").isNotNull(), F.array(F.lit(PREIMAGE), F.lit(POSTIMAGE))
    )
    is_closed = F.col(HISTORY_CHANGE).eqNullSafe(POSTIMAGE)
    validity_updates = {
        END: F.when(is_closed, F.col("closed_at")).otherwise(F.col(END)),
        IS_CURRENT: ~is_closed,
    }
    return (
        open_rows.withColumn(HISTORY_CHANGE, F.explode_outer(change_types))
        .withColumns(validity_updates)
        .drop("closed_at")
    )


def as_inserts(history: DataFrame) -> DataFrame:
    """Mark history rows as inserts."""
    return history.withColumn(HISTORY_CHANGE, F.lit(INSERT))


def compact_replay(feed: DataFrame) -> DataFrame:
    """Replay the feed without surrogate keys, merging events that change no text column into the previous row.

    ``skipped_events`` counts the merged events per row.
    """
    changes = feed.where(is_change_type(*EVENT_TYPES))
    by_version = OrderedGroups(Sample.of(changes), [COMMIT_VERSION], key=ID)
    events = by_version.last_of_ties(changes, CHANGE_TYPE)
    state = F.struct(is_change_type(DELETE).alias("deleted"), *TEXT_COLUMNS)
    with_previous = by_version.scan(
        events, before=Lag(state), number=RowNumber(), total=GroupTotal(F.lit(1))
    )
    state_changes = with_previous.where(
        is_change_type(DELETE) | ~state.eqNullSafe(F.col("before"))
    ).drop("before")
    with_next = by_version.scan(
        state_changes, after=Lead(F.struct(COMMIT_TIMESTAMP, "number"))
    )
    return with_next.where(~is_change_type(DELETE)).select(
        *FEATURE_COLUMNS,
        *validity_columns(F.col(COMMIT_TIMESTAMP), F.col("after")[COMMIT_TIMESTAMP]),
        F.col(COMMIT_VERSION).alias(START_VERSION),
        (F.coalesce(F.col("after.number") - 1, "total") - F.col("number")).alias(
            "skipped_events"
        ),
    )
