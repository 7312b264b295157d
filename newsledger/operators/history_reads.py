"""History queries: current rows, point-in-time lookups and summary statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.operators.feed import EVENT_ORDER, EVENT_TYPES, events, is_change_type
from newsledger.operators.ordered import (
    PrecedingMax,
    OrderedGroups,
    RunningSum,
    GroupTotal,
)
from newsledger.operators.skew import (
    Sample,
    salted_lookup_join,
    prefilter_by_keys,
    sort_with_tiebreaker,
)
from newsledger.schemas import (
    COMMIT_TIMESTAMP,
    DELETE,
    END,
    ID,
    IS_CURRENT,
    NEWS,
    START,
    SURROGATE_KEY,
    COMMIT_VERSION,
)

OVERVIEW_COLUMNS = (
    ID,
    "car_manufacturer",
    "car_name",
    "core_feature",
    NEWS,
    START,
    END,
    IS_CURRENT,
    SURROGATE_KEY,
)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current, sorted by id. Invalid rows are returned as stored."""
    return sort_with_tiebreaker(
        history.where(IS_CURRENT).select(*OVERVIEW_COLUMNS), ID, SURROGATE_KEY
    )


def get_feature_versions(history: DataFrame, feature_id: int) -> DataFrame:
    """Return a feature's versions, newest first. Equal start times share a ``recency`` rank; nulls rank as oldest."""
    # Wrap the start time in a struct so the join to the ranks is null-safe.
    versions = history.where(F.col(ID) == feature_id).withColumn(
        "start", F.struct(START)
    )
    sample = Sample.of(versions)
    cumulative_counts = OrderedGroups(sample, ["start"]).scan(
        versions.groupBy("start").count(),
        so_far=RunningSum("count"),
        total=GroupTotal("count"),
    )
    ranks = cumulative_counts.select(
        "start", (F.col("total") - F.col("so_far") + 1).alias("recency")
    )
    ranked = salted_lookup_join(
        versions, ranks, "start", [SURROGATE_KEY], sample=sample
    )
    return sort_with_tiebreaker(
        ranked.select(*history.columns, "recency"), "recency", SURROGATE_KEY
    )


def summary(history: DataFrame) -> DataFrame:
    """Return one row of counts and the maximum surrogate key. A null flag counts as neither current nor historical."""
    return count_rows_per_feature(history).agg(
        *(expr.alias(name) for name, expr in summary_aggregates().items())
    )


def count_rows_per_feature(history: DataFrame) -> DataFrame:
    """Return the total, current and historical row counts and the maximum surrogate key per id."""
    return history.groupBy(ID).agg(
        F.count("*").alias("rows"),
        F.count_if(IS_CURRENT).alias("current"),
        F.count_if(~F.col(IS_CURRENT)).alias("historical"),
        F.max(SURROGATE_KEY).alias("key"),
    )


def summary_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that roll ``count_rows_per_feature`` up into the summary."""
    return {
        "total_records": F.coalesce(F.sum("rows"), F.lit(0)),
        "unique_features": F.count(ID),
        "current_records": F.sum("current"),
        "historical_records": F.sum("historical"),
        "max_surrogate_key": F.coalesce(F.max("key"), F.lit(0)),
    }


def last_key(history: DataFrame) -> int:
    """Return the maximum surrogate key, or 0 for an empty history."""
    return history.agg(F.coalesce(F.max(SURROGATE_KEY), F.lit(0))).first()[0]


def as_of(lookups: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join each lookup to its id's highest version committed at or before the ``as_of`` timestamp.

    Lookups and events are unioned into one sorted timeline per id, and the highest version so far is carried
    forward. Cost scales with their combined size, whereas a regular join would pair every lookup with every
    version of its id.
    """

    def build_lookup_timeline(changes: DataFrame) -> DataFrame:
        state = F.struct(
            COMMIT_VERSION,
            is_change_type(DELETE).alias("deleted"),
            COMMIT_TIMESTAMP,
            "core_feature",
            NEWS,
        )
        states = changes.select(
            ID,
            F.col(COMMIT_TIMESTAMP).alias("as_of"),
            COMMIT_VERSION,
            state.alias("state"),
        )
        return states.unionByName(lookups.where(is_valid), allowMissingColumns=True)

    is_valid = F.col(ID).isNotNull() & F.col("as_of").isNotNull()
    changes = feed.where(is_change_type(*EVENT_TYPES)).select(
        ID, *EVENT_ORDER, COMMIT_TIMESTAMP, "core_feature", NEWS
    )
    # Unfiltered counts come from the Parquet footers, without scanning any column.
    lookup_count = lookups.count()
    sample = Sample.of(build_lookup_timeline(changes), feed.count() + lookup_count)
    # Events have a null lookup_id, so they sort before lookups with the same timestamp.
    by_time = OrderedGroups(sample, ["as_of", "lookup_id", COMMIT_VERSION], key=ID)
    relevant_changes = prefilter_by_keys(changes, lookups.select(ID), lookup_count)
    lookup_states = by_time.scan(
        build_lookup_timeline(events(relevant_changes)), seen=PrecedingMax("state")
    ).where(F.col("lookup_id").isNotNull())

    status = (
        F.when(F.col("seen").isNull(), "absent")
        .when(F.col("seen.deleted"), "deleted")
        .otherwise("found")
    )
    active_state = F.when(~F.col("seen.deleted"), F.col("seen"))
    resolved = lookup_states.select(
        "lookup_id",
        status.alias("lookup_status"),
        active_state[COMMIT_VERSION].alias("start_version"),
        active_state[COMMIT_TIMESTAMP].alias(START),
        active_state["core_feature"].alias("core_feature"),
        active_state[NEWS].alias(NEWS),
    )
    invalid = lookups.where(~is_valid).select(
        "lookup_id", F.lit("invalid").alias("lookup_status")
    )
    return resolved.unionByName(invalid, allowMissingColumns=True)
