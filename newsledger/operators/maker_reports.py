"""Reports on the feature table per manufacturer and day.

Window functions run over daily aggregates, so large manufacturers and hot ids do not skew window partitions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.text import (
    normalize_name,
    manufacturer_or_unknown,
    collapse_spaces,
)
from newsledger.functions.times import microseconds_between, timestamp_literal
from newsledger.operators.calendars import build_timeline
from newsledger.operators.feed import (
    EVENT_TYPES,
    NEW_VALUE_TYPES,
    events,
    is_change_type,
    get_current_snapshot,
)
from newsledger.operators.ordered import OrderedGroups, RunningSum, GroupTotal
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    CHANGE_KEY,
    COMMIT_TIMESTAMP,
    DELETE,
    ID,
    INSERT,
    NEWS,
    NEWS_UPDATED,
    POSTIMAGE,
    COMMIT_VERSION,
)

WEEK_DAYS = 7
_DAY_MICROSECONDS = 86_400 * 1_000_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def _commit_day() -> Column:
    return F.col(COMMIT_TIMESTAMP).cast("date").alias("commit_day")


def summarize_daily_changes(feed: DataFrame) -> DataFrame:
    """Count inserts, updates, deletes and changed features per day and manufacturer, with rolling 7-day updates."""
    change_types = {"inserts": INSERT, "updates": POSTIMAGE, "deletes": DELETE}
    changes = (
        feed.where(is_change_type(*EVENT_TYPES))
        .select(*CHANGE_KEY, _commit_day(), manufacturer_or_unknown())
        .distinct()
    )
    per_feature = changes.groupBy("commit_day", "maker", ID).agg(
        *(
            F.count_if(is_change_type(change_type)).alias(name)
            for name, change_type in change_types.items()
        )
    )
    per_manufacturer = per_feature.groupBy("commit_day", "maker").agg(
        *(F.sum(name).alias(name) for name in change_types),
        F.count("*").alias("features_changed"),
    )
    rolling_window = (
        Window.partitionBy("maker")
        .orderBy(F.unix_date("commit_day"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return per_manufacturer.withColumn(
        "updates_7d", F.sum("updates").over(rolling_window)
    )


def estimate_changed_features(feed: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct updated ids. Only one HyperLogLog sketch per day is shuffled."""
    sketch = F.hll_sketch_agg(ID, _SKETCH_BITS).alias("sketch")
    daily_sketches = (
        feed.where(is_change_type(POSTIMAGE)).groupBy(_commit_day()).agg(sketch)
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
    )
    estimates = exploded_sketches.groupBy(
        F.date_add("commit_day", "age").alias("commit_day")
    ).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "features_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("features_7d"),
    )
    return estimates.dropna().withColumn(
        "features_7d", F.greatest("features_day", "features_7d")
    )


def daily_live_features(feed: DataFrame) -> DataFrame:
    """Count live features per manufacturer at the end of each day that has commits.

    Sums deltas (+1 when an id is added to a manufacturer, -1 when removed) to avoid cross joining ids with days.
    """
    state = F.struct(
        COMMIT_VERSION,
        F.when(~is_change_type(DELETE), manufacturer_or_unknown()).alias("maker"),
    )
    daily_events = events(
        feed.select(*CHANGE_KEY, COMMIT_TIMESTAMP, "car_manufacturer")
    ).groupBy(ID, _commit_day())
    preceding_window = (
        Window.partitionBy(ID)
        .orderBy("commit_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = daily_events.agg(F.max(state).alias("state")).withColumn(
        "before", F.max("state").over(preceding_window)
    )
    old_manufacturer = F.col("before")["maker"]
    new_manufacturer = F.greatest("state", "before")["maker"]
    deltas = transitions.where(~old_manufacturer.eqNullSafe(new_manufacturer)).select(
        "commit_day",
        F.stack(
            F.lit(2), old_manufacturer, F.lit(-1), new_manufacturer, F.lit(1)
        ).alias("maker", "step"),
    )
    net_deltas = (
        deltas.dropna().groupBy("maker", "commit_day").agg(F.sum("step").alias("step"))
    )

    timeline = build_timeline(feed.select(_commit_day()), "commit_day")
    daily_window = Window.partitionBy("maker").orderBy("slot")
    intervals = net_deltas.join(timeline, "commit_day").select(
        "maker",
        F.sum("step").over(daily_window).alias("live_features"),
        F.sequence(
            "slot", F.coalesce(F.lead("slot").over(daily_window) - 1, "last_slot")
        ).alias("slots"),
    )
    forward_filled = intervals.where("live_features > 0").withColumn(
        "slot", F.explode("slots")
    )
    return forward_filled.join(timeline, "slot").select(
        "commit_day", "maker", "live_features"
    )


def summarize_news_staleness(
    feed: DataFrame, now: datetime, stale_after_days: float = WEEK_DAYS
) -> DataFrame:
    """Summarize the age of current news per manufacturer, including the exact median.

    The median is computed from cumulative counts over the sorted ages. Spark's built-in median would hold all
    of a manufacturer's ages in a single task's memory.
    """
    snapshot = get_current_snapshot(feed, (ID, "car_manufacturer", NEWS_UPDATED))
    timestamp_counts = snapshot.groupBy(manufacturer_or_unknown(), NEWS_UPDATED).agg(
        F.count("*").alias("rows"), F.count(NEWS_UPDATED).alias("dated")
    )
    sample = Sample.of(
        feed.where(is_change_type(*NEW_VALUE_TYPES)).select(
            manufacturer_or_unknown(), NEWS_UPDATED
        )
    )
    cumulative_counts = OrderedGroups(sample, [NEWS_UPDATED], key="maker").scan(
        timestamp_counts, so_far=RunningSum("dated"), total=GroupTotal("dated")
    )
    age = microseconds_between(F.col(NEWS_UPDATED), timestamp_literal(now))
    running_count = F.col("so_far")
    total = F.col("total")
    is_median = (2 * running_count >= total) & (
        2 * (running_count - F.col("dated")) <= total
    )
    return cumulative_counts.groupBy("maker").agg(
        F.sum("rows").alias("feature_count"),
        F.sum(F.col("rows") - F.col("dated")).alias("undated"),
        F.sum(
            F.when(age > stale_after_days * _DAY_MICROSECONDS, F.col("rows")).otherwise(
                0
            )
        ).alias("stale"),
        (F.avg(F.when(is_median, age)) / _DAY_MICROSECONDS).alias("median_age_days"),
        (F.max(age) / _DAY_MICROSECONDS).alias("max_age_days"),
    )


def rank_most_updated_features(feed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most frequently updated features per manufacturer."""
    updates = (
        feed.where(is_change_type(POSTIMAGE))
        .select(ID, COMMIT_VERSION, manufacturer_or_unknown(), "core_feature")
        .distinct()
    )
    per_feature = updates.groupBy(ID).agg(
        F.count("*").alias("updates"),
        F.max_by(F.struct("maker", "core_feature"), COMMIT_VERSION).alias("last"),
    )
    rank_window = Window.partitionBy("maker").orderBy(F.desc("updates"), ID)
    # Spark applies the rank limit map-side, so only a few rows per manufacturer are shuffled.
    ranked = per_feature.select(ID, "updates", "last.*").withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_features = ranked.where(F.col("place") <= top_n)
    return top_features.select(
        "maker", F.col("place").cast("bigint"), ID, "core_feature", "updates"
    )


def compare_manufacturers(features: DataFrame) -> DataFrame:
    """Return feature and manufacturer counts and the latest news per feature name, ignoring case and spacing."""
    normalized = features.select(
        ID,
        normalize_name(collapse_spaces(F.col("core_feature"))).alias("feature_name"),
        normalize_name(collapse_spaces(F.col("car_manufacturer"))).alias("maker"),
        "car_name",
        NEWS,
        NEWS_UPDATED,
    ).where(F.trim("core_feature") != "")
    recency_key = F.struct(
        NEWS_UPDATED, F.bitwise_not(ID).alias("inverted_id"), "car_name", NEWS
    )
    per_manufacturer = (
        normalized.distinct()
        .groupBy("feature_name", "maker")
        .agg(F.count("*").alias("features"), F.max(recency_key).alias("newest"))
    )
    per_name = per_manufacturer.groupBy("feature_name").agg(
        F.sum("features").alias("feature_count"),
        F.count("maker").alias("maker_count"),
        F.max("newest").alias("newest"),
    )
    return per_name.select(
        "feature_name",
        "feature_count",
        "maker_count",
        F.bitwise_not("newest.inverted_id").alias("newest_id"),
        F.col("newest.car_name").alias("newest_car"),
        F.col("newest")[NEWS].alias("newest_news"),
    )
