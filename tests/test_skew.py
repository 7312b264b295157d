"""Tests that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newsledger.operators.ordered import (
    PrecedingMax,
    Lead,
    OrderedGroups,
    Lag,
    RowNumber,
    RunningSum,
    GroupTotal,
    with_row_number,
)
from newsledger.operators.skew import (
    MAX_BROADCAST_PAIRS_CONF_KEY,
    MIN_SLICE_ROWS_CONF_KEY,
    KeyPartitioning,
    Sample,
    broadcast_if_small,
    salted_lookup_join,
    prefilter_by_keys,
    sort_with_tiebreaker,
)
from tests.support import (
    assert_rows,
    to_multiset,
    get_physical_plan,
    count_shuffles_with_column,
)

NUM_ROWS = 6_000


@pytest.fixture
def skewed(spark, sliced, configure):
    """Return a DataFrame with half its rows on key 0, and disable auto-broadcast and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id % 401 + 1) AS key",
        "xxhash64(id) AS place",
        "hash(id) % 100 AS value",
    )


def get_largest_partition_fraction(df) -> float:
    partition_sizes = to_multiset(
        df.withColumn("task", F.spark_partition_id()).toArrow(), "task"
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("key", ["key", None])
def test_scan_matches_native_window_functions(skewed, key):
    result_df = OrderedGroups(Sample.of(skewed), ["place"], key).scan(
        skewed,
        previous=Lag("value"),
        next=Lead("value"),
        highest=PrecedingMax("value"),
        running=RunningSum("value"),
        number=RowNumber(),
        total=GroupTotal("value"),
    )
    partition_window = Window.partitionBy(key or F.lit(0))
    ordered_window = partition_window.orderBy("place")
    expected_df = skewed.select(
        "*",
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.max("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(ordered_window),
        F.row_number().over(ordered_window),
        F.sum("value").over(partition_window),
    )
    assert to_multiset(result_df) == to_multiset(expected_df)
    assert (
        get_largest_partition_fraction(result_df)
        < 0.2
        < get_largest_partition_fraction(expected_df)
    )


def test_unrepresentative_sample_does_not_change_row_numbers(spark, skewed):
    small_df = spark.range(50).selectExpr(
        "(id - 25) * 300000000000000000 AS place", "id + 101 AS expected"
    )
    result_df = with_row_number(
        small_df, ["place"], "number", Sample.of(skewed), after=100
    )
    assert_rows(result_df, "number expected", [(n, n) for n in range(101, 151)])


def test_deduplication_and_two_scans_share_one_shuffle(skewed):
    df = skewed.withColumn("payload", F.sha1(F.col("place").cast("string")))
    groups = OrderedGroups(Sample.of(df), ["place"], "key")
    result_df = groups.scan(
        groups.scan(groups.last_of_ties(df, "value"), next=Lead("place")),
        number=RowNumber(),
    )
    assert count_shuffles_with_column(result_df, "payload") == 1


def test_heavily_duplicated_rows_are_reduced_before_shuffle(skewed):
    df = skewed.withColumn(
        "place", F.when(F.col("key") == 0, 7).otherwise(F.col("place"))
    )
    deduplicated_df = OrderedGroups(Sample.of(df), ["place"], "key").last_of_ties(
        df, "value"
    )
    plan = get_physical_plan(deduplicated_df)
    plan_tree = plan[: plan.index("\n\n")]
    assert plan_tree.rindex("WindowGroupLimit") > plan_tree.index("Exchange")
    assert_rows(deduplicated_df.where("key = 0"), "place value", [(7, 99)])
    assert deduplicated_df.count() == NUM_ROWS // 2 + 1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_native_join(spark, skewed, how):
    dimension_df = spark.range(0, 500, 3).selectExpr("id AS key", "id * 10 AS label")
    joined_df = salted_lookup_join(skewed, dimension_df, "key", ["place"], how)
    expected_df = skewed.join(dimension_df, "key", how)
    assert to_multiset(joined_df) == to_multiset(expected_df)
    assert (
        get_largest_partition_fraction(joined_df)
        < 0.25
        < get_largest_partition_fraction(expected_df)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_join_distributes_exact_duplicates_and_null_keys(
    spark, skewed, hot_key
):
    duplicates_df = skewed.selectExpr(
        f"IF(key = 0, {hot_key}, key) AS key", "1 AS place"
    )
    joined_df = salted_lookup_join(
        duplicates_df,
        spark.range(500).selectExpr("id AS key", "id AS label"),
        "key",
        ["place"],
    )
    assert joined_df.count() == NUM_ROWS
    assert get_largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("crowded", [False, True])
def test_key_partitioning_matches_native_distinct_and_join_with_less_skew(
    spark, skewed, hot_key, crowded
):
    fact_df = skewed.unionAll(skewed.where("value < 0"))
    if crowded:
        fact_df = fact_df.unionAll(spark.range(NUM_ROWS).selectExpr("0L", "7L", "1"))
    fact_df = fact_df.withColumn("key", F.expr(f"IF(key = 0, {hot_key}, key)"))
    dimension_df = spark.range(0, 500, 3).selectExpr("id AS key", "id * 10 AS label")
    partitioning = KeyPartitioning.of(fact_df, "key", "place")
    joined_df = partitioning.lookup(partitioning.distinct(fact_df), dimension_df)
    expected_df = fact_df.distinct().join(dimension_df, "key", "left")
    assert partitioning.crowded == crowded
    assert count_shuffles_with_column(joined_df, "value") == (2 if crowded else 1)
    assert to_multiset(joined_df) == to_multiset(expected_df)
    assert (
        get_largest_partition_fraction(joined_df)
        < 0.15
        < get_largest_partition_fraction(expected_df)
    )


def test_key_partitioning_distributes_key_near_slice_size(skewed, configure):
    configure(MIN_SLICE_ROWS_CONF_KEY, NUM_ROWS * 2 // 3)
    assert (
        get_largest_partition_fraction(
            KeyPartitioning.of(skewed, "key", "place").distinct(skewed)
        )
        < 0.25
    )


def test_broadcasts_only_within_row_limit(spark, skewed):
    keys_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(broadcast_if_small(keys_df, max_rows=10), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed.join(broadcast_if_small(keys_df, max_rows=9), "key")
    )


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(
    spark, skewed, configure
):
    configure(MAX_BROADCAST_PAIRS_CONF_KEY, 1)
    keys_df = spark.range(1).toDF("key")
    assert [
        prefilter_by_keys(skewed, keys_df, key_count).count()
        for key_count in (1, 2, None)
    ] == [NUM_ROWS // 2, NUM_ROWS, NUM_ROWS]


def test_sort_with_tiebreaker_distributes_tied_rows(skewed):
    sorted_df = sort_with_tiebreaker(skewed, "key")
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys)
    assert (
        get_largest_partition_fraction(sorted_df)
        < 0.2
        < get_largest_partition_fraction(skewed.orderBy("key"))
    )
