"""Tests for query plan properties that determine performance at scale."""

import re

import pytest

from newsledger import queries
from newsledger.operators import exports, history, items
from newsledger.operators.skew import MIN_SLICE_ROWS_CONF_KEY
from newsledger.schemas import EXPORTS_SCHEMA, NEWS
from newsledger.sources.inputs import read_table, read_tables
from tests.support import (
    at,
    feature,
    make_dataframe,
    get_physical_plan,
    response,
    count_shuffles_with_column,
    write_tables,
)


def get_scan_details(df, field_name: str) -> str:
    return "\n".join(
        re.findall(f"^{field_name}: .*", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("change_feed_range", "LessThanOrEqual(_commit_version"),
        ("pending_changes", "GreaterThan(_commit_version"),
        ("history_current", "EqualTo(is_current,true)"),
        ("history_for_feature", "EqualTo(core_feature_id,1)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_data, name, pushed):
    assert pushed in get_scan_details(
        queries.discover_queries()[name](spark, str(sample_data / "sf0.001")),
        "PushedFilters",
    )


def test_feature_lookup_pushes_down_id_filter(spark, odd_dir):
    feature_df = items.get_feature_by_id(read_table(spark, odd_dir, "car_features"), 7)
    assert "EqualTo(core_feature_id,7)" in get_scan_details(feature_df, "PushedFilters")
    assert feature_df.count() == 1


@pytest.mark.parametrize(
    "name",
    [
        "approx_call_latency",
        "approx_changed_features",
        "approx_hot_features",
        "commit_history",
        "daily_live_features",
        "failure_streaks",
        "history_quality_checks",
        "history_summary",
        "history_surrogate_keys",
        "news_staleness_by_maker",
        "run_coverage_gaps",
        "table_detail",
    ],
)
def test_aggregations_prune_large_text_columns(spark, odd_dir, name):
    read_schema = get_scan_details(
        queries.discover_queries()[name](spark, odd_dir), "ReadSchema"
    )
    assert read_schema and NEWS not in read_schema and "blocks" not in read_schema


@pytest.mark.parametrize("build", [history.replay, history.compact_replay])
def test_replay_shuffles_text_columns_once_with_hot_keys(spark, sliced, odd_dir, build):
    assert (
        count_shuffles_with_column(
            build(read_table(spark, odd_dir, "feature_changes")), "news_updated"
        )
        == 1
    )


def test_small_feed_merge_does_not_shuffle_current_rows(spark, odd_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history_df, changes_df = read_tables(
        spark, odd_dir, "feature_history", "feature_changes"
    )
    current_df = history_df.where("is_current").selectExpr("*", "0L AS start_version")
    assert (
        count_shuffles_with_column(
            history.merge(current_df, changes_df, 0, event_count=1_000), "surrogate_key"
        )
        == 0
    )
    assert (
        count_shuffles_with_column(
            history.merge(current_df, changes_df, 0, event_count=10**9), "surrogate_key"
        )
        == 1
    )


@pytest.mark.parametrize("copies, shuffles", [(0, 1), (500, 2)])
def test_exports_are_preaggregated_only_with_hot_keys(
    spark, configure, copies, shuffles
):
    configure(MIN_SLICE_ROWS_CONF_KEY, 50)
    rows = [
        feature(feature_id, exported_at=at(1))
        for feature_id in [*range(200), *[7] * copies]
    ]
    plan = get_physical_plan(
        exports.export_changes(make_dataframe(spark, EXPORTS_SCHEMA, rows))
    )
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize("hot_calls", [0, 500])
def test_search_usage_shuffles_and_sorts_calls_once(
    spark, configure, tmp_path, hot_calls
):
    configure(MIN_SLICE_ROWS_CONF_KEY, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    calls = [
        response(n, feature_id)
        for n, feature_id in enumerate([*range(200), *[7] * hot_calls])
    ]
    data_dir = write_tables(
        tmp_path, search_responses=calls, car_features=map(feature, range(200))
    )
    report_df = queries.discover_queries()["search_usage_by_maker"](spark, data_dir)
    plan = get_physical_plan(report_df)
    # The second shuffle aggregates by run and maker; the second sort is on the features side of the join.
    assert count_shuffles_with_column(report_df, "run_id") == 2
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 2
    assert "SortMergeJoin" in plan
    assert ("_salt" in plan) == (hot_calls > 0)
