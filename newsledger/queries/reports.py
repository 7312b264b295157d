"""Dashboard queries covering changes per manufacturer and run outcomes, costs and limits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsledger.operators import maker_reports, run_reports
from newsledger.sources.inputs import read_table, read_tables
from newsledger.sources.warehouse import Warehouse

REPORT_TIME = datetime(2025, 3, 15)


def daily_update_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily insert, update and delete counts per manufacturer, partitioned by day.

    Each row also includes a rolling seven-day update total.
    """
    daily_changes_df = maker_reports.summarize_daily_changes(
        read_table(spark, data_dir, "feature_changes")
    )
    return (
        Warehouse.scratch(spark)
        .table("dashboard")
        .replace(daily_changes_df, partition_by="commit_day")
    )


def daily_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active features per manufacturer at the end of each day."""
    return maker_reports.daily_live_features(
        read_table(spark, data_dir, "feature_changes")
    )


def news_staleness_by_maker(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize news staleness per manufacturer in the current snapshot."""
    return maker_reports.summarize_news_staleness(
        read_table(spark, data_dir, "feature_changes"), now
    )


def most_updated_features(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` features per manufacturer by update count."""
    return maker_reports.rank_most_updated_features(
        read_table(spark, data_dir, "feature_changes"), places
    )


def feature_maker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturer count and the car with the latest news for each feature name."""
    return maker_reports.compare_manufacturers(
        read_table(spark, data_dir, "car_features")
    )


def approx_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct features updated per day and over the trailing week."""
    return maker_reports.estimate_changed_features(
        read_table(spark, data_dir, "feature_changes")
    )


def run_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize item and call outcomes per run, including failures the scheduler reported as successes."""
    return run_reports.summarize_run_outcomes(
        *read_tables(spark, data_dir, "job_runs", "item_tasks", "search_responses")
    )


def run_limits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the run timeout, per-item timeout and concurrency limit."""
    return run_reports.check_run_limits(
        *read_tables(spark, data_dir, "job_runs", "item_tasks")
    )


def search_usage_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billable searches, token usage and searches per accepted update by run and manufacturer."""
    return run_reports.summarize_search_usage(
        *read_tables(spark, data_dir, "search_responses", "car_features")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose calls fail across consecutive runs, to identify wasted retries."""
    return run_reports.failure_streaks(read_table(spark, data_dir, "search_responses"))


def retry_success_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-run retry success rate per error type, to show which errors are worth retrying."""
    return run_reports.summarize_retry_success(
        read_table(spark, data_dir, "search_responses")
    )


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail call latency per run, for tuning the limits."""
    return run_reports.estimate_call_latency(
        read_table(spark, data_dir, "search_responses")
    )


def approx_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features that account for over 2% of a run's calls, such as an ID stuck at a default value."""
    return run_reports.find_hot_features(
        read_table(spark, data_dir, "search_responses")
    )
