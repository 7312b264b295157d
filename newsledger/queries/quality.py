"""Data quality checks and cross-table reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.operators import audits, commits, quality
from newsledger.sources.inputs import read_table, read_tables


def feature_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls and duplicate IDs in the feature table and within each export."""

    def run_checks(table_name: str, *unique_within: str) -> DataFrame:
        results = quality.run_feature_checks(
            read_table(spark, data_dir, table_name), unique_within
        )
        return results.select(F.lit(table_name).alias("table_name"), "*")

    return run_checks("car_features").union(
        run_checks("feature_exports", "exported_at")
    )


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored history against SCD Type 2 constraints."""
    return quality.run_history_checks(read_table(spark, data_dir, "feature_history"))


def feed_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing change records. Recommended before building a history from the feed."""
    return audits.find_feed_gaps(read_table(spark, data_dir, "feature_changes"))


def commit_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions missing from the commit log or the change feed, or with mismatched timestamps."""
    return commits.find_commit_log_mismatches(
        *read_tables(spark, data_dir, "table_commits", "feature_changes")
    )


def history_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose current history rows do not match the source table."""
    return audits.find_source_drift(
        *read_tables(spark, data_dir, "car_features", "feature_history")
    )


def updated_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rows for features with accepted news, flagging whether each has the latest accepted text."""
    return audits.verify_news_updates(
        *read_tables(spark, data_dir, "search_responses", "feature_changes")
    )


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted responses that were never written to the feature table."""
    return audits.find_lost_updates(
        *read_tables(spark, data_dir, "search_responses", "feature_changes")
    )


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features that existed at the start of each run but were not queried during it."""
    return audits.find_coverage_gaps(
        *read_tables(spark, data_dir, "job_runs", "feature_changes", "search_responses")
    )
