"""Queries over the feature table's change feed and commit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsledger.operators import commits, exports, feed, updates
from newsledger.operators.identity import resolve_identities
from newsledger.schemas import COMMIT_VERSION
from newsledger.sources.files import new_scratch_path
from newsledger.sources.inputs import read_table, read_tables
from newsledger.sources.warehouse import Warehouse

RANGE_START = datetime(2025, 3, 4)
RANGE_END = datetime(2025, 3, 11)


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest table snapshot from the change feed."""
    return feed.get_current_snapshot(read_table(spark, data_dir, "feature_changes"))


def snapshot_as_of(
    spark: SparkSession, data_dir: str, before: datetime = RANGE_END
) -> DataFrame:
    """Return the snapshot at the last version committed earlier than ``before``."""
    return commits.table_as_of(
        *read_tables(spark, data_dir, "table_commits", "feature_changes"), before
    )


def change_feed_range(
    spark: SparkSession,
    data_dir: str,
    since: datetime = RANGE_START,
    before: datetime = RANGE_END,
) -> DataFrame:
    """Return distinct change records for the versions committed in ``[since, before)``."""
    return feed.filter_time_range(
        *read_tables(spark, data_dir, "feature_changes", "table_commits"), since, before
    )


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits, newest first, with their inserted, updated and deleted row counts."""
    return commits.commit_history(
        *read_tables(spark, data_dir, "table_commits", "feature_changes")
    )


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary: latest version, row count, ID range, news timestamp range and change count."""
    return commits.table_detail(
        *read_tables(spark, data_dir, "table_commits", "feature_changes")
    )


def change_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` change records with the total record count."""
    return feed.preview_feed(read_table(spark, data_dir, "feature_changes"), rows)


def change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts and update postimages with a per-feature sequence number."""
    return feed.sequence_changes(read_table(spark, data_dir, "feature_changes"))


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's change backlog since the last version processed by a successful run."""
    return commits.pending_changes(
        *read_tables(spark, data_dir, "job_runs", "table_commits", "feature_changes")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive exports to derive the change feed they lack, and write it partitioned by version."""
    changes = exports.export_changes(read_table(spark, data_dir, "feature_exports"))
    return (
        Warehouse.scratch(spark)
        .table("export_changes")
        .replace(changes, partition_by=COMMIT_VERSION)
    )


def significant_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that warrant an alert because they changed the wording of a feature's news."""
    return updates.find_significant_updates(
        read_table(spark, data_dir, "feature_changes")
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with their old and new values."""
    return updates.get_column_changes(read_table(spark, data_dir, "feature_changes"))


def misdated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose news timestamp is ahead of the commit time or earlier than its previous value."""
    return updates.find_misdated_updates(read_table(spark, data_dir, "feature_changes"))


def recycled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that revert to earlier news text, which suggests the service returns old stories as new."""
    return updates.find_recycled_news(read_table(spark, data_dir, "feature_changes"))


def feature_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ID to the group of IDs that refer to the same entity across deletes, ID changes and renames."""
    return resolve_identities(
        read_table(spark, data_dir, "feature_changes"),
        new_scratch_path(spark, "identity"),
    )
