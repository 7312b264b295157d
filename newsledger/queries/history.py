"""Queries that build, incrementally update, repair and read the SCD Type 2 history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.functions.times import timestamp_literal
from newsledger.operators import history, history_reads
from newsledger.operators.feed import (
    last_version,
    get_current_snapshot,
    filter_versions_after,
)
from newsledger.operators.items import deduplicate_features
from newsledger.plans import history as jobs
from newsledger.schemas import (
    COMMIT_TIMESTAMP,
    HISTORY_CHANGE,
    HISTORY_COLUMNS,
    INSERT,
    PREIMAGE,
    SURROGATE_KEY,
)
from newsledger.sources.history_table import HistoryTable
from newsledger.sources.inputs import read_table, read_tables, table_path
from newsledger.sources.warehouse import Warehouse

SNAPSHOT_TIME = datetime(2025, 3, 8)
RELOAD_TIME = datetime(2025, 3, 1)


def _load_stored_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    table = Warehouse.scratch(spark).history
    table.adopt(table_path(data_dir, "feature_history"))
    return table


def _build_merged_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    table = _load_stored_history(spark, data_dir)
    jobs.extend(
        table,
        read_table(spark, data_dir, "feature_changes"),
        rules=history.HistoryRules(close_deleted=False),
    )
    return table


def history_first_load(
    spark: SparkSession, data_dir: str, source_version: int = 1
) -> DataFrame:
    """Run the initial load, creating one open row per feature, effective from its news timestamp."""
    table = Warehouse.scratch(spark).history
    jobs.run_initial_load(
        table,
        deduplicate_features(read_table(spark, data_dir, "car_features")),
        source_version,
    )
    return table.read().select(*HISTORY_COLUMNS)


def history_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history after merging the feed's inserts and updates and closing superseded rows."""
    return _build_merged_history(spark, data_dir).read()


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table's change feed from the incremental merge, for downstream replication."""
    return _build_merged_history(spark, data_dir).changes()


def history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by replaying the full change feed, including deletes."""
    table = Warehouse.scratch(spark).history
    jobs.rebuild(table, read_table(spark, data_dir, "feature_changes"))
    return table.read()


def history_restart_after_stop(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load a snapshot, simulate an interrupted incremental run, restart it and return the recovered history."""
    feed = read_table(spark, data_dir, "feature_changes")
    warehouse = Warehouse.scratch(spark)
    watermark = last_version(
        feed.where(F.col(COMMIT_TIMESTAMP) < timestamp_literal(snapshot_time))
    )
    snapshot = get_current_snapshot(
        feed.limit(0)
        if watermark is None
        else filter_versions_after(feed, None, watermark)
    )
    jobs.run_initial_load(warehouse.history, snapshot, watermark)
    # Simulate a run that stages its rows but fails before committing them.
    jobs.stage_extension(warehouse.history, feed)
    jobs.extend(warehouse.history, feed)
    return warehouse.history.read()


def history_resync_after_reload(
    spark: SparkSession,
    data_dir: str,
    reload_time: datetime = RELOAD_TIME,
    source_version: int = 1,
) -> DataFrame:
    """Resync the history after its source is dropped and reloaded, labeling rows 'kept', 'closed' or 'opened'."""
    table = _load_stored_history(spark, data_dir)
    source = deduplicate_features(read_table(spark, data_dir, "car_features"))
    previous_head = table.head()
    jobs.resync_after_reload(table, source, source_version, reload_time)
    still_open = table.open_rows().where(
        F.col(SURROGATE_KEY) <= previous_head.info["max_surrogate_key"]
    )
    unchanged = (
        table.closed_rows(previous_head)
        .union(still_open)
        .select(*HISTORY_COLUMNS, F.lit("kept").alias("sync_action"))
    )
    change_type = F.col(HISTORY_CHANGE)
    changed = table.changes(after=previous_head.version).where(change_type != PREIMAGE)
    return unchanged.union(
        changed.select(
            *HISTORY_COLUMNS,
            F.when(change_type == INSERT, "opened").otherwise("closed")
        )
    )


def catch_up_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history from the change feed in daily batches and return per-batch merge statistics."""
    table = Warehouse.scratch(spark).history
    jobs.catch_up(table, read_table(spark, data_dir, "feature_changes"))
    return jobs.get_merge_stats(table)


def history_skip_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compact history that skips timestamp-only updates."""
    compact_history = history.compact_replay(
        read_table(spark, data_dir, "feature_changes")
    )
    return Warehouse.scratch(spark).table("compact_history").replace(compact_history)


def history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from full snapshot exports."""
    table = Warehouse.scratch(spark).history
    jobs.rebuild_from_exports(table, read_table(spark, data_dir, "feature_exports"))
    return table.read().select(*HISTORY_COLUMNS)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and validate the stored history, returning each row with its previous surrogate key."""
    table = _load_stored_history(spark, data_dir)
    jobs.repair(table)
    return table.read_part(jobs.KEY_CHANGES)


def history_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique, gapless surrogate keys to the feed's new rows, starting after the maximum stored key."""
    feed, stored_history = read_tables(
        spark, data_dir, "feature_changes", "feature_history"
    )
    return history.gapless_keys(feed, history_reads.last_key(stored_history))


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history's current rows, ordered by feature ID."""
    return history_reads.current_rows(read_table(spark, data_dir, "feature_history"))


def history_for_feature(
    spark: SparkSession, data_dir: str, feature_id: int = 1
) -> DataFrame:
    """Return all stored versions of one feature, newest first."""
    return history_reads.get_feature_versions(
        read_table(spark, data_dir, "feature_history"), feature_id
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, current and historical row counts, the distinct feature count and the maximum surrogate key."""
    return history_reads.summary(read_table(spark, data_dir, "feature_history"))


def history_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature version in effect for each point-in-time lookup."""
    return history_reads.as_of(
        *read_tables(spark, data_dir, "history_lookups", "feature_changes")
    )
