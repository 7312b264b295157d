"""Jobs that load, incrementally update, rebuild and repair the SCD Type 2 history table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.operators import history as versions
from newsledger.operators.audits import find_source_drift
from newsledger.operators.exports import build_history_from_exports, get_rows_without_id
from newsledger.operators.feed import EVENT_TYPES, is_change_type, filter_versions_after
from newsledger.operators.history import HistoryRules
from newsledger.operators.ordered import with_bisect_index
from newsledger.operators.quality import (
    DataQualityError,
    run_history_checks,
    require_checks_passed,
)
from newsledger.operators.repair import deduplicate_history, get_dropped_rows, mend
from newsledger.operators.resync import match_open_rows_to_source, resync
from newsledger.schemas import (
    BIGINT,
    COMMIT_TIMESTAMP,
    ID,
    START_VERSION,
    COMMIT_VERSION,
    schema,
)
from newsledger.sources.buckets import Buckets
from newsledger.sources.feature_table import FeatureTable
from newsledger.sources.files import Folder, written
from newsledger.sources.history_table import HistoryTable, StagedHistory
from newsledger.sources.inputs import records_to_df
from newsledger.sources.versioned import Commit, Part

log = logging.getLogger(__name__)

KEY_CHANGES = "key_changes"
GROWTH_LOG = schema(
    batch_no=BIGINT,
    to_version=BIGINT,
    rows_opened=BIGINT,
    rows_closed=BIGINT,
    total_records=BIGINT,
    current_records=BIGINT,
    unique_features=BIGINT,
)
_MERGE = "MERGE"


class Extent(NamedTuple):
    """Change feed statistics computed in one pass: the last version, event count and affected id buckets."""

    last_version: int | None
    events: int
    buckets: list[int]

    @staticmethod
    def aggregates(buckets: Buckets) -> list[Column]:
        is_event = is_change_type(*EVENT_TYPES)
        return [
            F.max(COMMIT_VERSION),
            F.count_if(is_event),
            F.collect_set(F.when(is_event, buckets.of_key(ID))),
        ]

    @classmethod
    def of(cls, feed: DataFrame, buckets: Buckets) -> "Extent":
        return cls(*feed.agg(*cls.aggregates(buckets)).first())


def follow(
    history: HistoryTable, source: FeatureTable, rules: HistoryRules = HistoryRules()
) -> Commit:
    """Sync the history to the latest source version, from a snapshot on the first load and the change feed afterwards."""
    latest_version = source.head().version
    if not history.is_loaded():
        return run_initial_load(
            history, source.read(latest_version), latest_version, rules
        )
    watermark = history.head().info["source_version"]
    return extend(history, source.changes(watermark), latest_version, rules)


def run_initial_load(
    history: HistoryTable,
    features: DataFrame,
    source_version: int | None,
    rules: HistoryRules = HistoryRules(),
) -> Commit:
    """Initialize the history from the source's distinct rows at ``source_version``. No-op if it is already loaded.

    If the rows have a ``last_version`` column, it is used as their start version.
    """
    base = history.create()
    if history.is_loaded():
        return base
    start_version = (
        F.col("last_version")
        if "last_version" in features.columns
        else F.lit(source_version)
    )
    inserts = versions.as_inserts(
        versions.build_initial_history(features, start_version, rules)
    )
    return _log_commit(
        history.commit(
            history.stage_increment(base, inserts, source_version), "FIRST LOAD"
        )
    )


def extend(
    history: HistoryTable,
    feed: DataFrame,
    up_to: int | None = None,
    rules: HistoryRules = HistoryRules(),
    extent: Extent | None = None,
) -> Commit:
    """Merge unprocessed feed versions into the history, through ``up_to`` (default: the feed's last version).

    Only the affected id buckets are read and written. Passing a precomputed ``extent`` saves a scan of the changes.
    """
    staged = stage_extension(history, feed, up_to, rules, extent)
    return _log_commit(history.commit(staged, _MERGE)) if staged else history.head()


def stage_extension(
    history: HistoryTable,
    feed: DataFrame,
    up_to: int | None = None,
    rules: HistoryRules = HistoryRules(),
    extent: Extent | None = None,
) -> StagedHistory | None:
    """Stage the merge for ``extend``, or return None if there are no new versions. Readers see it only after the commit."""
    base = history.create()
    watermark = base.info["source_version"]
    extent = extent or Extent.of(
        filter_versions_after(feed, watermark, up_to), Buckets.of(history.spark, base)
    )
    up_to = extent.last_version if up_to is None else up_to
    if up_to is None or (watermark is not None and up_to <= watermark):
        return None
    changes = filter_versions_after(feed, watermark, up_to)
    max_surrogate_key = base.info["max_surrogate_key"]
    open_rows = history.open_rows(base, extent.buckets)
    merged = versions.merge(
        open_rows,
        changes,
        max_surrogate_key,
        rules,
        base.info["current_records"],
        extent.events,
    )
    return history.stage_increment(base, merged, up_to, extent.buckets)


def resync_after_reload(
    history: HistoryTable, source: DataFrame, source_version: int, at: datetime
) -> Commit:
    """Resync the history with the distinct rows in ``source`` after the source was dropped and reloaded at time ``at``.

    Deleted or changed rows are closed and new ones are opened. ``source_version`` becomes the history's watermark even
    if it is lower than the previous one. Nothing is published unless the resulting current rows match the source.
    """
    base = history.create()
    with Folder.temporary(history.spark, "resync") as temp_dir:
        joined = match_open_rows_to_source(
            history.open_rows(base), source, base.info["current_records"]
        )
        comparison, _ = written(joined, f"{temp_dir.path}/compared", rows=F.count("*"))
        changes = resync(
            comparison, source, at, source_version, base.info["max_surrogate_key"]
        )
        staged = history.stage_increment(base, changes, source_version)
    if not find_source_drift(source, history.open_rows(staged)).isEmpty():
        raise DataQualityError("the current rows would not equal the reloaded source")
    if (
        not staged.info["rows_opened"] + staged.info["rows_closed"]
        and base.info["source_version"] == source_version
    ):
        return base
    return _log_commit(history.commit(staged, "RESYNC"))


def rebuild(
    history: HistoryTable, feed: DataFrame, rules: HistoryRules = HistoryRules()
) -> Commit:
    """Rebuild the history by replaying the full change feed. ``extend`` can continue incrementally from the result."""
    base = history.latest()
    up_to, event_count, _ = Extent.of(feed, Buckets.of(history.spark))
    replayed = versions.replay(
        filter_versions_after(feed, None, up_to), rules=rules, event_count=event_count
    )
    return _log_commit(
        history.commit(history.stage_whole(base, replayed, up_to), "REPLAY")
    )


def rebuild_from_exports(history: HistoryTable, exports: DataFrame) -> Commit:
    """Rebuild the history from a series of full exports. Rows without an id are quarantined."""
    staged = history.stage_whole(
        history.latest(), build_history_from_exports(exports), None
    )
    return _log_commit(
        history.commit(
            staged,
            "REPLAY EXPORTS",
            quarantine=history.stage(get_rows_without_id(exports)),
        )
    )


def repair(history: HistoryTable) -> Commit:
    """Publish a repaired version of the history if it passes all checks.

    The commit's ``quarantine`` part holds the dropped rows. ``key_changes`` lists the repaired rows with their
    previous surrogate keys, for use by tables that reference them.
    """
    base = history.head()
    existing_rows = history.read(base)
    with Folder.temporary(history.spark, "repair") as temp_dir:
        deduplicated, counts = written(
            deduplicate_history(existing_rows),
            f"{temp_dir.path}/kept",
            rows=F.count("*"),
        )
        repaired = mend(deduplicated, base.info["max_surrogate_key"], counts["rows"])
        staged = history.stage_whole(base, repaired, base.info["source_version"])
        quarantine = history.stage(get_dropped_rows(existing_rows, deduplicated))
    require_checks_passed(run_history_checks(history.read(staged)))
    key_changes = Part.of(repaired.drop(START_VERSION).schema, *staged.row_folders)
    return _log_commit(
        history.commit(
            staged, "REPAIR", quarantine=quarantine, **{KEY_CHANGES: key_changes}
        )
    )


def catch_up(
    history: HistoryTable, feed: DataFrame, rules: HistoryRules = HistoryRules()
) -> None:
    """Process the change feed backlog in daily batches, committing after each one.

    The backlog is first materialized, partitioned by batch, so it is scanned once rather than once per day.
    """
    base = history.create()
    backlog = filter_versions_after(feed, base.info["source_version"])
    daily_max_versions = backlog.groupBy(F.col(COMMIT_TIMESTAMP).cast("date")).agg(
        F.max(COMMIT_VERSION).alias(COMMIT_VERSION)
    )
    end_versions = sorted({row[COMMIT_VERSION] for row in daily_max_versions.collect()})
    if not end_versions:
        return
    batch_boundaries = F.from_json(F.lit(str(end_versions)), "array<bigint>")
    tracked_changes = rules.counted(
        filter_versions_after(backlog, None, end_versions[-1])
    )
    changes = with_bisect_index(
        tracked_changes,
        "batch",
        F.col(COMMIT_VERSION),
        batch_boundaries,
        len(end_versions),
    )
    with Folder.temporary(history.spark, "backlog") as temp_dir:
        batches, _ = written(
            changes, f"{temp_dir.path}/batches", "batch", rows=F.count("*")
        )
        batch_stats = (
            batches.groupBy("batch")
            .agg(*Extent.aggregates(Buckets.of(history.spark, base)))
            .collect()
        )
        extents = {batch_id: Extent(*values) for batch_id, *values in batch_stats}
        for batch_id, end_version in enumerate(end_versions):
            extent = extents.get(batch_id, Extent(end_version, 0, []))
            extend(
                history,
                batches.where(F.col("batch") == batch_id),
                end_version,
                rules,
                extent,
            )


def get_merge_stats(history: HistoryTable) -> DataFrame:
    """Return one row per merge with the number of rows opened and closed and the resulting history size."""
    merges = [commit.info for commit in history.commits() if commit.operation == _MERGE]
    records = [
        {"batch_no": batch_no, "to_version": info["source_version"], **info}
        for batch_no, info in enumerate(reversed(merges), start=1)
    ]
    return records_to_df(history.spark, GROWTH_LOG, records)


def _log_commit(commit: Commit) -> Commit:
    log.info(
        "history version %d (%s): %s", commit.version, commit.operation, commit.info
    )
    return commit
