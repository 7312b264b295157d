"""Tests for history loads, incremental merges and repairs, including reruns and interruptions."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import functions as F

from newsledger.operators import history_reads
from newsledger.operators.history import HistoryRules, gapless_keys, replay
from newsledger.operators.quality import DataQualityError, run_history_checks
from newsledger.plans import history as jobs
from newsledger.schemas import (
    CHANGES_SCHEMA,
    FEATURES_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_COLUMNS,
)
from newsledger.sources.buckets import BUCKETS_CONF_KEY
from newsledger.sources.history_table import STAT_NAMES, IDS, OPEN, HistoryTable
from newsledger.sources.inputs import read_files, read_table, table_path
from newsledger.sources.versioned import QUARANTINE, CommitConflict
from tests.support import (
    assert_rows,
    at,
    to_multiset,
    make_change_row,
    feature,
    make_dataframe,
)

SPANS = "core_feature_id core_feature_news effective_start_date effective_end_date is_current"
CHANGE_FEED = [
    make_change_row(1, "insert", 1, "a"),
    make_change_row(2, "insert", 1, "x"),
    make_change_row(1, "update_preimage", 2, "a"),
    make_change_row(1, "update_postimage", 2, "b"),
    make_change_row(1, "update_postimage", 2, "b"),
    make_change_row(2, "delete", 3, "x"),
    make_change_row(1, "delete", 4, "b"),
    make_change_row(1, "insert", 6, None),
]


@pytest.fixture
def feed(spark):
    return make_dataframe(spark, CHANGES_SCHEMA, CHANGE_FEED)


def test_delete_closes_row_and_reinsert_leaves_gap(feed):
    closed = [
        (1, "a", at(1), at(2), False),
        (1, "b", at(2), at(4), False),
        (2, "x", at(1), at(3), False),
    ]
    assert_rows(replay(feed), SPANS, [*closed, (1, None, at(6), None, True)])


def test_deletes_can_be_ignored(feed):
    closed = [(1, "a", at(1), at(2), False), (1, "b", at(2), at(6), False)]
    current = [(1, None, at(6), None, True), (2, "x", at(1), None, True)]
    assert_rows(
        replay(feed, rules=HistoryRules(close_deleted=False)), SPANS, closed + current
    )


def test_incremental_batches_match_full_replay_including_gapless_keys(
    spark, sliced, warehouse, odd_dir
):
    feed = read_table(spark, odd_dir, "feature_changes")
    history = warehouse.history
    rules = HistoryRules(gapless_keys=True)
    for up_to in (0, 200, None):
        commit = jobs.extend(history, feed, up_to, rules)
    assert to_multiset(history.read()) == to_multiset(replay(feed, rules=rules))
    assert to_multiset(
        history.read(), "core_feature_id", "start_version", "surrogate_key"
    ) == to_multiset(gapless_keys(feed))
    assert {name: commit.info[name] for name in STAT_NAMES} == history_reads.summary(
        history.read()
    ).first().asDict()


@pytest.mark.parametrize("rows", [[], [feature(1), feature(2, news_updated=None)]])
def test_initial_load_runs_once_even_if_empty(spark, warehouse, rows):
    first = jobs.run_initial_load(
        warehouse.history,
        make_dataframe(spark, FEATURES_SCHEMA, rows),
        source_version=7,
    )
    assert (first.info["source_version"], first.info["rows_opened"]) == (7, len(rows))
    assert (
        jobs.run_initial_load(
            warehouse.history,
            make_dataframe(spark, FEATURES_SCHEMA, [feature(3)]),
            source_version=8,
        )
        == first
    )


def test_delete_only_batch_advances_watermark_and_is_idempotent(warehouse, feed):
    jobs.rebuild(warehouse.history, feed.where("_commit_version <= 2"))
    commit = jobs.extend(warehouse.history, feed, up_to=4)
    assert [
        commit.info[name] for name in ("source_version", "rows_opened", "rows_closed")
    ] == [4, 0, 2]
    assert jobs.extend(warehouse.history, feed, up_to=4) == commit


def test_single_update_rewrites_one_bucket_and_reuses_id_list(
    spark, warehouse, configure
):
    configure(BUCKETS_CONF_KEY, 10)
    history = warehouse.history
    before = jobs.run_initial_load(
        history,
        make_dataframe(spark, FEATURES_SCHEMA, map(feature, range(200))),
        source_version=1,
    )
    configure(BUCKETS_CONF_KEY, 3)
    after = jobs.extend(
        history,
        make_dataframe(
            spark, CHANGES_SCHEMA, [make_change_row(7, "update_postimage", 2, "New")]
        ),
    )
    assert len(set(before.parts[OPEN].folders) & set(after.parts[OPEN].folders)) == 9
    assert after.parts[IDS] == before.parts[IDS]
    assert history.changes(after=before.version).count() == 3
    assert {name: after.info[name] for name in STAT_NAMES} == history_reads.summary(
        history.read()
    ).first().asDict()


def test_resync_after_reload_lowers_watermark_and_is_idempotent(spark, warehouse):
    history = warehouse.history
    jobs.run_initial_load(
        history,
        make_dataframe(spark, FEATURES_SCHEMA, map(feature, (1, 2, 3))),
        source_version=90,
    )
    source = make_dataframe(
        spark, FEATURES_SCHEMA, [feature(1), feature(2, "Changed"), feature(4, None)]
    )
    commit = jobs.resync_after_reload(history, source, 1, at(5))
    assert (
        commit.info["source_version"] == 1
        and jobs.resync_after_reload(history, source, 1, at(6)) == commit
    )
    closed = [
        (2, "Old news", at(0), at(5), False),
        (3, "Old news", at(0), at(5), False),
    ]
    current = [
        (1, "Old news", at(0), None, True),
        (2, "Changed", at(5), None, True),
        (4, None, at(5), None, True),
    ]
    assert_rows(history.read(), SPANS, closed + current)
    with pytest.raises(DataQualityError, match="would not equal"):
        jobs.resync_after_reload(
            history,
            make_dataframe(spark, FEATURES_SCHEMA, [feature(8), feature(8, "Twice")]),
            2,
            at(7),
        )
    assert history.head() == commit


def test_readers_see_previous_snapshot_after_interrupted_merge(warehouse, feed):
    history = warehouse.history
    jobs.extend(history, feed, up_to=1)
    before = to_multiset(history.read())
    uncommitted = jobs.stage_extension(history, feed)
    assert (to_multiset(history.read()), history.head().info["source_version"]) == (
        before,
        1,
    )

    jobs.extend(warehouse.history, feed)
    assert to_multiset(history.read(), *SPANS.split()) == to_multiset(
        replay(feed), *SPANS.split()
    )
    start_versions = (
        history.read().orderBy("surrogate_key").toArrow()["start_version"].to_pylist()
    )
    assert start_versions[:2] == [1, 1]
    with pytest.raises(CommitConflict):
        history.commit(uncommitted, "MERGE")


def test_task_retries_preserve_unique_keys_and_row_counts(
    spark, warehouse, odd_dir, configure
):
    @F.udf("boolean")
    def fail_first_attempt(flag):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("the executor is lost")
        return flag

    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = replay(read_table(spark, odd_dir, "feature_changes"))
    staged = warehouse.history.stage_whole(
        None, rows.withColumn("is_current", fail_first_attempt("is_current")), 1
    )
    keys = to_multiset(warehouse.history.read(staged), "surrogate_key")
    assert len(keys) == keys.total() == staged.info["total_records"] == rows.count()


def test_corrupt_change_feed_fails_the_run(spark, warehouse, tmp_path, configure):
    configure("spark.sql.files.ignoreCorruptFiles", True)
    # Simulate a corrupt Parquet file.
    (tmp_path / "feed.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        jobs.extend(
            warehouse.history,
            read_files(spark, [str(tmp_path / "feed.parquet")], CHANGES_SCHEMA),
        )
    assert not warehouse.history.is_loaded()


def test_replica_updated_from_change_feed_matches_history(spark, warehouse, odd_dir):
    history = warehouse.history
    feed = read_table(spark, odd_dir, "feature_changes")
    adopted = history.adopt(table_path(odd_dir, "feature_history"))
    replica = to_multiset(history.read(), *HISTORY_COLUMNS)
    jobs.extend(history, feed, up_to=100)
    jobs.extend(history, feed)
    changes = history.changes(after=adopted.version)
    is_preimage = F.col("history_change") == "update_preimage"
    replica.update(to_multiset(changes.where(~is_preimage), *HISTORY_COLUMNS))
    replica.subtract(to_multiset(changes.where(is_preimage), *HISTORY_COLUMNS))
    assert replica == to_multiset(history.read(), *HISTORY_COLUMNS)

    jobs.rebuild(history, feed)
    with pytest.raises(ValueError, match="replaced the table"):
        history.changes(after=adopted.version)


def test_catch_up_resumes_from_first_uncommitted_batch(warehouse, feed, monkeypatch):
    original_commit = HistoryTable.commit

    def fail_on_third_batch(table, staged, operation):
        if staged.info["source_version"] == 3:
            raise InterruptedError
        return original_commit(table, staged, operation)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistoryTable, "commit", fail_on_third_batch)
        jobs.catch_up(warehouse.history, feed)
    jobs.catch_up(warehouse.history, feed)
    assert_rows(
        jobs.get_merge_stats(warehouse.history),
        "batch_no to_version rows_opened rows_closed current_records",
        [
            (1, 1, 2, 0, 2),
            (2, 2, 1, 1, 2),
            (3, 3, 0, 1, 1),
            (4, 4, 0, 1, 0),
            (5, 6, 1, 0, 1),
        ],
    )


def test_each_quality_check_detects_its_violation(spark):
    def make_history_row(feature_id, start, end, is_current, key):
        effective_dates = {
            "effective_start_date": start and at(start),
            "effective_end_date": end and at(end),
        }
        return feature(
            feature_id, is_current=is_current, surrogate_key=key, **effective_dates
        )

    rows = [
        make_history_row(1, 1, 2, False, 1),
        make_history_row(1, 2, 2, False, 2),
        make_history_row(1, 2, None, True, 3),
    ]
    rows += [
        make_history_row(2, 1, None, True, 4),
        make_history_row(2, 3, None, True, 4),
        make_history_row(3, 5, 4, None, 5),
        make_history_row(4, None, None, True, 6),
    ]
    two_row_failures = ["many_current", "overlap", "repeated_surrogate_key"]
    one_row_failures = ["no_current", "flag_mismatch", "start_after_end", "null_start"]
    expected = [(name, 2, 1) for name in two_row_failures] + [
        (name, 1, 1) for name in one_row_failures
    ]
    assert_rows(
        run_history_checks(make_dataframe(spark, HISTORY_SCHEMA, rows)),
        "check_name failed_rows failed_ids",
        expected,
    )


def test_repair_keeps_or_quarantines_every_row(warehouse, odd_dir):
    history = warehouse.history
    adopted = history.adopt(table_path(odd_dir, "feature_history"))
    repaired = jobs.repair(history)
    dropped_counts = dict(
        history.read_part(QUARANTINE).groupBy("reason").sum("copies").collect()
    )
    assert set(dropped_counts) == {"no_start", "doubled_version"}
    assert (
        repaired.info["total_records"] + sum(dropped_counts.values())
        == history.read(adopted).count()
    )


def test_repair_is_not_committed_when_quality_checks_fail(
    warehouse, odd_dir, monkeypatch
):
    adopted = warehouse.history.adopt(table_path(odd_dir, "feature_history"))
    monkeypatch.setattr(jobs, "mend", lambda df, *_: df)
    with pytest.raises(DataQualityError, match="flag_mismatch"):
        jobs.repair(warehouse.history)
    assert warehouse.history.head() == adopted


def test_exported_rows_without_an_id_are_quarantined(spark, warehouse, odd_dir):
    exports = read_table(spark, odd_dir, "feature_exports")
    jobs.rebuild_from_exports(warehouse.history, exports)
    assert to_multiset(warehouse.history.read_part(QUARANTINE)) == to_multiset(
        exports.where("core_feature_id IS NULL")
    )


def test_current_rows_and_feature_versions_are_sorted(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "feature_history")
    ids = (
        history_reads.current_rows(history_df).toArrow()["core_feature_id"].to_pylist()
    )
    recency = (
        history_reads.get_feature_versions(history_df, 1)
        .toArrow()["recency"]
        .to_pylist()
    )
    assert (ids, recency) == (sorted(ids), sorted(recency))
    assert history_reads.get_feature_versions(history_df, 12_345).isEmpty()
