"""Tests for versioned table commits, the feature table and its change feed."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from newsledger.operators.audits import find_feed_gaps
from newsledger.operators.feed import diff_snapshots, get_current_snapshot
from newsledger.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA
from newsledger.sources.feature_table import ConstraintViolation
from newsledger.sources.files import SHARED_FOLDER_SETTING, Folder, new_scratch_path
from newsledger.sources.inputs import read_files
from newsledger.sources.versioned import ROWS, CommitConflict, TableNotFound
from tests.support import assert_rows, at, to_multiset, feature, make_dataframe


def sync_table(table, target_rows):
    """Commit the changes needed to make the table match ``target_rows``."""
    return table.commit(
        table.head(),
        diff_snapshots(
            table.read(), make_dataframe(table.spark, FEATURES_SCHEMA, target_rows)
        ),
        "MERGE",
    )


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(TableNotFound):
        table.read()
    previous_snapshot_df = table.replace(spark.range(2))
    staged = table.stage(spark.range(5))
    assert table.read().count() == 2
    table.publish(table.head(), "REPLACE", {ROWS: staged})
    assert (table.read().count(), previous_snapshot_df.count()) == (5, 2)


def test_second_commit_on_same_base_raises_conflict(warehouse):
    table = warehouse.table("numbers")
    base_commit = table.publish(None, "CREATE", {})
    table.publish(base_commit, "FIRST", {})
    with pytest.raises(CommitConflict):
        table.publish(base_commit, "SECOND", {})
    assert [commit.operation for commit in table.commits()] == ["FIRST", "CREATE"]


def test_finds_latest_commit_for_any_log_length(warehouse):
    table, commit = warehouse.table("numbers"), None
    for _ in range(10):
        assert table.latest() == commit
        commit = table.publish(commit, "STEP", {})


def test_every_version_is_readable_and_matches_change_feed(spark, warehouse):
    table = warehouse.features
    table.create(not_null=False)
    initial_rows = [feature(n) for n in range(40)]
    snapshots = [
        initial_rows,
        [feature(0, None), *initial_rows[1:]],
        [feature(0, "It's C:\\new\n"), *initial_rows[2:]],
        [feature(n, "Rewritten") for n in range(20, 60)],
    ]
    commits = [sync_table(table, snapshot) for snapshot in snapshots]
    assert [table.load(commit.parts[ROWS]).count() for commit in commits] == list(
        map(len, snapshots)
    )
    for version, snapshot in enumerate([[], *snapshots]):
        expected = to_multiset(make_dataframe(spark, FEATURES_SCHEMA, snapshot))
        assert to_multiset(table.read(version)) == expected
        assert (
            to_multiset(
                get_current_snapshot(table.changes(up_to=version)), *FEATURE_COLUMNS
            )
            == expected
        )
    assert find_feed_gaps(table.changes()).isEmpty()
    assert_rows(
        table.commit_log().where("commit_version > 0"),
        "commit_version inserted updated deleted rows",
        [(1, 40, 0, 0, 40), (2, 0, 1, 0, 40), (3, 0, 1, 1, 39), (4, 20, 20, 19, 40)],
    )
    with pytest.raises(ValueError, match="does not exist"):
        table.read(5)


def test_not_null_violation_rejects_entire_commit(warehouse):
    table = warehouse.features
    initial_commit = table.create(not_null=True)
    with pytest.raises(ConstraintViolation):
        sync_table(table, [feature(1), feature(2, car_model=None)])
    assert table.head() == initial_commit


def test_imports_32_bit_ids_and_timezone_aware_timestamps(spark, warehouse, tmp_path):
    legacy_columns = {
        "core_feature_id": F.lit(7),
        "news_updated": F.expr("TIMESTAMP '2025-03-09 02:30:00Z'"),
    }
    make_dataframe(spark, FEATURES_SCHEMA, [feature(7)]).withColumns(
        legacy_columns
    ).write.parquet(str(tmp_path / "older"))
    warehouse.features.import_rows(
        read_files(spark, [str(tmp_path / "older")], FEATURES_SCHEMA)
    )
    assert_rows(
        warehouse.features.read(), "core_feature_id news_updated", [(7, at(9, 9_000))]
    )


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), Folder.temporary(spark, "trial") as folder:
        folder.write_text("note", "half done")
        raise InterruptedError
    path = Path(urlparse(folder.path).path)
    assert path.parent.exists() and not path.exists()


def test_scratch_paths_are_under_shared_folder(spark):
    path = Path(urlparse(new_scratch_path(spark, "trial")).path)
    assert path.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))


def test_scratch_path_requires_shared_folder_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "trial")
