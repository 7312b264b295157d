"""End-to-end CLI tests covering the warehouse lifecycle."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from newsledger.cli import main
from newsledger.operators.quality import DataQualityError


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_setup_refresh_restore_and_check(run, tmp_path, sample_data):
    data_dir = sample_data / "sf0.001"
    root = tmp_path / "warehouse"
    row_count = json.loads(
        run("setup", root, data_dir / "maker_catalog.parquet", "--time", "2025-03-01")
    )["rows"]
    assert (
        json.loads(run("extend-history", root, "--gapless-keys"))["max_surrogate_key"]
        == row_count
    )

    replay_args = ("--recorded", data_dir / "search_responses.parquet")
    run_record = json.loads(
        run(
            "refresh",
            root,
            *replay_args,
            "--time",
            "2025-03-15T03:00+01:00",
            "--calls-at-once",
            2,
        )
    )
    assert (
        run_record["run_id"],
        run_record["result_state"],
        run_record["counts"]["calls"],
    ) == (20250315020000, "success", row_count)
    assert json.loads(run("resume", root, *replay_args)) == run_record

    assert (
        json.loads(run("restore", root, 1))["updated"]
        == run_record["counts"]["updated"]
    )
    run("extend-history", root)
    assert json.loads(run("check", root)) == {"passed": True}
    assert "RESTORE" in run(
        "sql",
        root,
        "SELECT operation FROM features_commits ORDER BY commit_version DESC LIMIT 1",
    )

    (tmp_path / "ids").write_text("2\n3\nx\n")
    for day, id_args in [
        (16, ("--ids", 2, 3, "x")),
        (17, ("--ids-from", tmp_path / "ids")),
    ]:
        counts = json.loads(
            run("refresh", root, *replay_args, "--time", f"2025-03-{day}", *id_args)
        )["counts"]
        assert (counts["calls"], counts["set_aside"]) == (2, 1)
    assert run("show", root, 2) == run(
        "sql", root, "SELECT * FROM cars.features WHERE core_feature_id = 2"
    )


def test_imported_invalid_history_fails_check_until_rebuilt(run, tmp_path, sample_data):
    data_dir = sample_data / "sf0.001"
    run(
        "import",
        tmp_path,
        data_dir / "car_features.parquet",
        "--history",
        data_dir / "feature_history.parquet",
    )
    with pytest.raises(DataQualityError, match="repeated_surrogate_key"):
        run("check", tmp_path)
    resync_result = json.loads(run("resync-history", tmp_path, "--time", "2025-03-01"))
    assert resync_result["current_records"] == len(
        pq.read_table(data_dir / "car_features.parquet")[0].unique()
    )
    run("rebuild-history", tmp_path)
    assert json.loads(run("check", tmp_path)) == {"passed": True}


def test_stream_and_query_commands_write_complete_results(run, tmp_path, sample_data):
    data_dir = sample_data / "sf0.001"
    landing_dir = tmp_path / "inbox" / "feature_changes"
    landing_dir.mkdir(parents=True)
    shutil.copy(data_dir / "feature_changes.parquet", landing_dir)
    run(
        "stream",
        tmp_path / "warehouse",
        "mirror",
        landing_dir.parent,
        "--output",
        tmp_path / "mirror",
    )
    run("query", "snapshot_latest", data_dir, "--output", tmp_path / "latest")
    mirror_table = pq.read_table(
        tmp_path / "mirror", filters=[("is_deleted", "=", False)]
    )
    assert mirror_table.num_rows == pq.read_table(tmp_path / "latest").num_rows > 20
