"""Tests that streaming output is independent of arrival order, batching, duplicates and restarts."""

import random
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsledger.queries import streams_sql
from newsledger.schemas import (
    CHANGES_SCHEMA,
    FEATURES_SCHEMA,
    RESPONSES_SCHEMA,
    SURROGATE_KEY,
)
from newsledger.sources.inputs import read_table, table_path
from newsledger.sources.versioned import ROWS
from newsledger.streaming import runner
from newsledger.streaming.digest import UpdateDigest
from newsledger.streaming.history import StreamedHistory
from newsledger.streaming.mirror import TableMirror
from newsledger.streaming.responses import CallHealth, LiveFeatureTable, UnansweredTasks
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_tables_equal,
    at,
    to_multiset,
    make_change_row,
    feature,
    make_dataframe,
    response,
    run_sql,
    count_shuffles_with_column,
    mask_new_keys,
)

FINAL_TABLES = {
    StreamedHistory: streams_sql.STREAM_HISTORY,
    TableMirror: streams_sql.STREAM_TABLE_MIRROR,
    UpdateDigest: streams_sql.STREAM_UPDATE_DIGEST,
    LiveFeatureTable: streams_sql.STREAM_APPLY_RESPONSES,
    CallHealth: streams_sql.STREAM_CALL_HEALTH,
    UnansweredTasks: streams_sql.STREAM_UNANSWERED_TASKS,
}


@pytest.fixture
def deliver(tmp_path, configure):
    """Return a function that writes one batch per input log of a sink and runs its query until they are merged."""
    configure("spark.sql.shuffle.partitions", 2)

    def process_batches(sink, *batches):
        for (log_name, schema), rows in zip(sink.logs.items(), batches, strict=True):
            Path(tmp_path, "inbox", log_name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, schema),
                tmp_path / "inbox" / log_name / f"{uuid4()}.parquet",
            )
        runner.start(sink, str(tmp_path / "inbox")).awaitTermination()
        return sink.head()

    return process_batches


@pytest.mark.parametrize("kind", FINAL_TABLES)
def test_out_of_order_and_duplicate_batches_produce_same_table(
    spark, tmp_path, odd_dir, deliver, kind
):
    sink = kind(spark, str(tmp_path / "table"))
    if kind is LiveFeatureTable:
        sink.start_from(read_table(spark, odd_dir, "car_features"))
    logs = [
        pq.read_table(table_path(odd_dir, log_name)).to_pylist()
        for log_name in sink.logs
    ]
    logs = [random.Random(5).sample(rows, len(rows)) for rows in logs]
    for batches in zip(
        *(
            (rows[0::3], rows[1::3], rows[0::3], [], rows[2::3] + rows[1::6])
            for rows in logs
        )
    ):
        deliver(sink, *batches)

    actual_table = sink.read().toArrow()
    if SURROGATE_KEY in actual_table.column_names:
        actual_table = mask_new_keys(actual_table)
    assert_tables_equal(actual_table, run_sql(odd_dir, FINAL_TABLES[kind]))
    stored_df = spark.read.parquet(*sink.head().parts[ROWS].folders)
    assert (
        actual_table.num_rows
        == (
            stored_df.where("_change_type <> 'delete'")
            if kind is StreamedHistory
            else stored_df
        ).count()
    )


def test_late_version_corrects_predecessor_and_preserves_surrogate_keys(
    spark, tmp_path, deliver
):
    history = StreamedHistory(spark, str(tmp_path / "table"))
    deliver(
        history,
        [
            make_change_row(1, "insert", 1),
            make_change_row(1, "insert", 5),
            make_change_row(1, "delete", 7),
        ],
    )
    original_keys = to_multiset(history.read(), "start_version", SURROGATE_KEY)
    late_changes = [
        make_change_row(1, "insert", 3, "Late"),
        make_change_row(1, "update_postimage", 5, "Wins"),
        make_change_row(1, "insert", 7, "Back"),
    ]
    deliver(history, late_changes)

    expected_intervals = [
        ("Old news", at(1), at(3)),
        ("Late", at(3), at(5)),
        ("Wins", at(5), at(7)),
        ("Back", at(7), None),
    ]
    assert_rows(
        history.read(),
        "core_feature_news effective_start_date effective_end_date",
        expected_intervals,
    )
    assert original_keys < to_multiset(history.read(), "start_version", SURROGATE_KEY)
    rows_before_replay = to_multiset(history.read())
    deliver(history, late_changes)
    assert to_multiset(history.read()) == rows_before_replay


def test_large_batch_with_late_row_does_not_shuffle_unaffected_rows(
    spark, tmp_path, sliced
):
    history = StreamedHistory(spark, str(tmp_path))
    history.merge(
        make_dataframe(
            spark,
            CHANGES_SCHEMA,
            [
                make_change_row(n, "insert", version)
                for n in range(20)
                for version in (2, 4, 6)
            ],
        ),
        0,
    )
    batch_df = make_dataframe(
        spark,
        CHANGES_SCHEMA,
        [
            make_change_row(0, "insert", 3),
            *(make_change_row(n, "insert", 8) for n in range(18, 2_000)),
        ],
    )
    affected_df, unaffected_df = history.divide(history.read_part(ROWS), batch_df)
    assert_rows(
        affected_df,
        "core_feature_id _commit_version",
        [(0, 2), (0, 4), (0, 6), (18, 6), (19, 6)],
    )
    assert (
        unaffected_df.count(),
        count_shuffles_with_column(unaffected_df, "core_feature_news"),
    ) == (55, 0)


def test_responses_for_unknown_ids_are_quarantined_once(spark, tmp_path, deliver):
    table = LiveFeatureTable(spark, str(tmp_path / "table"))
    table.start_from(make_dataframe(spark, FEATURES_SCHEMA, [feature(1), feature(2)]))
    for _ in range(2):
        deliver(
            table, [response(5, 1, "Newer"), response(4, 1, "Older"), response(6, 99)]
        )
    assert_rows(
        table.read(),
        "core_feature_id core_feature_news fresh_answers",
        [(1, "Newer", 2), (2, "Old news", 0)],
    )
    assert_rows(
        table.unknown_responses(),
        "response_id core_feature_id text",
        [(6, 99, "Fresh news")],
    )


@pytest.mark.parametrize(
    "kind, counter", [(CallHealth, "calls"), (LiveFeatureTable, "fresh_answers")]
)
def test_failure_between_merge_and_checkpoint_does_not_double_count(
    spark, tmp_path, kind, counter
):
    class FailAfterMergeSink(kind):
        def merge(self, batch_df, batch_id):
            super().merge(batch_df, batch_id)
            raise InterruptedError("stopped before the progress was saved")

    input_dir = tmp_path / "inbox"
    sink = kind(spark, str(tmp_path / "table"))
    if kind is LiveFeatureTable:
        sink.start_from(make_dataframe(spark, FEATURES_SCHEMA, [feature(1)]))
    (input_dir / "search_responses").mkdir(parents=True)
    for response_id in (1, 2):
        pq.write_table(
            make_arrow_table([response(response_id, 1)], RESPONSES_SCHEMA),
            input_dir / "search_responses" / f"{response_id}.parquet",
        )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        runner.start(
            FailAfterMergeSink(spark, sink.path), str(input_dir), files_per_batch=1
        ).awaitTermination()

    for _ in range(2):
        runner.start(sink, str(input_dir), files_per_batch=1).awaitTermination()
        assert [commit.operation for commit in sink.commits()] == [
            "MERGE",
            "MERGE",
            "CREATE",
        ]
    assert_rows(sink.read(), counter, [(2,)])


def test_batch_rewrites_only_affected_buckets(spark, tmp_path, deliver):
    mirror = TableMirror(spark, str(tmp_path / "table"))
    folders_before = (
        deliver(mirror, [make_change_row(n, "insert", 1) for n in range(50)])
        .parts[ROWS]
        .folders
    )
    folders_after = (
        deliver(mirror, [make_change_row(7, "delete", 2)]).parts[ROWS].folders
    )
    assert (
        len(folders_before)
        == len(folders_after)
        == len(set(folders_before) & set(folders_after)) + 1
        > 1
    )
    assert_rows(
        mirror.read(), "core_feature_id is_deleted", [(n, n == 7) for n in range(50)]
    )


def item(task_id: int) -> dict:
    return {
        "task_id": task_id,
        "run_id": 1,
        "item_param": str(task_id),
        "started_at": at(2),
    }


def call(
    response_id: int, task_id: int, delay_seconds: float, failed: bool = False
) -> dict:
    error = "made up for the test" if failed else None
    return response(
        response_id,
        1,
        task_id=task_id,
        finished_at=at(2, delay_seconds),
        error_message=error,
    )


def test_joining_items_to_calls_keeps_no_streaming_state(spark, tmp_path):
    sink = UnansweredTasks(spark, str(tmp_path / "table"))
    input_dir = tmp_path / "inbox"
    logs = [item(n) for n in range(200)], [
        call(n, n, 1, failed=n < 2) for n in range(200)
    ]
    for (log_name, schema), rows in zip(sink.logs.items(), logs, strict=True):
        (input_dir / log_name).mkdir(parents=True)
        pq.write_table(
            make_arrow_table(rows, schema), input_dir / log_name / "0.parquet"
        )
    query = runner.start(sink, str(input_dir))
    query.awaitTermination()

    assert_rows(sink.read(), "task_id failed_calls", [(0, 1), (1, 1)])
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0


@pytest.mark.parametrize("large", [False, True])
def test_early_late_and_duplicate_rows_resolve_each_item_once(
    request, spark, tmp_path, deliver, large
):
    if large:
        request.getfixturevalue("sliced")
    sink = UnansweredTasks(spark, str(tmp_path / "table"))
    sink.max_call_folders = 2
    early_calls = [call(1, 1, 0), call(2, 2, 5, True)]
    hot_key_calls = [call(100 + n, 4, n % 3, True) for n in range(60)]
    deliver(sink, [], early_calls + hot_key_calls[:40])
    deliver(
        sink,
        [item(n) for n in (1, 2, 3, 4, 4)],
        [call(3, 3, -1e-6), call(4, 3, 300.000001), *hot_key_calls[20:]],
    )
    assert_rows(sink.read(), "task_id failed_calls", [(2, 1), (3, 0), (4, 60)])

    deliver(
        sink,
        [],
        [
            call(5, 2, 300),
            call(6, 3, 300, True),
            call(7, 3, 301, True),
            call(8, 1, 9, True),
        ],
    )
    commit = deliver(sink, [item(n) for n in range(1, 6)], hot_key_calls)
    assert_rows(sink.read(), "task_id failed_calls", [(3, 1), (4, 60), (5, 0)])
    assert len(commit.parts["calls"].folders) == 2


def test_hash_collision_with_batch_key_preserves_item_count(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("newsledger.streaming.sink._CELLS", 1)
    sink = UnansweredTasks(spark, str(tmp_path / "table"))
    deliver(
        sink, [item(n) for n in range(20)], [call(n, n, 1, True) for n in range(20)]
    )
    deliver(sink, [], [call(20, 7, 2, True)])
    assert_rows(
        sink.read(), "task_id failed_calls", [(n, 1 + (n == 7)) for n in range(20)]
    )
