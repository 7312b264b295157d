"""End-to-end tests for the nightly run: persisted outputs, failure recovery, reruns and concurrent runs."""

import time

import pytest

from newsledger.functions.answers import last_text
from newsledger.limits import Limits
from newsledger.operators.quality import DataQualityError
from newsledger.operators.run_reports import failure_streaks, summarize_search_usage
from newsledger.plans import refresh
from newsledger.plans.checks import check_warehouse
from newsledger.plans.history import follow, run_initial_load
from newsledger.schemas import (
    FEATURES_SCHEMA,
    PRIORITIES_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
)
from newsledger.services.base import build_text_reply
from newsledger.services.recorded import TimedRecordedService
from newsledger.sources import feature_table
from newsledger.sources.run_log import (
    CUT_SHORT,
    FAILED,
    RUNNING,
    SUCCESS,
    RunInProgress,
    RunRecord,
)
from tests.services import RecordingService, news_about
from tests.support import (
    assert_rows,
    at,
    to_multiset,
    feature,
    make_dataframe,
    response,
)

HISTORY_COLUMNS = (
    "core_feature_id core_feature_news effective_start_date effective_end_date"
)
HISTORY_AFTER_RUN = [
    (1, "Old news", at(0), at(5)),
    (1, "News on 1", at(5), None),
    (2, "Old news", at(0), None),
    (3, "Old news", at(0), None),
]


def news_none_failure(request):
    if request["core_feature_id"] == 3:
        raise ConnectionError("503 busy")
    return (
        news_about(request)
        if request["core_feature_id"] == 1
        else build_text_reply("No new updates found.")
    )


@pytest.fixture
def service(tmp_path):
    return RecordingService(tmp_path / "calls", news_none_failure)


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.features.import_rows(
        make_dataframe(
            spark, FEATURES_SCHEMA, [feature(1), feature(1), feature(2), feature(3)]
        )
    )
    follow(warehouse.history, warehouse.features)
    return warehouse


def test_run_persists_each_step_and_is_idempotent(loaded, service):
    record = refresh.run_nightly(loaded, service, at(5))
    assert record.result_state == SUCCESS
    assert [
        record.counts[name] for name in ("items", "calls", "failed_calls", "updated")
    ] == [3, 3, 1, 1]
    assert all(
        "Lane Guard feature in the Acme One" in call["prompt"]
        for call in service.calls()
    )
    assert loaded.table(refresh.WORK_LIST).head().info == {
        "items": 3,
        "lowest_id": 1,
        "highest_id": 3,
    }
    statuses = loaded.statuses(record.run_id).read()
    assert_rows(
        statuses,
        "core_feature_id processed updated",
        [(1, True, True), (2, True, False), (3, True, False)],
    )
    expected_changes = [
        ("update_preimage", "Old news", at(0)),
        ("update_postimage", "News on 1", at(5)),
    ]
    assert_rows(
        loaded.features.changes(after=0),
        "_change_type core_feature_news news_updated",
        expected_changes,
    )
    assert_rows(loaded.history.read(), HISTORY_COLUMNS, HISTORY_AFTER_RUN)
    check_warehouse(loaded)

    head_commits = loaded.features.head(), loaded.history.head()
    assert (
        refresh.run_nightly(loaded, service, at(5))
        == refresh.resume_last_run(loaded, service)
        == record
    )
    assert (loaded.features.head(), loaded.history.head()) == head_commits
    assert service.asked_ids() == [1, 2, 3]


@pytest.mark.parametrize(
    "step, asked", [("store_news", [1, 2, 3, 3]), ("follow", [1, 2, 3])]
)
def test_interrupted_run_resumes_without_repeating_successful_calls(
    loaded, service, monkeypatch, step, asked
):
    def interrupt(*_):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, step, interrupt)
        refresh.run_nightly(loaded, service, at(5), run_id=7)
    assert (loaded.runs.find(7).result_state, loaded.runs.find(7).error) == (
        FAILED,
        "InterruptedError: stopped",
    )

    assert refresh.resume_last_run(loaded, service).result_state == SUCCESS
    assert (service.asked_ids(), loaded.features.head().version) == (asked, 1)
    assert_rows(loaded.history.read(), HISTORY_COLUMNS, HISTORY_AFTER_RUN)


@pytest.mark.parametrize("run_id", [7, 8])
def test_concurrent_run_is_rejected(warehouse, service, run_id):
    with warehouse.runs.running(7, at(5)), pytest.raises(RunInProgress):
        refresh.run_nightly(warehouse, service, at(5), run_id)
    assert not service.calls()


def test_run_can_be_resumed_after_process_crash(loaded, service):
    loaded.runs.publish(
        None, "START", {}, vars(RunRecord(7, at(5).isoformat(), at(5).isoformat()))
    )
    assert loaded.runs.find(7).result_state == RUNNING
    assert refresh.resume_last_run(loaded, service).result_state == SUCCESS
    assert_rows(loaded.history.read(), HISTORY_COLUMNS, HISTORY_AFTER_RUN)


def test_run_options_enable_retry_and_skip_preamble(loaded, tmp_path):
    def fail_then_reply_with_preamble(request):
        if request["attempt"] == 1:
            raise ConnectionError("503 busy")
        return {
            "blocks": [{"text": "Let me look."}, *news_none_failure(request)["blocks"]]
        }

    options = refresh.RunOptions(attempts=2, pick_text=last_text)
    refresh.run_nightly(
        loaded,
        RecordingService(tmp_path / "calls", fail_then_reply_with_preamble),
        at(5),
        options=options,
    )
    assert_rows(loaded.history.read(), HISTORY_COLUMNS, HISTORY_AFTER_RUN)


def test_run_fails_during_outage_and_resumes_after_recovery(loaded, service, tmp_path):
    options = refresh.RunOptions(max_unanswered=0.25)
    with pytest.raises(DataQualityError, match="1 of 3 items"):
        refresh.run_nightly(loaded, service, at(5), options=options)
    assert loaded.features.head().version == 0

    recovered_service = RecordingService(tmp_path / "later")
    assert (
        refresh.resume_last_run(loaded, recovered_service, options).counts["updated"]
        == 2
    )
    assert recovered_service.asked_ids() == [3]
    assert_rows(loaded.runs.read(), "result_state error", [(SUCCESS, None)])


def test_time_limited_runs_cover_all_ids_round_robin(spark, warehouse):
    warehouse.features.import_rows(
        make_dataframe(spark, FEATURES_SCHEMA, map(feature, range(5)))
    )
    service = TimedRecordedService(
        make_dataframe(spark, RESPONSES_SCHEMA, [response(n, n) for n in range(5)])
    )
    options = refresh.RunOptions(Limits(run_seconds=1.5))
    requested_ids = []
    for day in (5, 6, 7):
        record = refresh.run_nightly(warehouse, service, at(day), options=options)
        assert (
            record.result_state,
            record.counts["asked"],
            record.counts["unasked"],
        ) == (CUT_SHORT, 2, 3)
        assert (
            refresh.run_nightly(warehouse, service, at(day))
            == refresh.resume_last_run(warehouse, service)
            == record
        )
        requested_ids.append(
            {
                feature_id
                for (feature_id,) in to_multiset(
                    warehouse.statuses(record.run_id).read(), "core_feature_id"
                )
            }
        )
    assert requested_ids == [{0, 1}, {2, 3}, {4, 0}]
    assert_rows(
        warehouse.history.open_rows(),
        "core_feature_id news_updated",
        enumerate(map(at, [7, 5, 6, 6, 7])),
    )


def test_timed_out_run_keeps_updates_and_next_run_starts_with_remaining_ids(
    loaded, tmp_path
):
    def delay_first_run(request):
        time.sleep(6 if request["run_id"] == 1 else 0)
        return news_about(request)

    service = RecordingService(tmp_path / "calls", delay_first_run)
    first = refresh.run_nightly(
        loaded,
        service,
        at(5),
        1,
        refresh.RunOptions(Limits(calls_at_once=1, run_seconds=6)),
    )
    assert (first.result_state, first.counts["updated"], first.counts["unasked"]) == (
        CUT_SHORT,
        1,
        2,
    )
    second = refresh.run_nightly(
        loaded, service, at(6), 2, refresh.RunOptions(Limits(calls_at_once=1))
    )
    assert (
        second.result_state,
        [call["core_feature_id"] for call in service.calls()],
    ) == (SUCCESS, [1, 2, 3, 1])


@pytest.mark.parametrize(
    "chosen, set_aside",
    [(2, []), ([" +2", 2, "two", 99], [("two", "bad_param"), ("99", "not_found")])],
)
def test_only_selected_features_are_requested_and_updated(
    loaded, tmp_path, chosen, set_aside
):
    service = RecordingService(tmp_path / "calls")
    record = refresh.run_nightly(loaded, service, at(5), chosen=chosen)
    assert (service.asked_ids(), record.counts["set_aside"]) == ([2], len(set_aside))
    assert_rows(loaded.features.changes(after=0), "core_feature_id", [(2,), (2,)])
    assert_rows(
        loaded.statuses(record.run_id).read(), "core_feature_id updated", [(2, True)]
    )
    parameters = loaded.choice(record.run_id).read()
    assert_rows(
        parameters.where("lookup_status <> 'found'"),
        "item_param lookup_status",
        set_aside,
    )


def test_resuming_older_failed_run_does_not_overwrite_newer_news(
    loaded, service, tmp_path
):
    with pytest.raises(DataQualityError):
        refresh.run_nightly(
            loaded,
            service,
            at(5),
            options=refresh.RunOptions(max_unanswered=0),
            chosen=[1, 3],
        )
    refresh.run_nightly(loaded, service, at(6))
    recovered_service = RecordingService(tmp_path / "later")
    assert (
        refresh.resume_last_run(loaded, recovered_service).run_time == at(5).isoformat()
    )
    assert recovered_service.asked_ids() == [3]
    assert_rows(
        loaded.features.read(),
        "core_feature_id news_updated",
        [(1, at(6)), (2, at(0)), (3, at(5))],
    )


def test_updates_are_not_committed_when_read_back_check_fails(
    loaded, service, monkeypatch
):
    monkeypatch.setattr(feature_table, "apply_changes", lambda rows, feed: rows)
    with pytest.raises(
        DataQualityError, match="1 rows were updated, but 0 were read back"
    ):
        refresh.run_nightly(loaded, service, at(5))
    assert loaded.features.head().version == 0


def test_reports_read_warehouse_call_log(loaded, service):
    refresh.run_nightly(
        loaded, service, at(5), run_id=1, options=refresh.RunOptions(attempts=2)
    )
    refresh.run_nightly(loaded, service, at(6), run_id=2)
    assert_rows(
        failure_streaks(loaded.calls()),
        "core_feature_id failed_runs failed_calls",
        [(3, 2, 3)],
    )
    usage = summarize_search_usage(loaded.calls(), loaded.features.read())
    assert_rows(usage, "run_id calls accepted_calls", [(1, 4, 1), (2, 3, 1)])


def test_features_are_requested_in_priority_order(spark, loaded, tmp_path):
    service = RecordingService(tmp_path / "calls", calls_per_wave=1)
    scores = [
        {"core_feature_id": feature_id, "score": score}
        for feature_id, score in [(1, 0.2), (3, 0.9), (9, 1.0)]
    ]
    refresh.run_nightly(
        loaded,
        service,
        at(5),
        options=refresh.RunOptions(
            priorities=make_dataframe(spark, PRIORITIES_SCHEMA, scores)
        ),
    )
    assert [call["core_feature_id"] for call in service.calls()] == [2, 3, 1]


def test_empty_work_list_overwrites_previous_list(spark, warehouse):
    table = warehouse.table(refresh.WORK_LIST)
    refresh.publish_work_list(
        table, make_dataframe(spark, FEATURES_SCHEMA, [feature(1)])
    )
    commit = refresh.publish_work_list(
        table, make_dataframe(spark, FEATURES_SCHEMA, [])
    )
    assert commit.info == {"items": 0, "lowest_id": None, "highest_id": None}
    assert table.read().isEmpty()


def test_backfill_commits_one_version_per_run_and_skips_replayed_runs(spark, loaded):
    runs = make_dataframe(
        spark,
        RUNS_SCHEMA,
        [
            {"run_id": run_id, "started_at": at(day)}
            for run_id, day in [(9, 2), (8, 3), (7, 4)]
        ],
    )
    responses = make_dataframe(
        spark,
        RESPONSES_SCHEMA,
        [response(1, 1, "First", run_id=9), response(2, 1, "Second", run_id=7)],
    )
    refresh.backfill(loaded, runs.where("run_id > 7"), responses)
    assert_rows(
        refresh.backfill(loaded, runs, responses),
        "run_id _commit_version",
        [(9, 1), (8, 2), (7, 3)],
    )
    assert_rows(
        loaded.features.read(2).where("core_feature_id = 1"),
        "core_feature_news",
        [("First",)],
    )
    versions = [
        (1, "Old news", at(0), at(2)),
        (1, "First", at(2), at(4)),
        (1, "Second", at(4), None),
    ]
    assert_rows(
        loaded.history.read().where("core_feature_id = 1"), HISTORY_COLUMNS, versions
    )


def test_check_warehouse_detects_mismatch_between_history_and_source(spark, warehouse):
    warehouse.features.import_rows(
        make_dataframe(spark, FEATURES_SCHEMA, [feature(1, None), feature(2)])
    )
    run_initial_load(
        warehouse.history,
        make_dataframe(spark, FEATURES_SCHEMA, [feature(1, "")]),
        source_version=0,
    )
    with pytest.raises(DataQualityError, match="values_differ"):
        check_warehouse(warehouse)
