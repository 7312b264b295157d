"""Tests for service calls: concurrency limits, per-row error handling, retries and idempotency."""

import os
import re
import time
from collections import defaultdict
from itertools import accumulate

import pytest

from newsledger.limits import Limits
from newsledger.operators.responses import RUN_ITEM_KEY
from newsledger.plans import calls
from newsledger.queries.refresh import bounded_fan_out
from newsledger.schemas import RESPONSES_SCHEMA
from newsledger.services.base import FunctionService, build_text_reply
from newsledger.services.fan_out import call_service
from newsledger.services.recorded import ReplayService, build_requests_from_log
from newsledger.sources.answer_log import AnswerLog
from newsledger.sources.inputs import read_table
from tests.services import RecordingService, news_about
from tests.support import (
    assert_rows,
    make_dataframe,
    get_physical_plan,
    response,
    write_tables,
)


def requests(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS task_id", "1L AS run_id", "id AS core_feature_id", "'News?' AS prompt"
    )


def get_peak_concurrency(recorded_calls: list[dict]) -> int:
    events = sorted(
        [(call["began"], 1) for call in recorded_calls]
        + [(call["ended"], -1) for call in recorded_calls]
    )
    return max(accumulate(delta for _, delta in events))


@pytest.mark.parametrize("limit", [3, 10])
def test_calls_run_concurrently_within_limit(spark, warehouse, tmp_path, limit):
    def respond_with_delay(request):
        time.sleep(0.1)
        return news_about(request)

    service = RecordingService(tmp_path / "calls", respond_with_delay)
    calls.ask(
        warehouse.answers(1),
        requests(spark, 12 * limit).repartition(30),
        service,
        Limits(calls_at_once=limit),
    )
    assert service.asked_ids() == list(range(12 * limit))
    assert 1 < get_peak_concurrency(service.calls()) <= limit
    assert {(call["searches"], call["output_tokens"]) for call in service.calls()} == {
        (5, 1024)
    }


def test_call_failures_are_isolated_per_row(spark, warehouse, tmp_path):
    def inject_failure(request):
        match request["core_feature_id"]:
            case 0:
                raise ConnectionError("503 busy")
            case 1:
                raise TimeoutError
            case 2:
                time.sleep(30)
            case 3:
                return {"blocks": "no list"}
            case 4:
                return {"error_message": ""}
            case 5:
                raise SystemExit("the client gave up")
            case 6:
                os._exit(1)
        return build_text_reply("Fine")

    answer_log = warehouse.answers(1)
    service = RecordingService(tmp_path / "calls", inject_failure)
    calls.ask(
        answer_log, requests(spark, 9), service, Limits(calls_at_once=1, item_seconds=1)
    )
    timeout_message = "no answer within 1 seconds"
    failures = [
        (0, "error", "503 busy"),
        (1, "timeout", timeout_message),
        (2, "timeout", timeout_message),
        (3, "error", "unreadable reply"),
    ]
    failures += [
        (4, "error", ""),
        (5, "error", "the client gave up"),
        (6, "error", "the calling process died"),
    ]
    assert_rows(
        answer_log.read(),
        "task_id call_status error_message",
        [*failures, (7, "ok", None), (8, "ok", None)],
    )


def test_rereading_or_resubmitting_does_not_repeat_calls(spark, warehouse, tmp_path):
    service = RecordingService(tmp_path / "calls")
    answer_log = warehouse.answers(1)
    for _ in range(2):
        calls.ask(answer_log, requests(spark, 5), service)
        assert answer_log.read().where("call_status = 'ok'").count() == 5
    assert service.asked_ids() == [0, 1, 2, 3, 4]


def test_resume_between_batches_sends_only_pending_requests(
    spark, warehouse, tmp_path, monkeypatch
):
    service = RecordingService(tmp_path / "calls", calls_per_wave=10)
    answer_log = warehouse.answers(1)
    original_append = AnswerLog.append

    def append_then_interrupt(log, df, attempt):
        original_append(log, df, attempt)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AnswerLog, "append", append_then_interrupt)
        calls.ask(answer_log, requests(spark, 30), service)
    assert service.asked_ids() == list(range(10))
    calls.ask(answer_log, requests(spark, 30), service)
    assert service.asked_ids() == list(range(30))


@pytest.mark.parametrize("calls_per_wave", [2, 1_000, None])
def test_no_call_starts_after_deadline(spark, warehouse, tmp_path, calls_per_wave):
    service = RecordingService(
        tmp_path / "calls", lambda request: time.sleep(1) or {}, calls_per_wave
    )
    answer_log = warehouse.answers(1)
    calls.ask(
        answer_log,
        requests(spark, 40),
        service,
        Limits(calls_at_once=2, run_seconds=3),
        time_limited=True,
    )
    start_times = [call["began"] for call in service.calls()]
    assert len(start_times) == answer_log.totals()["calls"] <= 6
    assert all(start_time < min(start_times) + 3 for start_time in start_times)


def test_timed_out_call_is_terminated_before_next_call_starts(
    spark, warehouse, tmp_path
):
    def write_heartbeats_forever(request, limits):
        while True:
            with (tmp_path / "signs").open("a") as file:
                print(request["task_id"], time.time(), file=file)
            time.sleep(0.02)

    answer_log = warehouse.answers(1)
    calls.ask(
        answer_log,
        requests(spark, 6),
        FunctionService(write_heartbeats_forever),
        Limits(calls_at_once=2, item_seconds=1),
    )
    returned_at = time.time()
    heartbeats = defaultdict(list)
    assert_rows(answer_log.read(), "call_status", [("timeout",)] * 6)
    for task_id, timestamp in map(
        str.split, (tmp_path / "signs").read_text().splitlines()
    ):
        heartbeats[task_id].append(float(timestamp))
    assert (
        get_peak_concurrency(
            [
                {"began": min(timestamps), "ended": max(timestamps)}
                for timestamps in heartbeats.values()
            ]
        )
        <= 2
    )
    assert len(heartbeats) == 6 and max(map(max, heartbeats.values())) < returned_at


def test_custom_service_receives_prompts_and_response_ids_are_preserved(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        search_responses=[response(5, 1), response(6, 2), response(7, 3, task_id=6)],
    )
    service = RecordingService(
        tmp_path / "calls",
        lambda request: {"response_id": 0, **build_text_reply(request["prompt"])},
    )
    result_df = bounded_fan_out(spark, data_dir, service)
    assert_rows(
        result_df,
        "task_id response_id call_status block_count",
        [(5, 5, "ok", 1), (6, 6, "ok", 1)],
    )
    assert all(
        f"feature {call['core_feature_id']}?" in call["prompt"]
        for call in service.calls()
    )


def test_replayed_blocks_are_shuffled_once_and_excluded_from_requests(
    spark, odd_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    responses_df = read_table(spark, odd_dir, "search_responses")
    service = ReplayService(responses_df)
    prepared_df = service.prepare(
        build_requests_from_log(responses_df, RUN_ITEM_KEY, attempts=3).selectExpr(
            "*", "1L AS attempt"
        )
    )
    assert "blocks" not in get_physical_plan(prepared_df)
    plan = get_physical_plan(call_service(prepared_df, service, Limits()))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    assert (
        sum(bool(re.search("blocks#|first#", columns)) for columns in shuffle_inputs)
        == 1
    )


def test_retries_only_failed_items(spark, warehouse, tmp_path):
    def fail_until_attempt_exceeds_id(request):
        if request["attempt"] <= request["core_feature_id"]:
            raise ConnectionError("503 busy")
        return news_about(request)

    service = RecordingService(tmp_path / "calls", fail_until_attempt_exceeds_id)
    outcomes_table = warehouse.table("outcomes")
    outcomes_df = calls.retry_and_publish_outcomes(
        warehouse.answers(1), outcomes_table, requests(spark, 4), service
    )
    assert service.asked_ids() == [0, 1, 1, 2, 2, 2, 3, 3, 3]
    assert_rows(
        outcomes_df,
        "attempts new_news",
        [(1, "News on 0"), (2, "News on 1"), (3, "News on 2"), (3, None)],
    )
    assert_rows(outcomes_table.read_part("gave_up"), "core_feature_id", [(3,)])


def test_retry_queue_and_exhausted_items_are_stored_separately(spark, warehouse):
    failures = [
        response(n, feature_id, error_message="")
        for n, feature_id in enumerate([1, 2, 2, 2, 3])
    ]
    table = warehouse.table("retries")
    calls.publish_retry_queue(
        table,
        make_dataframe(
            spark,
            RESPONSES_SCHEMA,
            [*failures, failures[0], failures[0], response(9, 3)],
        ),
    )
    assert_rows(table.read_part("retry"), "core_feature_id attempts", [(1, 1)])
    assert_rows(table.read_part("give_up"), "core_feature_id attempts", [(2, 3)])
