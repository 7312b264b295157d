"""Call the search service, retrying each item until it succeeds or exhausts its attempts."""

import logging
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import call_failed
from newsledger.limits import Limits
from newsledger.operators.ordered import with_row_number
from newsledger.operators.responses import (
    MAX_ATTEMPTS,
    RUN_ITEM_KEY,
    failed_items,
    select_final_answers,
)
from newsledger.operators.skew import Sample
from newsledger.services.base import SearchService
from newsledger.services.fan_out import REQUEST_KEY, call_service
from newsledger.sources.answer_log import AnswerLog
from newsledger.sources.files import Folder, written
from newsledger.sources.versioned import ROWS, VersionedTable

log = logging.getLogger(__name__)


def ask(
    answer_log: AnswerLog,
    requests: DataFrame,
    service: SearchService,
    limits: Limits = Limits(),
    attempts: range = range(1, 2),
    item: Sequence[str] = RUN_ITEM_KEY,
    time_limited: bool = False,
) -> None:
    """For each of the ``attempts``, call the service for items with no successful answer yet and store the answers.

    ``requests`` has task_id, run_id, core_feature_id and prompt, with one row per ``item`` key. Logged calls are
    never repeated, so rerunning with the same arguments resumes after an interruption.

    If ``time_limited``, no call starts after ``limits.run_seconds``, and the remaining items are left unanswered.
    The timer starts when the first batch is ready, so preparing a large table does not count toward the limit.
    """
    deadline = math.inf
    for attempt in attempts:
        logged_answers = answer_log.read()
        attempt_col = F.col("attempt")
        pending = requests
        is_resumed = answer_log.totals()["attempt"] >= attempt
        if attempt > attempts.start:
            pending = pending.join(
                logged_answers.where(call_failed() & (attempt_col == attempt - 1)),
                list(item),
                "left_semi",
            )
        if is_resumed or attempt == attempts.start:
            completed_keys = (
                logged_answers.where(~call_failed() | (attempt_col >= attempt))
                .select(*item)
                .distinct()
            )
            pending = pending.join(completed_keys, list(item), "left_anti")
        if is_resumed and pending.isEmpty():
            continue

        failed_count = 0
        with closing(
            _iter_request_batches(
                pending.withColumn("attempt", F.lit(attempt).cast("bigint")), service
            )
        ) as batches:
            for batch in batches:
                if time.time() > deadline:
                    return
                if time_limited:
                    deadline = min(deadline, time.time() + limits.run_seconds)
                failed_count += answer_log.append(
                    call_service(batch, service, limits, deadline), attempt
                )
        log.info("attempt %d: %d calls failed", attempt, failed_count)
        if not failed_count and not is_resumed:
            return


def _iter_request_batches(
    pending: DataFrame, service: SearchService
) -> Iterator[DataFrame]:
    """Yield batches of prepared requests in task order. Requests are materialized once; each batch reads only its range."""
    prepared = service.prepare(pending)
    if not service.calls_per_wave:
        yield prepared
        return
    with Folder.temporary(pending.sparkSession, "waves") as temp_dir:
        numbered = with_row_number(prepared, REQUEST_KEY, "turn", Sample.of(pending))
        queue, counts = written(
            numbered, f"{temp_dir.path}/requests", requests=F.count("*")
        )
        for offset in range(0, counts["requests"], service.calls_per_wave):
            yield queue.where(
                F.col("turn").between(offset + 1, offset + service.calls_per_wave)
            ).drop("turn")


def retry_and_publish_outcomes(
    answer_log: AnswerLog,
    outcomes_table: VersionedTable,
    requests: DataFrame,
    service: SearchService,
    limits: Limits = Limits(),
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Try each item up to ``max_attempts`` times and publish the outcomes. The ``gave_up`` part holds the failures."""
    ask(answer_log, requests, service, limits, range(1, max_attempts + 1))
    outcomes = select_final_answers(answer_log.read()).select(
        *RUN_ITEM_KEY,
        F.col("attempt").alias("attempts"),
        "response_id",
        F.when(F.col("failed"), "gave_up").otherwise("answered").alias("final_state"),
        F.col("text").alias("new_news"),
    )
    return _publish_split_by_column(
        outcomes_table, outcomes, "final_state", ("answered", "gave_up")
    )


def publish_retry_queue(
    table: VersionedTable, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Publish the items whose calls all failed, split into ``retry`` and ``give_up`` parts."""
    return _publish_split_by_column(
        table, failed_items(responses, max_attempts), "next_step", ("retry", "give_up")
    )


def _publish_split_by_column(
    table: VersionedTable, df: DataFrame, partition_col: str, values: Sequence[str]
) -> DataFrame:
    base = table.latest()
    staged = table.stage(df, partition_by=partition_col)
    parts = {value: table.partition(staged, partition_col, value) for value in values}
    table.publish(base, "REPLACE", {ROWS: staged, **parts})
    return table.load(staged)
