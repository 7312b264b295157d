"""Search services that replay logged responses, for offline runs with no API cost.

The log is never collected or broadcast: each request row carries the recorded data it needs.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.prompts import prompt_by_id
from newsledger.functions.times import microseconds_between, seconds_between
from newsledger.limits import Limits
from newsledger.operators.ordered import OrderedGroups, RunningSum
from newsledger.operators.responses import ANSWER_ORDER
from newsledger.operators.skew import Sample, get_latest_per_key, prefilter_by_keys
from newsledger.schemas import ID
from newsledger.services.base import STARTS_AFTER, Caller, SearchService
from newsledger.services.fan_out import OK, REQUEST_KEY

REQUEST_ORDER = ("requested_at", "response_id")
_CONTENT_COLUMNS = ("blocks", "call_usage")


class _BaseRecordedService(SearchService):
    calls_per_wave = None
    waits = False

    def __init__(self, responses_df: DataFrame):
        self._responses = responses_df

    def caller(self) -> Caller:
        return _replay_response


class RecordedService(_BaseRecordedService):
    """Immediately replays each feature's latest logged response, even a failed one. The call fails if none exists."""

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.join(self._last_replies(F.lit(0)), ID, "left").drop(
            "microseconds"
        )

    def _last_replies(self, duration_micros: Column) -> DataFrame:
        duration = duration_micros.alias("microseconds")
        responses_df = self._responses.select(
            ID, *ANSWER_ORDER, *_CONTENT_COLUMNS, "error_message", duration
        )
        reply = F.struct(
            "response_id",
            *_CONTENT_COLUMNS,
            "error_message",
            (F.col("microseconds") / 1e6).alias("seconds"),
        )
        return get_latest_per_key(responses_df, [ID], ANSWER_ORDER).select(
            ID, "microseconds", F.to_json(reply).alias("recorded")
        )


class TimedRecordedService(RecordedService):
    """Replays responses and simulates elapsed time, as if an attempt's calls ran sequentially for their logged durations.

    This shows how far a run would get without waiting for it. Durations are clamped between 0 and ``item_seconds``.
    """

    def __init__(
        self, responses_df: DataFrame, item_seconds: int = Limits.item_seconds
    ):
        super().__init__(responses_df)
        duration_micros = microseconds_between(
            F.col("requested_at"), F.col("finished_at")
        )
        self._duration = F.least(
            F.greatest(duration_micros, F.lit(0)), F.lit(item_seconds * 1_000_000)
        )

    def total_microseconds(self, features_df: DataFrame) -> int:
        """Return the total simulated call duration for the given features."""
        durations_df = self._responses.groupBy(ID).agg(
            F.max_by(self._duration, F.struct(*ANSWER_ORDER)).alias("took")
        )
        return (
            durations_df.join(features_df, ID, "left_semi")
            .agg(F.sum("took"))
            .first()[0]
            or 0
        )

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        joined_df = requests_df.join(self._last_replies(self._duration), ID, "left")
        duration = F.coalesce("microseconds", F.lit(0))
        timed_df = OrderedGroups(Sample.of(requests_df), ["task_id"]).scan(
            joined_df, ends_after=RunningSum(duration)
        )
        return timed_df.select(
            *requests_df.columns,
            "recorded",
            (F.col("ends_after") - duration).alias(STARTS_AFTER),
        )


class ReplayService(_BaseRecordedService):
    """Replays the k-th response on attempt k of a ``build_requests_from_log`` request, repeating the last if needed.

    Calls reference responses by ID. Content blocks are joined in afterwards to bypass the low-parallelism call stage.
    """

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        reply = F.get(
            "recorded",
            F.least(F.col("attempt").cast("int"), F.array_size("recorded")) - 1,
        )
        return requests_df.withColumns(
            {"response_id": reply["response_id"], "recorded": F.to_json(reply)}
        )

    def complete(self, answers_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
        # The first attempt references most of the log, while retries reference only a small subset.
        response_ids_df = prepared_df.select("response_id")
        retry_count = prepared_df.where("attempt > 1").count()
        content_df = prefilter_by_keys(
            self._responses.select("response_id", *_CONTENT_COLUMNS),
            response_ids_df,
            retry_count or None,
        )
        enriched_df = answers_df.drop(*_CONTENT_COLUMNS).join(
            content_df.dropDuplicates(["response_id"]), "response_id", "left"
        )
        return enriched_df.withColumn(
            "blocks", F.when(F.col("call_status") == OK, F.col("blocks"))
        ).select(*answers_df.columns)


def build_requests_from_log(
    responses_df: DataFrame,
    key_columns: Sequence[str],
    attempts: int = 1,
    timed: bool = False,
) -> DataFrame:
    """Return the first logged request per key, with its first ``attempts`` results in the ``recorded`` column.

    The log stores no prompts, so they are built from the ID. If ``timed``, replayed calls report their logged duration.
    """
    # Spark applies the rank limit before the shuffle, so a hot key shuffles only a few rows per task.
    window = Window.partitionBy(*key_columns).orderBy(*REQUEST_ORDER)
    calls_df = responses_df.select(
        *REQUEST_KEY, *REQUEST_ORDER, "finished_at", "error_message"
    )
    if attempts > 1:
        calls_df = calls_df.distinct()
    first_attempts_df = calls_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= attempts
    )
    duration = (
        seconds_between(F.col("requested_at"), F.col("finished_at"))
        if timed
        else F.lit(0.0)
    )
    reply = F.struct("response_id", "error_message", duration.alias("seconds"))
    replies = F.array_compact(
        F.array(
            reply,
            *(F.lead(reply, offset).over(window) for offset in range(1, attempts)),
        )
    )
    requests_df = first_attempts_df.withColumn("recorded", replies).where("rank = 1")
    return requests_df.select(*REQUEST_KEY, "response_id", prompt_by_id(), "recorded")


def _replay_response(request: Mapping[str, Any], limits: Limits) -> str:
    if request["recorded"] is None:
        raise LookupError("no answer was recorded for this request")
    return request["recorded"]
