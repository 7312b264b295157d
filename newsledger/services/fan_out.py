"""Distributed service calls, one per request, with a cluster-wide concurrency limit."""

import math
import time
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from newsledger.functions.times import seconds
from newsledger.limits import Limits
from newsledger.schemas import ANSWERS_SCHEMA, BIGINT, FLAG, ID, TEXT, TIME, schema
from newsledger.services.base import REPLY_SCHEMA, STARTS_AFTER, SearchService
from newsledger.services.lanes import call_concurrently, call_sequentially

OK, ERROR, TIMEOUT = "ok", "error", "timeout"
REQUEST_KEY = ("run_id", "task_id", ID)

_CALL_KEY = (*REQUEST_KEY, "attempt", "response_id")
_CALLS_SCHEMA = schema(
    **dict.fromkeys(_CALL_KEY, BIGINT), requested_at=TIME, took=DoubleType(), reply=TEXT
)
_ROWS_PER_BATCH = 10_000


def call_service(
    requests_df: DataFrame,
    service: SearchService,
    limits: Limits,
    deadline: float = math.inf,
) -> DataFrame:
    """Call the service and return one ``ANSWERS_SCHEMA`` row per call, including failures and timeouts.

    The concurrency limit is split across a fixed number of partitions, so it holds for any number of executors.
    Each partition processes requests in task order and starts no calls after ``deadline`` (epoch seconds).
    An existing ``response_id`` is preserved. Every action on the result calls the service again, so write it
    once and read it back.
    """
    sc = requests_df.sparkSession.sparkContext
    if (
        service.calls_per_wave
        and sc.getConf().get("spark.speculation", "false").lower() == "true"
    ):
        raise RuntimeError(
            "speculative tasks would repeat paid calls and exceed the limit; turn them off"
        )
    if "response_id" not in requests_df.columns:
        requests_df = requests_df.withColumn("response_id", F.lit(None).cast(BIGINT))
    if STARTS_AFTER in requests_df.columns:
        requests_df, deadline = (
            requests_df.where(F.col(STARTS_AFTER) <= round(limits.run_seconds * 1e6)),
            math.inf,
        )
    num_partitions = min(limits.calls_at_once, sc.defaultParallelism)
    caller = service.caller()
    is_blocking = service.waits
    arrow_schema = to_arrow_schema(_CALLS_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        requests = (
            request
            for batch in batches
            for request in batch.to_pylist()
            if time.time() <= deadline
        )
        num_workers = len(
            range(TaskContext.get().partitionId(), limits.calls_at_once, num_partitions)
        )
        results = (
            call_concurrently(requests, caller, limits, num_workers)
            if is_blocking
            else call_sequentially(requests, caller, limits)
        )
        rows = ((*map(request.get, _CALL_KEY), *result) for request, *result in results)
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), arrow_schema)

    partitioned_df = requests_df.repartition(
        num_partitions, *REQUEST_KEY
    ).sortWithinPartitions(*REQUEST_KEY)
    return service.complete(
        _parse_replies(
            partitioned_df.mapInArrow(process_partition, _CALLS_SCHEMA), limits
        ),
        requests_df,
    )


def _parse_replies(calls_df: DataFrame, limits: Limits) -> DataFrame:
    """Parse the raw JSON replies in Spark, so a malformed reply fails only its own row."""
    reply_schema = schema(REPLY_SCHEMA, timed_out=FLAG, unreadable=TEXT)
    parsed_df = calls_df.withColumn(
        "reply",
        F.from_json("reply", reply_schema, {"columnNameOfCorruptRecord": "unreadable"}),
    )
    reply = F.col("reply")
    duration = F.coalesce(reply["seconds"], "took")
    timed_out = reply["timed_out"] | (duration >= limits.item_seconds)
    error = F.when(reply["unreadable"].isNotNull(), "unreadable reply").otherwise(
        reply["error_message"]
    )
    status = F.when(timed_out, TIMEOUT).when(error.isNotNull(), ERROR).otherwise(OK)
    result_columns = {
        "response_id": F.coalesce("response_id", reply["response_id"]),
        "call_status": status,
        "finished_at": F.col("requested_at") + duration * seconds(1),
        "blocks": F.when(status == OK, reply["blocks"]),
        "error_message": F.when(
            timed_out, f"no answer within {limits.item_seconds} seconds"
        ).otherwise(error),
        "call_usage": reply["call_usage"],
    }
    return parsed_df.withColumns(result_columns).select(*ANSWERS_SCHEMA.names)
