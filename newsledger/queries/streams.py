"""Streaming queries that replay the full stored logs in several batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from newsledger.sources.files import new_scratch_path
from newsledger.sources.inputs import read_table
from newsledger.streaming.digest import UpdateDigest
from newsledger.streaming.history import StreamedHistory
from newsledger.streaming.mirror import TableMirror
from newsledger.streaming.responses import CallHealth, LiveFeatureTable, UnansweredTasks
from newsledger.streaming.runner import replay_logs
from newsledger.streaming.sink import StreamSink


def _replay_and_read(sink: StreamSink, data_dir: str) -> DataFrame:
    replay_logs(sink, data_dir)
    return sink.read()


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the streamed change feed, inserting late-arriving versions in order."""
    return _replay_and_read(
        StreamedHistory(spark, new_scratch_path(spark, "history")), data_dir
    )


def stream_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the feature table from the streamed change feed, keeping a tombstone for each deleted ID."""
    return _replay_and_read(
        TableMirror(spark, new_scratch_path(spark, "mirror")), data_dir
    )


def stream_update_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per feature for each day its news changed."""
    return _replay_and_read(
        UpdateDigest(spark, new_scratch_path(spark, "digest")), data_dir
    )


def stream_apply_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply search responses to the feature table as they arrive, keeping the latest news per feature."""
    sink = LiveFeatureTable(spark, new_scratch_path(spark, "features"))
    sink.start_from(read_table(spark, data_dir, "car_features"))
    return _replay_and_read(sink, data_dir)


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service calls and failures in ten-minute tumbling windows and flag outages."""
    return _replay_and_read(
        CallHealth(spark, new_scratch_path(spark, "health")), data_dir
    )


def stream_unanswered_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started tasks that received no successful response within their timeout."""
    return _replay_and_read(
        UnansweredTasks(spark, new_scratch_path(spark, "unanswered")), data_dir
    )
