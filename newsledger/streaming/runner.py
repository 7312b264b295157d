"""Stream files into a sink from an inbox: a landing folder with one subfolder per source log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsledger.sources.files import Folder
from newsledger.sources.inputs import STRICT_READ_OPTIONS, read_files, table_path
from newsledger.streaming.sink import StreamSink

# Small row groups let many tasks read each delivered file in parallel.
_DELIVERY_WRITE_OPTIONS = {"parquet.block.size": 4 << 20}
_QUANTILE_ACCURACY = 100


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d", **STRICT_READ_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    sink: StreamSink,
    inbox_path: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge the source logs into ``sink`` every ``trigger_interval``, or if unset, process available data and stop.

    The checkpoint is stored in the sink's folder, so a restarted query resumes where the previous one stopped.
    """
    inbox = Folder(sink.spark, inbox_path)
    streams = []
    for name, schema in sink.logs.items():
        inbox.make(name)
        streams.append(
            read_file_stream(
                sink.spark, f"{inbox.path}/{name}", schema, files_per_batch
            )
        )
    sink.create()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        sink.follow(*streams)
        .writeStream.outputMode(sink.output_mode)
        .foreachBatch(sink.merge)
        .option("checkpointLocation", f"{sink.path}/progress")
        .trigger(**trigger)
        .start()
    )


def replay_logs(sink: StreamSink, data_dir: str, num_deliveries: int = 3) -> None:
    """Replay the archived logs in ``data_dir`` into a new sink, simulating a scheduled job.

    Each log is split into deliveries in storage order, including late and duplicate rows. After each
    delivery, the query resumes from its checkpoint, merges the available data and stops.
    """
    with Folder.temporary(sink.spark, "replay") as scratch:
        for name, schema in sink.logs.items():
            log_df = _assign_delivery_numbers(
                read_files(sink.spark, [table_path(data_dir, name)], schema),
                num_deliveries,
            )
            log_df.write.options(**_DELIVERY_WRITE_OPTIONS).parquet(
                f"{scratch.path}/waiting/{name}", partitionBy="delivery"
            )
            scratch.make(f"inbox/{name}")
        for delivery in range(num_deliveries):
            for name in sink.logs:
                pending_path = f"waiting/{name}/delivery={delivery}"
                if scratch.exists(pending_path):
                    scratch.rename(pending_path, f"inbox/{name}/{delivery}")
            start(sink, f"{scratch.path}/inbox").awaitTermination()


def _assign_delivery_numbers(log_df: DataFrame, num_deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` column that splits the log into contiguous chunks of roughly equal size."""
    indexed_df = log_df.withColumn("place", F.monotonically_increasing_id())
    quantiles = [i / num_deliveries for i in range(num_deliveries)]
    boundaries = (
        indexed_df.agg(
            F.percentile_approx("place", quantiles, _QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    past_boundary_flags = (
        (F.col("place") > boundary).cast("int") for boundary in boundaries[1:]
    )
    return indexed_df.withColumn("delivery", sum(past_boundary_flags, F.lit(0))).drop(
        "place"
    )
