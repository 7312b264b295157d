"""Read the input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from newsledger.llm.frames import BATCH_BYTES
from newsledger.sources.inputs import STRICT_READ_OPTIONS, table_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    limit_arrow_batches(spark)
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(table_path(data_dir, name))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
