"""Readers that load the input tables with their declared schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsledger.schemas import INPUT_TABLE_SCHEMAS, UPLOADS_SCHEMA

# Fail on corrupt or missing files regardless of the session config. Skipping them would lose changes.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
_JSON_LINES_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``INPUT_TABLE_SCHEMAS`` from the Parquet file or folder ``<name>.parquet``."""
    return read_files(spark, [table_path(data_dir, name)], INPUT_TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all ``paths``, or return an empty DataFrame if there are none. Columns missing from a file are null."""
    if not paths:
        return records_to_df(spark, schema)
    return spark.read.load(list(paths), file_format, schema, **STRICT_READ_OPTIONS)


def records_to_df(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from a few records, such as commits. With no records, the optimizer knows it is empty."""
    if not records:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def write_upload_files(uploads_df: DataFrame, path: str) -> None:
    """Append uploads to the landing folder as JSON Lines files."""
    uploads_df.select(*UPLOADS_SCHEMA.names).write.mode("append").options(
        **_JSON_LINES_OPTIONS
    ).json(path)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed uploads, leaving payloads unparsed. A malformed JSON envelope fails the read."""
    return (
        spark.read.schema(UPLOADS_SCHEMA)
        .options(mode="FAILFAST", **_JSON_LINES_OPTIONS, **STRICT_READ_OPTIONS)
        .json(path)
    )
