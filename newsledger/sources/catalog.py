"""Spark catalog views that expose the latest version of a table to SQL queries."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from newsledger.sources.versioned import Part


def create_schema(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}")


def publish_view(
    spark: SparkSession, name: str, view_schema: StructType, *sources: tuple[Part, str]
) -> None:
    """Create or replace the view ``namespace.table`` over Parquet folders, given as (part, SQL predicate) pairs.

    Views are resolved at query time, so all sessions that share the catalog see the change immediately.
    """
    namespace, table = name.split(".")
    projection = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in view_schema
    )
    queries = [
        f"SELECT {projection} FROM parquet.{_quote_identifier(pattern)} WHERE {condition}"
        for part, condition in sources
        for pattern in _build_glob_patterns(part.folders)
    ]
    empty_query = f"SELECT {projection} FROM (SELECT {', '.join(f'NULL AS {name}' for name in view_schema.names)}) WHERE false"
    create_schema(spark, namespace)
    view = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(queries) or empty_query}"
    )


def _build_glob_patterns(folders: Sequence[str]) -> list[str]:
    """Combine each table's data folders into one glob for a single scan. External paths are returned unchanged."""
    folders_by_table = defaultdict(list)
    external_paths = []
    for folder in folders:
        table_path, is_managed, name = folder.rpartition("/data/")
        (folders_by_table[table_path] if is_managed else external_paths).append(name)
    return [
        f"{table_path}/data/{{{','.join(names)}}}"
        for table_path, names in folders_by_table.items()
    ] + external_paths


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
