"""Helpers for building small test tables and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsledger.operators.skew import (
    MAX_BROADCAST_PAIRS_CONF_KEY,
    MIN_SLICE_ROWS_CONF_KEY,
)
from newsledger.schemas import INPUT_TABLE_SCHEMAS, SURROGATE_KEY

# Force large-input query plans on small tables: hot keys are split, and no batch is treated as small.
LARGE_INPUT_CONF = {MIN_SLICE_ROWS_CONF_KEY: "3", MAX_BROADCAST_PAIRS_CONF_KEY: "0"}


def at(day: float, seconds: float = 0) -> datetime:
    """Return the timestamp for ``day`` of March 2025, offset by ``seconds``."""
    return datetime(2025, 3, 1) + timedelta(days=day - 1, seconds=seconds)


def feature(feature_id: int | None, news: str | None = "Old news", **values) -> dict:
    return {
        "core_feature_id": feature_id,
        "car_manufacturer": "Acme",
        "car_name": "Acme One",
        "car_model": "One",
        "core_feature": "Lane Guard",
        "core_feature_news": news,
        "news_updated": at(0),
        **values,
    }


def make_change_row(
    feature_id: int,
    change_type: str,
    version: int,
    news: str | None = "Old news",
    **values,
) -> dict:
    """Build a change feed row. The commit timestamp defaults to ``at(version)``."""
    committed_at = values.pop("_commit_timestamp", None) or at(version)
    return feature(
        feature_id,
        news,
        _change_type=change_type,
        _commit_version=version,
        _commit_timestamp=committed_at,
        **values,
    )


def response(
    response_id: int, feature_id: int, text: str | None = "Fresh news", **values
) -> dict:
    return {
        "response_id": response_id,
        "task_id": response_id,
        "run_id": 1,
        "core_feature_id": feature_id,
        "requested_at": at(2, response_id),
        "finished_at": at(2, response_id + 1),
        "blocks": [{"type": "text", "text": text}],
        **values,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return a Counter of row tuples, optionally projected to ``columns``."""
    data = data.select(list(columns)) if columns else data
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated ``columns`` match the ``expected`` tuples, ignoring row order."""
    assert to_multiset(df, *columns.split()) == Counter(expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_rows = to_multiset(actual, *exact_columns)
    expected_rows = to_multiset(expected, *exact_columns)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}; missing rows: {missing}"
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in float_columns:
        for left, right in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-12, abs_tol=1e-12
            ), name


def mask_new_keys(history: pa.Table, max_existing_key: int = 0) -> pa.Table:
    """Assert that surrogate keys above ``max_existing_key`` are unique, then null them as the SQL statements do."""
    keys = history[SURROGATE_KEY].to_pylist()
    assert None not in keys
    new_keys = [key for key in keys if key > max_existing_key]
    assert len(new_keys) == len(set(new_keys))
    masked_keys = pa.array(
        [key if key <= max_existing_key else None for key in keys], pa.int64()
    )
    return history.set_column(
        history.column_names.index(SURROGATE_KEY), SURROGATE_KEY, masked_keys
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan: one operator per line, followed by operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)", get_physical_plan(df), re.MULTILINE
    )
    return sum(f"{column}#" in columns for columns in shuffle_inputs)
