"""Test corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from newsledger.llm import queries, queries_sql
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "name", ["substring_dedup", "embedding_near_dedup", "minhash_near_dedup"]
)
def test_query_matches_reference_sql(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_tables_equal(
        getattr(queries, name)(spark, str(data_dir)).toArrow(), expected
    )
