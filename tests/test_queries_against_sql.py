"""Compare each query that has an exact result with an independent reference implementation in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from newsledger import queries
from newsledger.queries.shared_sql import NEW_KEY_PLACEHOLDER
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    LARGE_INPUT_CONF,
    assert_tables_equal,
    run_sql,
    mask_new_keys,
    write_tables,
)

QUERIES = queries.discover_queries()
MAX_CONCURRENT_QUERIES = 6


def statement(name: str) -> str | None:
    """Return the reference SQL for query ``name``: the ``NAME`` constant in its sibling ``_sql`` module, if any."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(
    scope="module",
    params=["sample", "odd_as_if_large", "other_odd", "single_rows", "empty"],
)
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(case, sample_data, odd_dir, empty_dir, tmp_path_factory) -> str:
    if existing_dir := {
        "sample": sample_data / "sf0.01",
        "odd_as_if_large": odd_dir,
        "empty": empty_dir,
    }.get(case):
        return str(existing_dir)
    tables = {
        name: rows[:1] if case == "single_rows" else rows
        for name, rows in EdgeCaseTableGenerator(seed=2).tables().items()
    }
    return write_tables(tmp_path_factory.mktemp(case), **tables)


@pytest.fixture(scope="module")
def results(request, spark, case, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""
    session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items() if case == "odd_as_if_large" else ():
        session.conf.set(key, value)
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_query_matches_reference_sql(name, case, data_dir, results):
    actual = results[name].result()
    sql = statement(name)
    if NEW_KEY_PLACEHOLDER in sql:
        max_existing_key = run_sql(
            data_dir, "SELECT coalesce(max(surrogate_key), 0) FROM feature_history"
        )[0][0].as_py()
        actual = mask_new_keys(
            actual, max_existing_key if "feature_history" in sql else 0
        )
    assert_tables_equal(actual, run_sql(data_dir, sql))
    assert actual.num_rows or case not in ("sample", "odd_as_if_large")
