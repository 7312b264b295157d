"""Test every operator on empty input and on extra columns whose names conflict or need quoting."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import functions as F

from newsledger.llm.bpe import Encoder, decode
from newsledger.llm.decontamination import find_leaks
from newsledger.llm.embeddings import link_embeddings
from newsledger.llm.licenses import scan_licenses
from newsledger.llm.near_duplicates import drop_near_duplicates
from newsledger.llm.sharding import assign_shards
from newsledger.llm.substrings import remove_repeated_windows
from newsledger.llm.suffixes import remove_repeated_bytes
from newsledger.llm.toxicity import score_toxicity
from newsledger.llm.url_rules import parse_site_rule
from newsledger.llm.urls import filter_urls
from newsledger.llm.vocabulary import Vocabulary
from tests.llm.corpora import generate_text

OPERATORS = {
    "repeated words": remove_repeated_windows,
    "repeated bytes": remove_repeated_bytes,
    "tokens": lambda df: decode(
        Encoder.fit(df, Vocabulary.load()).encode(df), Vocabulary.load()
    ),
    "licences": scan_licenses,
    "urls": lambda df: filter_urls(df, [parse_site_rule("block", "a.test/")]),
    "embeddings": link_embeddings,
    "leaks": lambda df: find_leaks(df, df.withColumn("item_id", F.col("doc_id"))),
    "shards": lambda df: assign_shards(df, 3),
    "near duplicates": drop_near_duplicates,
    "toxicity": score_toxicity,
}
# Column names that collide with the operators' internal or output columns, or that need quoting.
INTERNAL_COLUMN_NAMES = [
    "block",
    "rows",
    "row",
    "target",
    "word",
    "count",
    "digest",
    "node",
    "tie",
    "c0",
    "a.b",
    "with space",
]
RESULT_COLUMN_NAMES = (
    "N_Words n_removed token_ids labels score host rule kept leaks Shard slot".split()
)


@pytest.fixture(scope="module")
def results(spark):
    """Return a future per (operator, table) pair. Cases run concurrently because one leaves most cores idle."""
    text = f"{generate_text(random.Random(1), 60)} MIT license"
    rows = [
        (
            doc_id,
            text if doc_id < 3 else None,
            doc_id,
            [1.0, doc_id / 10],
            "https://a.test/",
        )
        for doc_id in range(4)
    ]
    base_df = spark.createDataFrame(
        rows,
        "doc_id bigint, text string, vec_id bigint, embedding array<float>, url string",
    )
    base_df = spark.createDataFrame(base_df.toArrow()).coalesce(1)
    extra_columns = {
        name: F.create_map(F.lit("from"), F.lit(name))
        for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    tables = {
        "plain": base_df,
        "empty": base_df.limit(0),
        "wide": base_df.withColumns(extra_columns),
    }

    def run_operator(operator, table):
        result_rows = sorted(OPERATORS[operator](tables[table]).collect())
        return [
            {name.lower(): value for name, value in row.asDict().items()}
            for row in result_rows
        ]

    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_operator, *case)
            for case in product(OPERATORS, tables)
        }


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(results, operator):
    assert results[operator, "empty"].result() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    results, operator
):
    extra_values = {
        name.lower(): {"from": name}
        for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    assert results[operator, "wide"].result() == [
        extra_values | row for row in results[operator, "plain"].result()
    ]
