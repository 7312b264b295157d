"""Test benchmark contamination detection against a full dynamic-programming edit distance."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsledger.llm import queries
from newsledger.llm.decontamination import find_leaks
from newsledger.llm.edit_search import ItemIndex, WordTokenizer, find_closest_substring
from newsledger.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)


def min_edit_distance(pattern, text):
    row = np.zeros(len(text) + 1, int)
    text = np.array(text, object)
    for i, symbol in enumerate(pattern, 1):
        row = np.append(i, np.minimum(row[:-1] + (text != symbol), row[1:] + 1))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return int(row.min())


def words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_substring(pattern, text)[0] == min_edit_distance(pattern, text)


@pytest.mark.parametrize("n_words", [5, 15, 30, 60, 200])
@pytest.mark.parametrize("percent", [20, 25])
def test_recall_at_max_edit_distance(n_words, percent):
    rng = random.Random(n_words)
    tokenizer = WordTokenizer()
    items = [generate_text(rng, n_words) for _ in range(300)]
    texts = [
        f"{generate_text(rng, 20)} {apply_random_edits(rng, item, n_words * percent // 100)} {generate_text(rng, 20)}"
        for item in items
    ]
    index = ItemIndex(
        *tokenizer.read(Texts.of(pa.array(items))), percent, min_words=4, recall=0.995
    )
    n_matches = sum(
        text_idx == item_idx
        for text_idx, item_idx, _, _ in index.search(
            *tokenizer.read(Texts.of(pa.array(texts)))
        )
    )
    assert n_matches >= 0.99 * len(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_000])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    item_texts = [
        generate_text(rng, n_words) for n_words in (4, 9, 14, 20, 33, 59, 150)
    ] + ["Große Straße, kleine Gasse"]
    items = [
        *enumerate(item_texts),
        (2, item_texts[2]),
        (None, item_texts[3]),
        (20, None),
        (21, "?"),
        (22, "ka"),
    ]
    texts = [
        f"{generate_text(rng, 30)}\n{apply_random_edits(rng, item, n_edits)}!"
        for item in item_texts
        for n_edits in (0, 1, 2, 3)
    ]
    texts += [item.upper().replace(" ", " — ") for item in item_texts]
    texts += [None, "", " ".join([generate_text(rng, 5_000), *item_texts])]
    texts += [item_texts[4][:100], item_texts[4][100:]]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    actual = find_leaks(
        documents(spark, rows), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        distances = [
            (item_id, min_edit_distance(words(item), words(row.text)), len(words(item)))
            for item_id, item in set(items)
        ]
        expected = [
            leak for leak in distances if leak[2] >= 4 and leak[1] <= leak[2] // 5
        ]
        assert sorted((leak[:3] for leak in row.leaks), key=str) == sorted(
            expected, key=str
        )
        assert row.contaminated == bool(expected)


def test_query_flags_contaminated_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    item_words = {
        item_id: words(text)
        for item_id, text in read_sample_rows(data_dir, "benchmark", "item_id", "text")
    }
    doc_words = {
        doc_id: words(text)
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    }
    actual = queries.benchmark_decontamination(spark, data_dir).collect()
    assert len(actual) == len(doc_words) and any(row.contaminated for row in actual)
    for row in actual:
        if row.contaminated:
            assert row.edit_distance == min_edit_distance(
                item_words[row.item_id], doc_words[row.doc_id]
            )
        else:
            text = " ".join(["", *doc_words[row.doc_id], ""])
            assert not any(
                f" {' '.join(item)} " in text for item in item_words.values()
            )
