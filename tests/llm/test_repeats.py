"""Removing repeated words and bytes, against a dictionary of every window."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsledger.llm import queries
from newsledger.llm.blocks import PartitionLayout
from newsledger.llm.substrings import difference_cover, remove_repeated_windows
from newsledger.llm.suffix_runs import POSITION_CODEC, FrontCoding, Run
from newsledger.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    generate_text,
    generate_corpus_with_duplicates,
    read_sample_rows,
)
from tests.support import assert_rows

LAYOUTS = {
    "one block": PartitionLayout(),
    "many blocks and relays": PartitionLayout(
        block_bytes=3_000, part_bytes=6_000, fan_out=8
    ),
}


def reference_remove_repeated_words(rows, window):
    """Yield (ID, word count, removed word count, remaining text) for each row."""
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    doc_ngrams = [
        [
            (
                tuple(words[pos : pos + window]),
                (2**63 if doc_id is None else doc_id, pos),
            )
            for pos in range(len(words) - window + 1)
        ]
        for (doc_id, _), words in zip(rows, tokenized_docs)
    ]
    first_seen = {}
    for ngram, location in (pair for pairs in doc_ngrams for pair in pairs):
        first_seen[ngram] = min(location, first_seen.get(ngram, location))
    for (doc_id, _), words, pairs in zip(rows, tokenized_docs, doc_ngrams):
        removed = {
            location[1] + offset
            for ngram, location in pairs
            if first_seen[ngram] < location
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def reference_remove_repeated_bytes(rows, length):
    """Yield (ID, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    encoded = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded):
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), len(
            re.findall(b"\1+", removed_mask)
        ), kept_bytes


@pytest.mark.parametrize("period", [1, 2, 7, 13, 20, 21])
def test_difference_cover_has_common_offset_for_all_position_pairs(period):
    cover = set(difference_cover(period))
    for i, j in np.ndindex(period, period):
        assert any(
            {(i + offset) % period, (j + offset) % period} <= cover
            for offset in range(period)
        )


@pytest.mark.parametrize(
    ("layout", "window", "period"),
    [*((name, 20, 13) for name in LAYOUTS), ("one block", 3, 3)],
)
def test_removes_repeated_words(spark, layout, window, period):
    rows = generate_corpus_with_duplicates(seed=1)
    deduped_df = remove_repeated_windows(
        documents(spark, rows), window, period, LAYOUTS[layout]
    )
    assert_rows(
        deduped_df,
        "doc_id n_words n_removed kept_text",
        reference_remove_repeated_words(rows, window),
    )


@pytest.mark.parametrize(
    ("layout", "length", "max_group"),
    [
        ("one block", 200, 1_000),
        ("many blocks and relays", 200, 3),
        ("many blocks and relays", 17, 2),
    ],
)
def test_removes_repeated_bytes(spark, layout, length, max_group):
    rows = generate_corpus_with_duplicates(seed=2)
    deduped_df = remove_repeated_bytes(
        documents(spark, rows), length, max_group=max_group, layout=LAYOUTS[layout]
    )
    deduped_df = deduped_df.withColumn("n_spans", F.size("removed_spans"))
    assert_rows(
        deduped_df,
        "doc_id n_bytes n_removed n_spans kept_bytes",
        reference_remove_repeated_bytes(rows, length),
    )


def test_queries_hash_deduplicated_sample_text(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected_word_rows = [
        (*row[:-1], sha256(row[-1].encode()).hexdigest())
        for row in reference_remove_repeated_words(rows, 20)
    ]
    assert_rows(
        queries.substring_dedup(spark, data_dir),
        "doc_id n_words n_removed kept_sha256",
        expected_word_rows,
    )
    expected_byte_rows = [
        (*row[:-1], sha256(row[-1]).hexdigest())
        for row in reference_remove_repeated_bytes(rows, 200)
    ]
    assert_rows(
        queries.suffix_array_dedup(spark, data_dir),
        "doc_id n_bytes n_removed n_spans kept_sha256",
        expected_byte_rows,
    )


def test_removed_spans_use_byte_offsets_and_can_align_to_character_boundaries(spark):
    passage = generate_text(random.Random(3), 40)
    docs_df = documents(spark, [(1, f"ö {passage} é"), (2, f"Ŷ {passage} è")])
    n_bytes = len(passage.encode())
    spans = F.transform(
        "removed_spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    deduped_df = remove_repeated_windows(docs_df).withColumn(
        "spans", F.array_join(spans, ",")
    )
    assert_rows(deduped_df, "doc_id spans", [(1, ""), (2, f"3-{n_bytes + 3}")])
    assert_rows(
        remove_repeated_bytes(docs_df), "kept_bytes", [(b"\xc3\xa9",), (b"\xc5\xa8",)]
    )
    assert_rows(
        remove_repeated_bytes(docs_df, whole_characters=True),
        "n_removed kept_bytes",
        [(n_bytes + 6, b"")] * 2,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcps(string_lists):
    codec = FrontCoding()
    runs = [
        Run.sorted(strings, strings, POSITION_CODEC.of(len(strings)))
        for strings in string_lists
    ]
    merged = codec.unite([codec.pack(run) for run in runs])
    expected = sorted(string for strings in string_lists for string in strings)
    assert merged.suffixes == merged.befores == expected
    assert merged.lcps.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]
