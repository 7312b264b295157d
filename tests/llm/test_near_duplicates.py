"""Test near-duplicate document detection against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsledger.llm.chosen_path import Forest, NodeLinker, ShingleSets
from newsledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from newsledger.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_corpus_with_duplicates,
    find_connected_components,
)
from tests.support import assert_rows


def brute_force_deduplicate(rows, width):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if doc_id is not None and shingles
        ],
        2,
    )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_corpus_with_large_cluster():
    """Build a corpus where a third of the rows are edits of one text, many too dissimilar to match most others."""
    rng = random.Random(1)
    base_text = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ] + chain
    texts += [
        "Two Words",
        "two\twords",
        "two words two",
        "É",
        "é",
        base_text.upper(),
        "a b c d e f g h",
        "a b c d e f g",
    ]
    return generate_corpus_with_duplicates(seed=3) + list(
        zip(rng.sample(range(10**6), len(texts)), texts)
    )


@pytest.mark.parametrize(("width", "task_shingles"), [(5, 1_000_000), (4, 4_000)])
def test_components_match_brute_force(spark, width, task_shingles):
    rows = make_corpus_with_large_cluster()
    result_df = find_near_duplicates(
        documents(spark, rows), width, task_shingles=task_shingles
    )
    assert_rows(
        result_df,
        "doc_id n_shingles component_id kept",
        brute_force_deduplicate(rows, width),
    )


def test_keeps_one_row_per_component_with_broadcast_disabled(spark, sliced):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    unrelated_text = generate_text(rng, 50)
    expected = [
        (1, text),
        (4, unrelated_text),
        (4, "same id"),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    rows = [
        *expected,
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (3, text),
        (3, text),
        (5, None),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)), "doc_id text", expected)


def test_pairs_at_similarity_threshold_share_a_node():
    texts = [
        " ".join(f"w{pair}-{word}" for word in range(size))
        for pair in range(3_000)
        for size in (40, 50)
    ]
    tokens = ShingleSets.of(Texts.of(pa.array(texts)), 1).tokens()
    forest = Forest.planned(80, 0.9999)
    nodes = forest.nodes(tokens)
    assert (nodes[::2] == nodes[1::2]).any(axis=1).all()
    assert (tokens[::2] == tokens[1::2]).sum(axis=1).min() >= forest.min_tokens


def test_splitting_large_node_of_dissimilar_documents_preserves_duplicate_pairs():
    rng = random.Random(3)
    texts = [
        text + suffix
        for text in (generate_text(rng, 300) for _ in range(100))
        for suffix in ("", " more")
    ]
    linker = NodeLinker(
        Forest.planned(80, 0.99),
        ShingleSets.of(Texts.of(pa.array(texts)), 5),
        np.arange(200),
    )
    linker.link(np.arange(200), name=1)
    assert linker.labels.tolist() == [i - i % 2 for i in range(200)]
