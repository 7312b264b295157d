"""Test jump consistent hashing against the published algorithm and its guarantees."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from newsledger.llm import queries
from newsledger.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpora import documents, read_sample_rows
from tests.support import assert_rows, to_multiset


def jump_consistent_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_ordered_by_id(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(
            (row.slot, -np.inf if row.doc_id is None else row.doc_id)
        )
    for assignments in slots_by_shard.values():
        assert sorted(assignments) == list(
            enumerate(sorted(doc_id for _, doc_id in assignments))
        )


def test_jump_hash_matches_reference():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    for n_shards in (1, 2, 40, 2**31 - 1):
        assert jump_hash(keys, n_shards).tolist() == [
            jump_consistent_hash(key, n_shards) for key in keys.tolist()
        ]


def test_resharding_moves_only_a_proportional_share_to_new_shards(spark):
    reassigned_counts = to_multiset(
        find_reassigned_rows(spark.range(20_000).toDF("doc_id"), 8, 10), "new_shard"
    )
    assert set(reassigned_counts) == {(8,), (9,)} and all(
        1_800 < count < 2_200 for count in reassigned_counts.values()
    )


def test_slots_are_contiguous_with_split_shards_and_duplicate_ids(spark, sliced):
    rows = (
        [(doc_id, "text") for doc_id in range(600)]
        + [(7, "text")] * 300
        + [(None, None)] * 40
    )
    actual = assign_shards(documents(spark, rows), 5).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 601
    assert_slots_ordered_by_id(actual)


def test_query_returns_manifest_row_for_every_document(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    manifest_df = queries.jump_hash_shards(spark, data_dir)
    encoded = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert_rows(manifest_df, "doc_id size text_crc32 law", expected)
    rows = manifest_df.collect()
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_slots_ordered_by_id(rows)


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, 4)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(
        assign_shards(docs_df, 4), "doc_id", "text", "shard"
    )
