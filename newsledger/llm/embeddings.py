"""Cluster near-duplicate embeddings, using binary codes to select candidate pairs for exact cosine comparison.

1. Identical vectors are deduplicated and counted. Each gets a binary code, a correction factor, a 4-bit quantization,
   and a bucket (``cell``) in each of several random-hyperplane LSH tables. The target recall sets the table count.
2. Only the codes and quantized vectors, a sixth of the original size, are shuffled to the buckets. Each task
   estimates a bucket's inner products and emits the vectors of pairs whose upper bound reaches the threshold. To
   avoid double counting, a pair is only processed in the first table where it collides.
3. Candidates are joined back to their full vectors and verified exactly. Tasks emit link counts and a spanning
   forest rather than pairs. The forests are merged into connected components.

Large buckets are split into segments, and each task processes a pair of segments (a tile). If near-duplicates dominate
a bucket, they are first grouped into a pivot cluster (``crowd``) whose internal links are counted without pairwise
comparison. Only the remaining vectors are then compared against every segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.arrays import groups, mix64
from newsledger.llm.binary_codes import (
    COSINE_AFTER_ROUNDING,
    Codes,
    Rounded,
    pairwise_cosine_similarity,
    lists_to_matrix,
    rotation,
    l2_normalize,
)
from newsledger.llm.crowds import compute_cluster_links, assign_pivot_clusters
from newsledger.llm.frames import Stored, with_component_id
from newsledger.llm.texts import Texts
from newsledger.operators.components import local_connected_components

_VECTOR = "digest struct<high: bigint, low: bigint>, node bigint"
_SKETCH = "code binary, factor float, nibbles binary, step float"
# _TILE identifies a pair of segments within a bucket. _SEAT identifies a vector's assignment to a tile.
_TILE = ("cell", "first", "second")
_SEAT = (*_TILE, "table", "own", "number")
_COMPARED = ("code", "factor", "nibbles", "step", "crowd")
# At this many segments, processing a bucket's tiles costs about as much as fetching its vectors for pivot clustering.
_CROWD_SEGMENTS = 4


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    cell_size: int = 512,
    segment_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability ``recall``, and more
    similar pairs with higher probability. Every row is returned with ``n_links`` (number of directly linked rows),
    ``component_id`` (minimum ``vec_id`` in its connected component) and ``kept`` (whether that is the row's own ID).

    Null, empty and all-zero vectors, and vectors with null or non-finite values, are never linked. Rows with a null
    ID are kept but never linked. Vectors of different dimensions are never linked to each other. Duplicate rows are
    linked, and rows with the same ID share a component. Empty input returns no rows. Other columns are preserved
    unless overwritten by an output column.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = _with_digest(vectors)
    search = _Search.planned(vectors.count(), threshold, recall, cell_size, seed)
    distinct_vectors = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    schema = f"{_VECTOR}, copies bigint, vector {dict(rows.dtypes)['vector']}, {_SKETCH}, cells array<bigint>"
    coded = distinct_vectors.mapInArrow(search.encode, schema).withColumn(
        "number", F.monotonically_increasing_id()
    )
    coded = Stored.of(coded, "codes").rows

    coded, split, has_clusters = _with_pivot_clusters(coded, threshold, segment_size)
    tiles = _tiles(coded, split).groupBy(*_TILE)
    candidates = tiles.applyInArrow(
        lambda tile: search.suspects(tile),
        ", ".join(f"{name} bigint" for name in _SEAT),
    )
    candidate_tiles = candidates.join(coded.drop("cells"), "number").groupBy(*_TILE)
    forests = candidate_tiles.applyInArrow(
        lambda tile: search.link(tile), f"{_VECTOR}, links bigint, neighbour bigint"
    )
    if has_clusters:
        forests = forests.union(
            compute_cluster_links(
                coded.select("digest", "node", "copies", "crowd").dropna(subset="crowd")
            )
        )
    forests = Stored.of(forests, "links").rows
    duplicates = Stored.of(
        coded.where("copies > 1").select("digest", "node", "copies"), "copies"
    )

    link_counts = forests.select("digest", "links").union(
        duplicates.rows.select("digest", F.col("copies") - 1)
    )
    link_counts = Stored.of(
        link_counts.groupBy("digest").agg(F.sum("links").alias("links")), "link-counts"
    )
    duplicate_edges = duplicates.joined_to(
        rows.drop("vector", "row"), "digest", ["vec_id"], "inner"
    ).select("vec_id", "node")
    edges = forests.select("node", "neighbour").union(duplicate_edges)
    linked = with_component_id(
        link_counts.joined_to(rows.drop("vector"), "digest", ["vec_id"]),
        "vec_id",
        edges,
    )
    output_row = (
        F.col("row")
        .withField("n_links", F.coalesce("links", F.lit(0)))
        .withField("component_id", F.col("component_id"))
        .withField("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
    return linked.select(output_row.alias("row")).select("row.*")


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct with its ID, ``vector`` and 128-bit vector ``digest`` (null if not linkable)."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vec_id = F.col("vec_id").cast("long")
    row = F.struct("*")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = vec_id.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("high"),
            F.xxhash64(F.size(vector), vector).alias("low"),
        ),
    )
    return vectors.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        digest.alias("digest"),
        row.alias("row"),
    )


def _assign_buckets(coded: DataFrame) -> DataFrame:
    """Explode each vector's codes into one row per LSH table, with its bucket in ``cell``."""
    return coded.select("*", F.posexplode("cells").alias("table", "cell")).drop(
        "cells", "vector"
    )


def _with_pivot_clusters(
    coded: DataFrame, threshold: float, segment_size: int
) -> tuple[DataFrame, Stored, bool]:
    """Return the vectors with their cluster (``crowd``), the split plan for large buckets, and whether clustering ran.

    Of a bucket's ``segments``, those from index ``outer`` onward hold its largest cluster; earlier ones hold the rest.
    """

    def count_segments(size: Column) -> Column:
        return F.ceil(size / segment_size)

    buckets = (
        _assign_buckets(coded)
        .groupBy("cell")
        .agg(
            count_segments(F.count("*")).alias("segments"),
            F.min("number").alias("pivot"),
        )
    )
    large_buckets = buckets.where("segments > 1").withColumn("outer", F.col("segments"))
    large_buckets = Stored.of(
        large_buckets,
        "large-cells",
        crowded=F.count_if(F.col("segments") >= _CROWD_SEGMENTS),
    )
    if not large_buckets.totals["crowded"]:
        return coded.withColumn("crowd", F.lit(None).cast("long")), large_buckets, False

    bucket_members = large_buckets.joined_to(
        _assign_buckets(coded).select("cell", "number"), "cell", ["number"], "inner"
    )
    pivot_candidates = (
        bucket_members.where(F.col("segments") >= _CROWD_SEGMENTS)
        .select("number", "pivot")
        .distinct()
    )
    cluster_members = assign_pivot_clusters(
        coded, Stored.of(pivot_candidates, "pivots"), threshold
    )
    coded = Stored.of(
        cluster_members.joined_to(coded, "number", ["number"]), "crowded-codes"
    ).rows

    bucket_members = large_buckets.joined_to(
        _assign_buckets(coded).select("cell", "number", "crowd"),
        "cell",
        ["number"],
        "inner",
    )
    largest_cluster = F.max(
        F.struct(
            F.when(F.col("crowd").isNotNull(), F.col("count"))
            .otherwise(0)
            .alias("size"),
            "crowd",
        )
    )
    n_outer = count_segments(F.sum("count") - largest_cluster["size"])
    n_inner = count_segments(largest_cluster["size"])
    by_bucket = bucket_members.groupBy("cell", "crowd").count().groupBy("cell")
    split = by_bucket.agg(
        n_outer.alias("outer"),
        (n_outer + n_inner).alias("segments"),
        largest_cluster["crowd"].alias("pivot"),
    )
    return coded, Stored.of(split, "split-cells"), True


def _tiles(coded: DataFrame, split: Stored) -> DataFrame:
    """Replicate each vector to every tile containing its segment, skipping tiles within a bucket's largest cluster."""
    bucketed = split.joined_to(_assign_buckets(coded), "cell", ["number"])
    n_segments = F.coalesce("segments", F.lit(1))
    n_outer = F.coalesce("outer", F.lit(1))
    row_hash = F.xxhash64("number")
    in_largest_cluster = F.col("crowd") == F.col("pivot")
    own_segment = F.when(
        in_largest_cluster, n_outer + F.pmod(row_hash, n_segments - n_outer)
    ).otherwise(F.pmod(row_hash, n_outer))
    other_segment = F.explode(
        F.array_remove(
            F.sequence(
                F.lit(-1), F.when(in_largest_cluster, n_outer).otherwise(n_segments) - 1
            ),
            -1,
        )
    )
    replicated = bucketed.select(
        "*", own_segment.alias("own"), other_segment.alias("other")
    )
    tile_columns = {
        "first": F.least("own", "other"),
        "second": F.greatest("own", "other"),
    }
    return replicated.withColumns(
        {**tile_columns, "table": F.col("table").cast("long")}
    ).select(*_SEAT, *_COMPARED)


@dataclass(frozen=True)
class _Search:
    threshold: float
    bits: int
    tables: int
    seed: int

    @classmethod
    def planned(
        cls, n_vectors: int, threshold: float, recall: float, cell_size: int, seed: int
    ) -> "_Search":
        """Choose enough hyperplanes for buckets of about ``cell_size`` vectors, and enough tables to meet ``recall``."""
        n_bits = math.ceil(math.log2(max(1, n_vectors / cell_size)))
        collision_prob = (
            1 - math.acos(COSINE_AFTER_ROUNDING * threshold) / math.pi
        ) ** n_bits
        return cls(
            threshold,
            n_bits,
            (
                math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
                if n_bits
                else 1
            ),
            seed,
        )

    def _sides(self, levels: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each quantized vector's hyperplane sign bits as one integer for each of the first ``n_tables`` tables.

        The hyperplanes are integer-valued, so every task computes identical hashes and they need not be shuffled.
        """
        planes = np.round(
            64
            * np.random.default_rng(self.seed).standard_normal(
                (n_tables * self.bits, levels.shape[1])
            )
        )
        return (levels @ planes.T > 0).reshape(len(levels), n_tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(rotation)
        for batch in batches:
            for same_dim_indices in groups(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                rows = batch.take(same_dim_indices)
                vectors = lists_to_matrix(rows["vector"])
                rotated = l2_normalize(vectors) @ get_rotation(
                    vectors.shape[1], self.seed
                )
                codes = Codes.of(rotated)
                quantized = Rounded.of(rotated)
                table_seeds = mix64(np.arange(self.tables) << 32 | vectors.shape[1])
                buckets = mix64(
                    table_seeds
                    ^ self._sides(quantized.levels(), self.tables).astype(np.uint64)
                )
                new_columns = {
                    "code": pa.array(map(bytes, codes.bits), pa.binary()),
                    "factor": codes.factors,
                    "nibbles": pa.array(map(bytes, quantized.nibbles), pa.binary()),
                    "step": quantized.steps,
                    "cells": pa.array(list(buckets.view(np.int64))),
                }
                yield pa.record_batch(
                    [*rows.columns, *new_columns.values()],
                    [*rows.schema.names, *new_columns],
                )

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of vectors that appear in at least one candidate pair."""
        left, right, _ = self._possible_pairs(tile)
        return tile.select(_SEAT).take(np.union1d(left, right))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the link count and minimum connected node for each vector with links in the tile."""
        (left, right, is_candidate), vectors = self._possible_pairs(
            tile
        ), lists_to_matrix(tile["vector"])
        left_matches, right_matches = np.nonzero(
            is_candidate
            & (
                pairwise_cosine_similarity(vectors[left], vectors[right])
                >= self.threshold
            )
        )
        left = left[left_matches]
        right = right[right_matches]
        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        result = tile.select(["digest", "node"]).append_column(
            "links", pa.array(link_counts.astype(np.int64))
        )
        return result.append_column(
            "neighbour", pa.array(_min_connected_nodes(nodes, left, right))
        ).filter(link_counts > 0)

    def _possible_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices for both segments and a mask of this tile's pairs that pass the upper-bound filter."""
        table_index, first, second = (
            tile[name][0].as_py() for name in ("table", "first", "second")
        )
        left, right = (
            np.flatnonzero(tile["own"].to_numpy() == segment)
            for segment in (first, second)
        )
        codes = Codes(
            _to_byte_matrix(tile["code"])[left], tile["factor"].to_numpy()[left]
        )
        quantized = Rounded(_to_byte_matrix(tile["nibbles"]), tile["step"].to_numpy())
        levels = quantized.levels()
        upper_bounds = (
            codes.estimates(levels[right] * quantized.steps[right, None])
            + codes.margins()[:, None]
        )
        is_candidate = (
            np.triu(upper_bounds >= self.threshold, 1)
            if first == second
            else upper_bounds >= self.threshold
        )
        cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
        is_candidate &= (cluster_ids[left, None] != cluster_ids[right]) | (
            cluster_ids[right] < 0
        )
        left, right, is_candidate = _drop_unpaired(left, right, is_candidate)
        if len(left):
            for left_hashes, right_hashes in zip(
                self._sides(levels[left], table_index).T,
                self._sides(levels[right], table_index).T,
            ):
                is_candidate &= left_hashes[:, None] != right_hashes
        return _drop_unpaired(left, right, is_candidate)


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return left[row_mask], right[column_mask], pairs[row_mask][:, column_mask]


def _to_byte_matrix(byte_strings: pa.ChunkedArray) -> np.ndarray:
    return Texts.of(byte_strings).data.reshape(len(byte_strings), -1)


def _min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component, given edges as pairs of indices into ``nodes``."""
    order = np.argsort(nodes)
    rank = np.argsort(order)
    return nodes[
        order[local_connected_components(len(nodes), rank[left], rank[right])[rank]]
    ]
