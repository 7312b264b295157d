"""Cluster near-duplicate documents using a chosen-path similarity join on their word shingles.

1. One pass computes each document's shingle set digest and its node in each of several independent trees.
   Identical sets are deduplicated.
2. Only documents that share a node are read again. Nodes with the same smallest member go to the same task, so
   a text is shuffled about once even though it collides with its near-duplicates in most trees.
3. Each task splits its large nodes further, compares the full sets in small nodes exhaustively, and emits a
   spanning forest rather than all pairs. The forests are merged into connected components.

A node too large for one task is split into slices that each include its smallest member. A cluster of
near-duplicates thus becomes one component in linear time. Only members outside it are then compared with every slice.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.arrays import groups
from newsledger.llm.chosen_path import Forest, NodeLinker, ShingleSets
from newsledger.llm.frames import (
    Stored,
    map_texts,
    repartition_if_small,
    sanitized_text,
    with_component_id,
    with_struct_fields,
)
from newsledger.llm.texts import Texts

_SKETCH_TYPE = "struct<n_shingles: bigint, digest: struct<high: bigint, low: bigint>, nodes: array<bigint>>"
# Per-document overhead added to the shingle count. It limits the number of short documents per task.
_DOCUMENT_WEIGHT = 250


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.9999,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Shingles are distinct runs of ``shingle_words`` words, with A-Z lowercased; a shorter text is one shingle.
    Only pairs with a Jaccard similarity of at least ``percent`` are linked: with probability ``recall`` at the
    threshold, and higher above it. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if that is the row's own id. Each task processes about ``task_shingles`` shingles.

    Null or blank texts have no shingles and match nothing, and long texts are never truncated. Rows with a null
    id match nothing and are kept. Rows with the same id, including duplicates, share a component. Empty input
    returns no rows. Other columns are ignored.
    """
    if not (shingle_words > 0 and 30 <= percent <= 100 and 0 < recall < 1):
        raise ValueError(
            "shingles need a word, the percentage must lie in 30..100 and the recall between 0 and 1"
        )
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    texts_df = texts_df.withColumn("text_key", F.xxhash64("text"))
    similarity_join = _SimilarityJoin(
        shingle_words, Forest.planned(percent, recall), task_shingles
    )
    sketches_df = Stored.of(
        with_struct_fields(
            repartition_if_small(texts_df),
            map_texts(similarity_join.sketcher, _SKETCH_TYPE),
        ).drop("text"),
        "sketches",
    ).rows

    valid_df = sketches_df.where("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(
        F.struct(
            "doc_id",
            "text_key",
            (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            "nodes",
        )
    )
    sets_df = valid_df.groupBy("digest").agg(
        representative.alias("first"), F.max("doc_id").alias("last_id")
    )
    sets_df = Stored.of(sets_df.select("digest", "first.*", "last_id"), "sets").rows
    duplicate_sets = Stored.of(
        sets_df.where("doc_id < last_id").select(
            "digest", F.col("doc_id").alias("first_id")
        ),
        "copies",
    )
    duplicate_edges_df = duplicate_sets.joined_to(
        valid_df.select("digest", "doc_id"), "digest", ["doc_id"], "inner"
    )

    edges_df = similarity_join.edges(sets_df, texts_df).union(
        duplicate_edges_df.select("doc_id", "first_id")
    )
    components_df = with_component_id(
        sketches_df.select("doc_id", "n_shingles"), "doc_id", edges_df
    )
    return components_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by id and text."""
    components_df = find_near_duplicates(docs, **options).where("doc_id IS NOT NULL")
    id_stats_df = components_df.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = id_stats_df.where("NOT kept OR rows > 1").select("doc_id", "kept")
    duplicate_ids = Stored.of(duplicate_ids, "duplicates", repeated=F.count_if("kept"))
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    flagged_df = duplicate_ids.joined_to(keyed_df, "doc_id", ["doc_id"])
    deduplicated_df = flagged_df.where("kept IS NULL").select("row")
    if duplicate_ids.totals["repeated"]:
        by_id_and_text = flagged_df.where("kept").groupBy(
            "doc_id", F.sha2(F.col("row.text").cast("string"), 256)
        )
        deduplicated_df = deduplicated_df.union(
            by_id_and_text.agg(F.first("row").alias("row")).select("row")
        )
    return deduplicated_df.select("row.*")


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle_words: int
    forest: Forest
    task_weight: int

    def sketcher(self) -> Callable[[Texts], pa.Array]:
        def compute_sketches(texts: Texts) -> pa.Array:
            shingle_sets = ShingleSets.of(texts, self.shingle_words)
            nodes = self.forest.nodes(shingle_sets.tokens())
            node_lists = pa.LargeListArray.from_arrays(
                np.arange(len(texts) + 1) * self.forest.trees, nodes.ravel()
            )
            digests = pa.StructArray.from_arrays(
                shingle_sets.digests(), ["high", "low"]
            )
            return pa.StructArray.from_arrays(
                [shingle_sets.sizes, digests, node_lists],
                ["n_shingles", "digest", "nodes"],
            )

        return compute_sketches

    def edges(self, sets_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return edges (``node``, ``neighbour``) connecting the ids of similar sets that share a tree node."""
        members_df = sets_df.select(
            "doc_id", "text_key", "weight", F.explode("nodes").alias("node")
        )
        node_stats_df = members_df.groupBy("node").agg(
            F.count("*").alias("members"),
            F.min("doc_id").alias("pivot"),
            F.sum("weight").alias("weight"),
        )
        n_slices = self._slices(F.col("weight"), F.col("members"))
        shared_nodes = node_stats_df.where("members > 1").select(
            "node", "pivot", n_slices.alias("slices")
        )
        shared_nodes = Stored.of(
            shared_nodes, "shared-nodes", heavy=F.count_if(F.col("slices") > 1)
        )
        candidates_df = shared_nodes.joined_to(members_df, "node", ["doc_id"], "inner")

        all_slices = _index_sequence(F.col("slices"))
        own_slice = F.array(F.pmod("text_key", "slices"))
        sliced_df = candidates_df.withColumn(
            "slice",
            F.explode(
                F.when(F.expr("doc_id = pivot"), all_slices).otherwise(own_slice)
            ),
        )
        edges_df = self._compared(
            sliced_df, F.xxhash64("pivot", "slices", "slice"), F.col("doc_id"), texts_df
        )
        if not shared_nodes.totals["heavy"]:
            return edges_df
        edges_df = Stored.of(edges_df, "links").rows
        return edges_df.union(
            self._across_slices(
                with_component_id(
                    candidates_df.where("slices > 1"), "doc_id", edges_df
                ),
                texts_df,
            )
        )

    def _slices(self, weight: Column, n_members: Column) -> Column:
        """Return a power-of-two slice count, so a cluster's nodes mostly split the same way and share tasks."""
        min_slices = F.least(F.ceil(weight / self.task_weight), n_members)
        return (
            F.when(min_slices > 0, F.pow(2, F.ceil(F.log2(min_slices))))
            .otherwise(0)
            .cast("long")
        )

    def _across_slices(
        self, candidates_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """In each oversized node, compare the members outside its highest-weight component with all members.

        Segments below ``outer`` contain those members, and the remaining segments contain that component.
        """
        candidates_df = Stored.of(candidates_df, "heavy-nodes").rows
        aggregates = F.sum("weight").alias("weight"), F.count("*").alias("members")
        component_stats_df = candidates_df.groupBy("node", "component_id").agg(
            *aggregates
        )
        main_component = F.max(F.struct("weight", "members", "component_id"))
        n_outer = self._slices(
            F.sum("weight") - main_component.weight,
            F.sum("members") - main_component.members,
        )
        split_nodes = component_stats_df.groupBy("node").agg(
            main_component.component_id.alias("main"),
            n_outer.alias("outer"),
            (
                n_outer + self._slices(main_component.weight, main_component.members)
            ).alias("segments"),
        )
        split_nodes = Stored.of(split_nodes.where(F.col("outer") > 0), "split-nodes")
        candidates_df = split_nodes.joined_to(
            candidates_df, "node", ["doc_id"], "inner"
        )
        n_outer = F.col("outer")
        n_segments = F.col("segments")
        is_outside = F.col("component_id") != F.col("main")
        own_segment = F.when(is_outside, F.pmod("text_key", n_outer)).otherwise(
            n_outer + F.pmod("text_key", n_segments - n_outer)
        )
        other_segments = _index_sequence(
            F.when(is_outside, n_segments).otherwise(n_outer)
        )
        paired_df = candidates_df.select(
            "*", own_segment.alias("own"), F.explode(other_segments).alias("other")
        )
        task_key = F.xxhash64(
            "main",
            n_outer,
            n_segments,
            F.least("own", "other"),
            F.greatest("own", "other"),
        )
        return self._compared(paired_df, task_key, F.col("component_id"), texts_df)

    def _compared(
        self,
        candidates_df: DataFrame,
        task_key: Column,
        label: Column,
        texts_df: DataFrame,
    ) -> DataFrame:
        """Shuffle each text once per task that needs it and link similar node members. Small tasks share a bin."""
        assignments = candidates_df.groupBy(
            "doc_id", "text_key", "weight", task_key.alias("task"), label.alias("label")
        )
        assignments = Stored.of(
            assignments.agg(F.collect_set("node").alias("nodes")),
            "seats",
            weight=F.sum("weight"),
        )
        join_keys = ["doc_id", "text_key"]
        candidate_texts_df = assignments.sieve(texts_df, "doc_id").dropDuplicates(
            join_keys
        )
        n_bins = 1 + 2 * (assignments.totals["weight"] or 0) // self.task_weight
        binned_df = assignments.rows.join(candidate_texts_df, join_keys).select(
            F.pmod("task", n_bins).alias("bin"), "label", "nodes", "text"
        )
        return binned_df.groupBy("bin").applyInArrow(
            lambda table: self._link_bin(table), "node bigint, neighbour bigint"
        )

    def _link_bin(self, table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        node_lists = table["nodes"].combine_chunks()
        linker = NodeLinker(
            self.forest,
            ShingleSets.of(Texts.of(table["text"]), self.shingle_words),
            labels,
        )
        node_ids = node_lists.flatten().to_numpy()
        row_indices = pc.list_parent_indices(node_lists).to_numpy()
        for member_indices in groups(node_ids, at_least=2):
            linker.link(row_indices[member_indices], int(node_ids[member_indices[0]]))
        return pa.table({"node": labels, "neighbour": linker.labels}).filter(
            labels != linker.labels
        )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)
