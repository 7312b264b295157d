"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and the iteration count is logarithmic in path length. There are two optimizations: each task contracts
its output edges into stars, and leaf nodes, such as exact duplicates of a document, are excluded from the
loop. This keeps a few long paths from forcing a shuffle of all edges in every iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.operators.skew import Sample, salted_lookup_join
from newsledger.sources.files import Folder, IterationCheckpointer, written

# Number of edges a task contracts per chunk, using about 150 MB of memory.
PORTION_EDGES = 1_000_000
# Target edges per task once the edge count is known, instead of running one task per shuffle partition.
TASK_EDGES = 100_000

_STARS = "node bigint, neighbour bigint, moved boolean, opens_portion boolean"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes are omitted.

    ``edges`` has the integer columns ``node`` and ``neighbour``. Each iteration is checkpointed to shared storage
    to truncate lineage and tolerate executor loss.
    """
    endpoints = [F.col(name).cast("long") for name in ("node", "neighbour")]
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    oriented_edges = edges.where("node <> neighbour").select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("neighbour"),
        F.lit(True).alias("moved"),
    )
    edges, counts = _run_iteration(checkpointer, oriented_edges)
    if counts["portions"] <= 1:
        return edges.withColumnRenamed("neighbour", "root")

    with Folder.temporary(edges.sparkSession, "leaves") as temp_dir:
        leaves, leaf_counts = written(
            _find_leaves(edges), f"{temp_dir.path}/edges", edges=F.count("*")
        )
        edges_with_parent = salted_lookup_join(
            edges,
            leaves,
            "node",
            ["neighbour"],
            sample=Sample.of(edges, counts["edges"]),
        )
        non_leaf_edges = edges_with_parent.where("parent IS NULL").select(
            "node", "neighbour", F.lit(True).alias("moved")
        )
        roots = _iterate_until_converged(
            checkpointer, non_leaf_edges, counts["edges"] - leaf_counts["edges"]
        ).toDF("parent", "root")
        leaves_with_root = salted_lookup_join(
            leaves,
            roots,
            "parent",
            ["node"],
            sample=Sample.of(leaves, leaf_counts["edges"]),
        )
        node_roots = leaves_with_root.select(
            "node", F.coalesce("root", "parent").alias("root")
        ).union(roots)
        return checkpointer.written(node_roots, nodes=F.count("*"))[0]


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in the component of each node 0, 1, ..., computed in memory within a task."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _iterate_until_converged(
    checkpointer: IterationCheckpointer, input_edges: DataFrame, n_edges: int
) -> DataFrame:
    """Iterate until neither large-star nor small-star changes an edge, or all edges fit in a single chunk."""
    stable_iterations = 0
    while True:
        edges, counts = _run_iteration(
            checkpointer, input_edges, tasks=1 + n_edges // TASK_EDGES
        )
        n_edges = counts["edges"]
        stable_iterations = 0 if counts["moved"] else stable_iterations + 1
        if stable_iterations == 2 or counts["portions"] <= 1:
            return edges
        input_edges = (_large_star if checkpointer.count % 2 else _small_star)(
            edges, Sample.of(edges, n_edges)
        )


def _run_iteration(
    checkpointer: IterationCheckpointer,
    input_edges: DataFrame,
    tasks: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Deduplicate the edges, contract them into stars and checkpoint the result.

    Contraction depends on row order within a task, so it runs in the write stage, where only one attempt commits.
    """
    deduplicated = input_edges.groupBy("node", "neighbour").agg(
        F.bool_or("moved").alias("moved")
    )
    if tasks:
        deduplicated = deduplicated.coalesce(tasks)
    metrics = {
        "edges": F.count("*"),
        "moved": F.count_if("moved"),
        "portions": F.count_if("opens_portion"),
    }
    checkpointed, counts = checkpointer.written(
        deduplicated.mapInArrow(_contract_edges, _STARS), **metrics
    )
    return checkpointed.select("node", "neighbour"), counts


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += len(batch)
        if n_edges >= PORTION_EDGES:
            yield _build_star_edges(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def _build_star_edges(chunk: pa.Table) -> pa.RecordBatch:
    """Link each node directly to the minimum node of its component within this chunk."""
    higher, lower, moved = (column.to_numpy() for column in chunk.columns)
    nodes, node_indices = np.unique(np.append(higher, lower), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = nodes[local_connected_components(len(nodes), left, right)]
    any_moved = moved.any() or (roots[left] != lower).any()
    non_root_idx = np.flatnonzero(roots != nodes)
    columns = [
        nodes[non_root_idx],
        roots[non_root_idx],
        np.full(len(non_root_idx), any_moved),
        non_root_idx == non_root_idx[0],
    ]
    return pa.record_batch(columns, [*chunk.column_names, "opens_portion"])


def _find_leaves(edges: DataFrame) -> DataFrame:
    """Return degree-one nodes whose neighbour has a lower id, with that neighbour as ``parent``."""
    endpoints = edges.union(edges.select("neighbour", F.lit(None)))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("neighbour").alias("parent")
    )
    return degrees.where("degree = 1 AND parent IS NOT NULL").drop("degree")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame, sample: Sample) -> DataFrame:
    """Link each node's higher neighbours to its minimum neighbour, if that is lower than the node itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return salted_lookup_join(
        edges, min_neighbours, "neighbour", ["node"], sample=sample
    ).select(
        "node",
        F.coalesce("lowest", "neighbour").alias("neighbour"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, sample: Sample) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    moved = F.col("neighbour") != F.col("lowest")
    return salted_lookup_join(
        edges, _find_min_neighbours(edges), "node", ["neighbour"], sample=sample
    ).select(
        F.when(moved, F.col("neighbour")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("neighbour"),
        moved.alias("moved"),
    )
