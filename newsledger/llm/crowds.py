"""Cluster near-identical vectors around pivots to link them without pairwise comparisons.

If two vectors are within half the threshold angle of the same pivot, they are within the threshold angle of each
other. All members of a pivot cluster (the ``crowd`` column) are therefore linked, at the cost of one cosine each.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.llm.arrays import groups
from newsledger.llm.binary_codes import lists_to_matrix, l2_normalize
from newsledger.llm.frames import Stored
from newsledger.operators.skew import Sample, salted_lookup_join

# Well above the floating-point error of a cosine, so no pair in a cluster can fall below the threshold.
_EPSILON = 1e-9


def assign_pivot_clusters(
    vectors: DataFrame, candidates: Stored, threshold: float
) -> Stored:
    """Assign each vector to the cluster (``crowd``) of its lowest-numbered candidate pivot within range, if any.

    ``vectors`` has ``number`` and ``vector``. ``candidates`` pairs a ``number`` with a ``pivot`` of the same dimension.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same_dim_indices in groups(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                rows = batch.take(same_dim_indices)
                cosines = (
                    l2_normalize(lists_to_matrix(rows["vector"]))
                    * l2_normalize(lists_to_matrix(rows["centre"]))
                ).sum(axis=1)
                yield rows.select(["number", "pivot"]).filter(cosines >= min_cosine)

    vectors = vectors.select("number", "vector")
    pivot_vectors = vectors.toDF("pivot", "centre").join(
        candidates.rows.select("pivot").distinct(), "pivot"
    )
    candidate_vectors = candidates.rows.join(vectors, "number")
    sample = Sample.of(candidates.rows, candidates.count)
    pairs = salted_lookup_join(
        candidate_vectors, pivot_vectors, "pivot", ["number"], "inner", sample
    )
    matches = pairs.mapInArrow(filter_by_similarity, "number bigint, pivot bigint")
    return Stored.of(
        matches.groupBy("number").agg(F.min("pivot").alias("crowd")), "crowds"
    )


def compute_cluster_links(members: DataFrame) -> DataFrame:
    """Return each member's ``links`` (total ``copies`` of the other members) and its cluster's minimum ``node``."""
    totals = members.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("neighbour")
    )
    joined = Stored.of(totals, "crowd-sizes").joined_to(
        members, "crowd", ["node"], "inner"
    )
    return joined.select(
        "digest", "node", (F.col("total") - F.col("copies")).alias("links"), "neighbour"
    )
