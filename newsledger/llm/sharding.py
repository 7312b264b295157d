"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding shards moves
only the rows assigned to the new shards, which is the minimum needed to keep the shards balanced.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.frames import Stored
from newsledger.operators.ordered import OrderedGroups, RowNumber
from newsledger.operators.skew import Sample

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id for each 64-bit key. Each key takes about ln(n) jumps to reach its last in-range shard."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * _MULTIPLIER + 1
        next_shards = (shards[active] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = next_shards < n_shards
        active = active[in_range]
        states = states[in_range]
        shards[active] = next_shards[in_range]
    return shards


def compute_shard_id(n_shards: int) -> Column:
    """Compute a row's shard id from the 64-bit xxHash of ``doc_id``. All null ids map to the same shard."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump_hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(F.col("doc_id").cast("long")))


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard ordered by ``doc_id``.

    Each shard is numbered in slices, so no task holds an entire shard. The text is not used. Null ids sort first
    in their shard. Rows with the same id, including duplicates, share a shard and get consecutive slots in read
    order. Empty input returns no rows. Other columns are preserved unless an output column overwrites them.
    """
    keyed_df = docs.select(
        "doc_id",
        compute_shard_id(n_shards).alias("shard"),
        F.monotonically_increasing_id().alias("tie"),
        F.struct("*").alias("row"),
    )
    stored = Stored.of(keyed_df, "shards")
    by_shard = OrderedGroups(
        Sample.of(stored.rows, stored.count), ["doc_id", "tie"], key="shard"
    )
    numbered_df = by_shard.scan(stored.rows, number=RowNumber())
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def find_reassigned_rows(
    docs: DataFrame, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    assignments_df = docs.withColumns(
        {
            "shard": compute_shard_id(n_shards),
            "new_shard": compute_shard_id(new_n_shards),
        }
    )
    return assignments_df.where("shard <> new_shard")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet partitioned by ``shard`` to ``path``, which must not exist. Large shards span multiple files."""
    docs.withColumn("shard", compute_shard_id(n_shards)).hint(
        "rebalance", "shard"
    ).write.parquet(path, partitionBy="shard")
