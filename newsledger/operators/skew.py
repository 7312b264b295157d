"""Data skew utilities: hot key detection by sampling, and skew-resistant joins and deduplication."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_SLICE_ROWS_CONF_KEY = "spark.newsledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICES = 65_536
MAX_CALENDAR_ROWS = 100_000
MAX_BROADCAST_PAIRS_CONF_KEY = "spark.newsledger.maxBroadcastPairs"
DEFAULT_MAX_BROADCAST_PAIRS = 500_000

_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 20
_SAMPLE_SEED = 17
# Several keys just under the slice size can hash to one partition, so ``KeyPartitioning`` salts smaller keys too.
_UNSALTED_SLICE_FRACTION = 0.25


@dataclass(frozen=True)
class Sample:
    """A sample used only to plan partitioning; it never affects results.

    A slice is the largest chunk of rows that one task should process. There are at most ``MAX_SLICES`` slices,
    which bounds the size of the sample and everything derived from it, regardless of input size.
    ``rows`` is None if the whole input fits into one slice.
    """

    rows: DataFrame | None
    rows_per_slice: int = 0

    @classmethod
    def of(cls, df: DataFrame, row_count: int | None = None) -> "Sample":
        """Sample ``df``. This triggers a count unless ``row_count`` provides an upper bound."""
        total_rows = df.count() if row_count is None else row_count
        slice_size = max_rows_per_slice(df.sparkSession, total_rows)
        if total_rows <= slice_size:
            return cls(None)
        samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, math.ceil(slice_size))
        return cls(
            df.sample(min(1.0, samples_per_slice / slice_size), _SAMPLE_SEED),
            samples_per_slice,
        )


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> float:
    """Return the maximum number of rows that one task should process, out of ``total_rows``."""
    num_slices = min(
        MAX_SLICES,
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_CONF_KEY, str(DEFAULT_MIN_SLICE_ROWS))),
        total_rows / num_slices,
    )


def materialize_summary(summary: DataFrame) -> DataFrame | None:
    """Collect a summary of a ``Sample`` into a local DataFrame, or return None if it is empty.

    This ensures that a task retried after executor loss partitions its rows exactly as it did before.
    """
    table = summary.toArrow()
    return (
        summary.sparkSession.createDataFrame(table, summary.schema)
        if table.num_rows
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_CALENDAR_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows. Intended for fixed-width rows, such as a calendar."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def can_broadcast_pairs(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` rows of two 64-bit values fit the broadcast limit; False if the count is unknown."""
    limit = int(
        spark.conf.get(MAX_BROADCAST_PAIRS_CONF_KEY, str(DEFAULT_MAX_BROADCAST_PAIRS))
    )
    return row_count is not None and row_count <= limit


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int | None
) -> DataFrame:
    """Reduce a later shuffle with a broadcast semi-join on ``keys``, which has one or two 64-bit columns.

    If there are too many keys to broadcast, all rows are returned.
    """
    if not can_broadcast_pairs(df.sparkSession, key_count):
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def repartition_unless_skewed(
    df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by ``key`` so that a finer-grained aggregation and a subsequent per-key window share one shuffle.

    If any key is hot, ``df`` is returned unchanged so that the aggregation can reduce it before its own shuffle.
    """
    return (
        df.repartition(key)
        if _find_hot_keys(Sample.of(df, row_count), key) is None
        else df
    )


def sort_with_tiebreaker(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort ``df``, breaking ties by input partition id so that many equal sort keys do not overload one task."""
    return (
        df.withColumn("_salt", F.spark_partition_id())
        .orderBy(*order_by, "_salt")
        .drop("_salt")
    )


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
    sample: Sample | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` of any size that has one row per ``key``.

    Fact rows with a hot key, including null, are salted across as many slices as they fill. Only the dimension
    rows for hot keys are replicated; a right join may return a replica with no matching facts. The salt hashes
    ``salt_cols`` and the input partition id, which spreads exact duplicates and stays deterministic across task
    retries. Adaptive query execution is not enough here: it does not split a skewed join whose other side comes
    directly from an aggregation.
    """
    if how not in ("left", "inner", "right"):
        raise ValueError(f"a lookup is a left, inner or right join, not {how!r}")
    hot_keys = _find_hot_keys(sample or Sample.of(facts), key)
    if hot_keys is None:
        return facts.join(dimension, key, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    facts = add_salt(
        facts, F.pmod(F.xxhash64(*salt_cols, F.spark_partition_id()), num_salts)
    )
    dimension = add_salt(dimension, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return facts.join(dimension, [key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class KeyPartitioning:
    """A partitioning of facts by ``key`` that lets deduplication and a lookup join share one shuffle.

    Rows with a hot key, including null, are salted by their values alone, so duplicates stay colocated.
    ``crowded`` is true if the duplicates of one row would fill a slice; an aggregation then deduplicates first.
    """

    key: str
    hot_keys: DataFrame | None = None
    crowded: bool = False

    @classmethod
    def of(cls, facts: DataFrame, key: str, row_id: str) -> "KeyPartitioning":
        """Sample ``facts``, where duplicates share a ``row_id``. One salt per sampled row spreads a hot key evenly."""
        sample = Sample.of(facts.select(key, row_id))
        if sample.rows is None:
            return cls(key)
        per_row = sample.rows.groupBy(key, row_id).count()
        per_key = per_row.groupBy(key).agg(
            F.sum("count").alias("_salts"), F.max("count").alias("_copies")
        )
        hot_keys = materialize_summary(
            per_key.where(
                F.col("_salts") > _UNSALTED_SLICE_FRACTION * sample.rows_per_slice
            )
        )
        has_duplicate_skew = (
            hot_keys is not None
            and not hot_keys.where(F.col("_copies") > sample.rows_per_slice).isEmpty()
        )
        return cls(key, hot_keys, has_duplicate_skew)

    def distinct(self, facts: DataFrame) -> DataFrame:
        """Return the distinct rows of ``facts``, salted for ``lookup``."""
        row_hash = F.xxhash64(*facts.columns)
        # A null key never matches in the join, so it can take any salt.
        salt = F.when(F.col(self.key).isNull(), row_hash).otherwise(
            F.pmod(row_hash, F.col("_salts"))
        )
        if self.crowded:
            return self._salted(facts.distinct(), salt)
        # The window shares the join's sort. An aggregate would add two hash tables of all rows to the same task.
        dedup_window = Window.partitionBy(
            *self._keys, *facts.drop(self.key).columns
        ).orderBy(self.key)
        partitioned = self._salted(facts, salt).repartition(*self._keys)
        return (
            partitioned.withColumn("_copy", F.row_number().over(dedup_window))
            .where("_copy = 1")
            .drop("_copy")
        )

    def lookup(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        """Left-join the output of ``distinct`` to a ``dimension`` of any size, replicating its hot keys per salt."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return facts.join(self._salted(dimension, all_salts), self._keys, "left").drop(
            "_salt"
        )

    @property
    def _keys(self) -> list[str]:
        return [self.key] if self.hot_keys is None else [self.key, "_salt"]

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot_keys is None:
            return df
        with_salt_counts = df.join(F.broadcast(self.hot_keys), self.key, "left").fillna(
            1, "_salts"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))


def _find_hot_keys(sample: Sample, key: str) -> DataFrame | None:
    """Return the keys that span more than one slice with their slice counts, or None if there are none."""
    if sample.rows is None:
        return None
    num_slices = F.ceil(F.count("*") / sample.rows_per_slice).alias("_salts")
    return materialize_summary(
        sample.rows.groupBy(F.col(key).alias("_hot_key"))
        .agg(num_slices)
        .where("_salts > 1")
    )
