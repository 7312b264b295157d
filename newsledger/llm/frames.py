"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from newsledger.llm.texts import Texts, slice_by_bytes
from newsledger.operators.components import find_component_roots
from newsledger.operators.skew import Sample, salted_lookup_join, can_broadcast_pairs
from newsledger.sources.files import new_scratch_path, unique_name, written

BATCH_BYTES = 4 << 20
_SMALL_INPUT_BYTES = 24 << 20
_BLOOM_FILTER_WORDS = 1 << 19
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized to shared storage to survive executor loss, with its aggregate metrics."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, purpose: str, **aggregates: Column) -> "Stored":
        df, metrics = written(
            df,
            new_scratch_path(df.sparkSession, purpose),
            count=F.count("*"),
            **aggregates,
        )
        return cls(df, metrics["count"], metrics)

    def joined_to(
        self,
        facts_df: DataFrame,
        join_key: str,
        salt_cols: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join to this narrow lookup table (one row per key): broadcast if its row count is small, else salted."""
        if can_broadcast_pairs(
            facts_df.sparkSession, self.count * len(self.rows.columns)
        ):
            return facts_df.join(F.broadcast(self.rows), join_key, how)
        sample = Sample.of(facts_df)
        return salted_lookup_join(
            self.sieve(facts_df, join_key) if how == "inner" else facts_df,
            self.rows,
            join_key,
            salt_cols,
            how,
            sample,
        )

    def sieve(self, facts_df: DataFrame, join_key: str) -> DataFrame:
        """Drop most unmatched fact rows before a shuffle, using a fixed-size Bloom filter (no false negatives)."""
        word_index = F.pmod(F.xxhash64(join_key), _BLOOM_FILTER_WORDS)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(join_key), 64)
        )
        bitmap_df = F.broadcast(
            self.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
        return facts_df.join(
            bitmap_df,
            (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
            "left_semi",
        )


def with_component_id(df: DataFrame, id_col: str, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id connected to ``id_col`` by ``edges_df`` (``node``, ``neighbour``)."""
    roots_df = find_component_roots(edges_df).toDF(id_col, "component_id")
    joined_df = Stored(roots_df, roots_df.count(), {}).joined_to(df, id_col, [id_col])
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_col))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def map_texts(
    mapper_factory: Callable[[], Callable[[Texts], pa.Array]], result_type: str
) -> Column:
    """Map each ``text`` to one value. Each task builds its mapper once and applies it to batches of a few megabytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield mapper(texts).cast(arrow_type)

    # Marked nondeterministic so the optimizer does not duplicate the UDF in every filter and field that uses it.
    return F.arrow_udf(map_batches, spark_type).asNondeterministic()(sanitized_text())


def iter_text_batches(batch: pa.Array) -> Iterator[Texts]:
    return (
        Texts.of(batch[row_slice])
        for row_slice in slice_by_bytes(Texts.of(batch).lengths, BATCH_BYTES)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{unique_name()}"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores; it is often a single row group, which would run as a single task."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes >> 18
    )
    return (
        df.repartition(n_partitions)
        if size_bytes <= _SMALL_INPUT_BYTES and n_partitions > 1
        else df
    )
