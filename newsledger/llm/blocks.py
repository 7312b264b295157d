"""Corpus storage in blocks of a few megabytes, for operators that make multiple passes over the text.

Blocks hold whole rows in read order, so skewed ids, sources or duplicate clusters cannot inflate a block.
They are materialized once in the shared directory. This gives each corpus position a (block, offset) address
that is stable across task retries, and the text is sent over the network only once, compressed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsledger.llm.arrays import find, is_duplicated
from newsledger.llm.frames import BATCH_BYTES, repartition_if_small
from newsledger.llm.parcels import (
    SHUFFLE_MESSAGE_SCHEMA,
    Codec,
    Parcels,
    RecordCodec,
    ShuffleRoute,
)
from newsledger.llm.texts import Texts, slice_by_bytes
from newsledger.sources.files import observe_metrics, new_scratch_path

_COUNT_CODEC = RecordCodec(part="<u4", check="<u4", block="<i8", count="<i8")
# Rows are large and already compressed, so limit each row group to a few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(BATCH_BYTES),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings, which never affect results.

    Each partition receives fingerprints for about ``part_bytes`` of text. A task writes to at most ``fan_out`` targets.
    """

    block_bytes: int = BATCH_BYTES
    part_bytes: int = BATCH_BYTES
    fan_out: int = 512


@dataclass(frozen=True)
class Block:
    number: int
    rows: pa.Table
    texts: Texts

    @classmethod
    def of(cls, serialized_block: pa.Table, column_names: Sequence[str]) -> "Block":
        rows = pa.ipc.open_stream(serialized_block["rows"][0].as_buffer()).read_all()
        rows = rows.rename_columns([name.lower() for name in column_names])
        return cls(serialized_block["block"][0].as_py(), rows, Texts.of(rows["text"]))


@dataclass(frozen=True)
class HashCounts:
    """Counts hashes across all blocks. Hashes are truncated to a partition id and 32 bits, so collisions may overcount."""

    n_parts: int

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.n_parts

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        return self.part(hashes) << 32 | hashes & 0xFFFFFFFF

    def of_block(self, block: Block, hashes: np.ndarray) -> np.ndarray:
        keys, counts = np.unique(self._shortened(hashes), return_counts=True)
        return _COUNT_CODEC.of(
            len(keys),
            part=keys >> 32,
            check=keys & 0xFFFFFFFF,
            block=block.number,
            count=counts,
        )

    @staticmethod
    def repeated(records: np.ndarray) -> np.ndarray:
        """Filter a partition's records to duplicated hashes, replacing each partial count with the total."""
        records = records[is_duplicated(records["check"]) | (records["count"] > 1)]
        _, group_ids = np.unique(records["check"], return_inverse=True)
        records["count"] = np.bincount(group_ids, records["count"])[group_ids]
        return records

    def look_up(self, hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each hash in a block, given that block's ``repeated`` records."""
        keys = totals["part"].astype(np.uint64) << 32 | totals["check"]
        order = np.argsort(keys)
        found, indices = find(keys[order], self._shortened(hashes))
        counts = np.ones(len(hashes), np.int64)
        counts[found] = totals["count"][order[indices]]
        return counts


class BlockStore:
    """A table materialized as blocks. All passes within a query reuse a single shuffle of the blocks."""

    def __init__(self, docs: DataFrame, layout: PartitionLayout):
        docs = repartition_if_small(docs).withColumn(
            "text", F.make_valid_utf8(F.col("text").cast("string"))
        )
        self._schema, self._layout = docs.schema, layout
        text_index = docs.columns.index("text")

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                lengths = Texts.of(batch.column(text_index)).lengths
                for row_slice in slice_by_bytes(lengths, layout.block_bytes):
                    block = {
                        "block": next(block_ids),
                        "size": int(lengths[row_slice].sum()),
                        "rows": _serialize_batch(batch[row_slice]),
                    }
                    yield pa.RecordBatch.from_pylist([block])

        blocks_df = _rename_columns_by_position(docs).mapInArrow(
            pack_blocks, "block bigint, size bigint, rows binary"
        )
        observed_df, metrics = observe_metrics(
            blocks_df, {"blocks": F.count("*"), "size": F.sum("size")}
        )
        path = new_scratch_path(docs.sparkSession, "blocks")
        observed_df.write.options(**_PARQUET_OPTIONS).parquet(path)
        self._read = (
            lambda: docs.sparkSession.read.schema("block bigint, rows binary")
            .parquet(path)
            .groupBy("block")
        )
        self._count = max(1, metrics.get["blocks"])
        self.counts = HashCounts(1 + (metrics.get["size"] or 0) // layout.part_bytes)

    def to_parts(self, codec: Codec, partition_multiplier: int = 1) -> ShuffleRoute:
        return ShuffleRoute(
            codec,
            "part",
            self.counts.n_parts * partition_multiplier,
            self._layout.fan_out,
        )

    def to_blocks(self, codec: Codec) -> ShuffleRoute:
        return ShuffleRoute(codec, "block", self._count, self._layout.fan_out)

    def count_hashes(self, hash_fn: Callable[[Block], np.ndarray]) -> Parcels:
        """Send each block the corpus-wide counts of its duplicated hashes, to be read with ``counts.look_up``."""
        column_names = self._schema.names
        counts = self.counts
        route = self.to_parts(_COUNT_CODEC)

        def count_block_hashes(serialized_block):
            block = Block.of(serialized_block, column_names)
            return route.pack(counts.of_block(block, hash_fn(block)), block.number)

        partial_counts = Parcels.sent(
            self._read().applyInArrow(count_block_hashes, SHUFFLE_MESSAGE_SCHEMA), route
        )
        return partial_counts.answered(
            HashCounts.repeated, self.to_blocks(_COUNT_CODEC)
        )

    def send(
        self, incoming: Parcels, build_records: Callable, route: ShuffleRoute
    ) -> Parcels:
        """Shuffle the output of ``build_records(block, received)`` for each block along ``route``."""

        def pack_records(block: Block, received) -> pa.Table:
            return route.pack(build_records(block, received), block.number)

        return Parcels.sent(
            self._visit(incoming, pack_records, SHUFFLE_MESSAGE_SCHEMA), route
        )

    def with_columns(
        self, incoming: Parcels, build_columns: Callable, columns_ddl: str
    ) -> DataFrame:
        """Add the arrays from ``build_columns(block, received)`` as ``columns_ddl``, replacing same-named columns."""
        added_schema = StructType.fromDDL(columns_ddl)
        passthrough_indices = [
            index
            for index, name in enumerate(self._schema.names)
            if name.lower() not in added_schema.names
        ]
        fields = [
            *(self._schema[index] for index in passthrough_indices),
            *added_schema,
        ]
        schema = StructType()
        for index, field in enumerate(fields):
            schema.add(f"c{index}", field.dataType)
        arrow_schema = to_arrow_schema(schema)

        def append_columns(block: Block, received) -> pa.Table:
            arrays = [
                *block.rows.select(passthrough_indices).columns,
                *build_columns(block, received),
            ]
            return pa.table(arrays, names=arrow_schema.names).cast(arrow_schema)

        return self._visit(incoming, append_columns, schema).toDF(
            *(field.name for field in fields)
        )

    def _visit(
        self, incoming: Parcels, block_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        column_names = self._schema.names
        route = incoming.route

        def process_block(serialized_block, messages):
            return block_fn(
                Block.of(serialized_block, column_names), route.unpack(messages)
            )

        return (
            self._read()
            .cogroup(incoming.rows.groupBy("target"))
            .applyInArrow(process_block, schema)
        )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
