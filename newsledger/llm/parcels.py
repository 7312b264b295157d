"""Shuffle large numbers of small records by batching them into a few packed rows.

A corpus has a fingerprint for every few words. With one row each, shuffling and sorting them would cost several
times as much as the text, so each task packs all records for a target into one compressed row (a message). With
more targets than ``fan_out``, messages would shrink to single records, so they are routed through multiple
shuffles, each of which narrows the target range by that factor.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from newsledger.llm.arrays import groups, mix64

SHUFFLE_MESSAGE_SCHEMA = "target bigint, payload binary"


class Codec(Protocol):
    """Serializes records (indexable by field name or position array), and deserializes and merges payloads."""

    def pack(self, records: Any) -> bytes: ...

    def unite(self, payloads: Sequence[bytes]) -> Any: ...


class RecordCodec:
    """Codec for NumPy structured arrays. Records are transposed into byte planes to improve compression."""

    def __init__(self, **fields: str):
        self.dtype = np.dtype(list(fields.items()))

    def of(self, count: int, /, **values) -> np.ndarray:
        records = np.zeros(count, self.dtype)
        for name, value in values.items():
            records[name] = value
        return records

    def pack(self, records: np.ndarray) -> bytes:
        return records.view(np.uint8).reshape(-1, self.dtype.itemsize).T.tobytes()

    def unite(self, payloads: Sequence[bytes]) -> np.ndarray:
        byte_planes = [
            np.frombuffer(payload, np.uint8).reshape(self.dtype.itemsize, -1)
            for payload in payloads or [b""]
        ]
        return np.hstack(byte_planes).T.ravel().view(self.dtype)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records to one of about ``n_targets`` groups, using ``field`` as the partition key."""

    codec: Codec
    field: str
    n_targets: int
    fan_out: int

    @property
    def hops(self) -> int:
        return max(1, math.ceil(math.log(self.n_targets, self.fan_out)))

    def pack(self, records: Any, sender_id: int, hop: int = 1) -> pa.Table:
        targets = records[self.field].astype(np.int64)
        if hop < self.hops:
            # Each target range has as many relays as targets, so a relay receives no more data than a target does.
            range_width = math.ceil(self.n_targets ** (1 / self.hops)) ** (
                self.hops - hop
            )
            relay_offset = mix64(np.array([sender_id])) % range_width
            targets = (
                mix64(targets) % self.n_targets // range_width * range_width
                + relay_offset
            ).astype(np.int64)
        compressor = zstandard.ZstdCompressor(level=1)
        target_groups = list(groups(targets))
        payloads = pa.array(
            (
                compressor.compress(self.codec.pack(records[indices]))
                for indices in target_groups
            ),
            pa.binary(),
        )
        return pa.table(
            {
                "target": pa.array(
                    [targets[indices[0]] for indices in target_groups], pa.int64()
                ),
                "payload": payloads,
            }
        )

    def unpack(self, messages: pa.Table) -> Any:
        decompressor = zstandard.ZstdDecompressor()
        return self.codec.unite(
            [
                decompressor.decompress(payload)
                for payload in messages["payload"].to_pylist()
            ]
        )


@dataclass(frozen=True)
class Parcels:
    """Shuffle messages keyed by their final ``target``."""

    rows: DataFrame
    route: ShuffleRoute

    @classmethod
    def sent(cls, messages_df: DataFrame, route: ShuffleRoute) -> "Parcels":
        """Shuffle newly packed messages through the intermediate hops of ``route``."""

        def make_relay(hop: int):
            return lambda key, messages: route.pack(
                route.unpack(messages), key[0].as_py(), hop
            )

        for hop in range(2, route.hops + 1):
            messages_df = messages_df.groupBy("target").applyInArrow(
                make_relay(hop), SHUFFLE_MESSAGE_SCHEMA
            )
        return cls(messages_df, route)

    def answered(
        self, func: Callable[[Any], Any], next_route: ShuffleRoute
    ) -> "Parcels":
        """Apply ``func`` to the records of each target and shuffle the results along ``next_route``."""
        route = self.route

        def process_group(key, messages):
            return next_route.pack(func(route.unpack(messages)), key[0].as_py())

        return Parcels.sent(
            self.rows.groupBy("target").applyInArrow(
                process_group, SHUFFLE_MESSAGE_SCHEMA
            ),
            next_route,
        )
