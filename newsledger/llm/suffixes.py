"""Remove repeated byte strings with a sparse suffix array, built by a distributed merge sort.

Sorting every suffix would move the corpus a hundred times over. So each window of ``length`` bytes picks one
position in its first half by content alone, a minimizer. Equal windows pick the same place, and neighbouring
windows mostly agree, which leaves about one suffix in fifty. A suffix is cut behind the last window that picked
it, and carries the bytes back to the first.

1. A suffix whose head, its first half window, occurs only once shares no window and is left out.
2. Each block sorts its other suffixes and sends them as front-coded runs to the parts that their heads choose.
3. Each part merges its runs with a loser tree. The common prefix lengths that result, and those of the bytes
   before, tell exactly which windows are equal.

The suffixes of a crowded head are salted over several parts. Each of these passes on its distinct windows, and a
second merge, split by the whole window, finds those that recur in another part.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsledger.llm.arrays import (
    GOLDEN_RATIO_64,
    range_coverage_mask,
    is_duplicated,
    mix64,
    sliding_uint64,
    hash_slices,
)
from newsledger.llm.blocks import Block, BlockStore, PartitionLayout
from newsledger.llm.parcels import (
    SHUFFLE_MESSAGE_SCHEMA,
    Parcels,
    RecordCodec,
    ShuffleRoute,
)
from newsledger.llm.suffix_runs import POSITION_CODEC, FrontCoding, Run, sort_strings
from newsledger.llm.texts import SPANS_TYPE, Spans, Texts

MIN_LENGTH, MAX_LENGTH = 16, 4096

_SPAN_CODEC = RecordCodec(block="<i8", start="<i8", length="<u2")
_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, kept_bytes binary, removed_spans {SPANS_TYPE}"
)
_CHUNK_SIZE = 1 << 15
_WINDOWS_PER_RUN = 100_000
_WINDOW_PARTS_PER_PART = 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    max_group: int = 20_000,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never span document
    boundaries. Every row is returned with ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``removed_spans`` (the
    maximal removed ranges). ``whole_characters`` expands removals to character boundaries, so ``kept_bytes`` is
    valid UTF-8. Prefixes shared by more than ``max_group`` suffixes are salted, which does not affect the result.

    Null text is treated as empty, and long text is never truncated. Ids are not used, so they may be null or
    non-unique, and duplicate rows are treated like any other repeated text. Empty input returns no rows. Other
    columns are preserved unless an output column overwrites them.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"the length must lie between {MIN_LENGTH} and {MAX_LENGTH}")
    blocks = BlockStore(docs, layout)
    counts = blocks.counts

    def sort_block(block: Block, prefix_counts: np.ndarray) -> Run:
        sample = _SuffixSample(block.texts, length)
        frequencies = counts.look_up(sample.heads, prefix_counts)
        candidates = sample.distinct[frequencies > 1]
        prefix_hashes = sample.heads[frequencies > 1]
        n_salts = -(-frequencies[frequencies > 1] // max_group)
        salts = mix64(sample.positions[candidates] + block.number) % n_salts.astype(
            np.uint64
        )
        partition_ids = (counts.part(prefix_hashes) + salts) % counts.n_parts
        positions = sample.positions[candidates]
        position_records = POSITION_CODEC.of(
            len(candidates),
            part=partition_ids,
            block=block.number,
            position=positions,
            crowded=n_salts > 1,
        )
        return Run.sorted(*sample.strings(candidates), position_records)

    def remove_spans(block: Block, duplicate_spans: np.ndarray) -> list:
        texts = block.texts
        sample = _SuffixSample(block.texts, length)
        starts = np.concatenate(
            [duplicate_spans["start"], sample.starts[sample.copied]]
        )
        ends = np.concatenate(
            [
                duplicate_spans["start"] + duplicate_spans["length"],
                sample.ends[sample.copied],
            ]
        )
        if whole_characters:
            starts, ends = _expand_to_char_boundaries(texts, starts, ends)
        removed_byte_mask = range_coverage_mask(len(texts.data), starts, ends)
        removed_spans = texts.runs(removed_byte_mask)
        return [
            texts.lengths,
            _sizes(removed_spans),
            texts.joined(texts.runs(~removed_byte_mask), b""),
            texts.listed(removed_spans),
        ]

    prefix_counts = blocks.count_hashes(
        lambda block: _SuffixSample(block.texts, length).heads
    )
    runs = blocks.send(prefix_counts, sort_block, blocks.to_parts(FrontCoding()))
    duplicate_spans = _merge_suffix_runs(
        runs,
        length,
        blocks.to_parts(FrontCoding(), _WINDOW_PARTS_PER_PART),
        blocks.to_blocks(_SPAN_CODEC),
    )
    return blocks.with_columns(duplicate_spans, remove_spans, _RESULT_SCHEMA)


class _SuffixSample:
    """The sampled suffixes of a block. Windows with minimizer ``positions[i]`` cover ``starts[i]:ends[i]``.

    ``copied`` indexes the ranges that are duplicated within the block. ``distinct`` indexes the ranges left after
    deduplication, and ``heads`` holds the prefix hashes of their suffixes.
    """

    def __init__(self, texts: Texts, length: int):
        self._data = texts.data
        minimizers = _find_minimizers(texts.data, length - length // 2 + 1)
        minimizers[
            range_coverage_mask(
                len(minimizers), texts.offsets[1:] - length + 1, texts.offsets[1:]
            )
        ] = -1
        boundaries = np.flatnonzero(np.diff(minimizers, prepend=np.int32(-1)))
        is_valid = minimizers[boundaries[:-1]] >= 0
        self.starts = boundaries[:-1][is_valid]
        self.ends = boundaries[1:][is_valid] + length - 1
        self.positions = minimizers[self.starts].astype(np.int64)

        prefix_hashes = hash_slices(
            texts.data, self.positions, self.positions + length // 2
        )
        candidates = np.flatnonzero(is_duplicated(prefix_hashes))
        range_hashes = hash_slices(
            texts.data, self.starts[candidates], self.ends[candidates]
        )
        range_hashes ^= mix64(self.positions[candidates] - self.starts[candidates])
        self.copied = candidates[is_duplicated(range_hashes)]
        redundant_indices = np.delete(
            candidates, np.unique(range_hashes, return_index=True)[1]
        )
        self.distinct = np.delete(np.arange(len(prefix_hashes)), redundant_indices)
        self.heads = prefix_hashes[self.distinct]

    def strings(self, indices: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Return the suffixes at ``indices`` and their reversed left contexts."""
        data = self._data.tobytes()
        positions = self.positions[indices].tolist()
        suffixes = [
            data[position:end]
            for position, end in zip(positions, self.ends[indices].tolist())
        ]
        left_contexts = [
            data[start:position][::-1]
            for start, position in zip(self.starts[indices].tolist(), positions)
        ]
        return suffixes, left_contexts


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the lowest 8-byte hash in each sliding window, taking the leftmost on ties."""
    kmers = sliding_uint64(data)
    minimizers = np.full(len(data), -1, np.int32)
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        end = min(len(data), start + _CHUNK_SIZE + window_size - 1)
        ranks = kmers[start:end] * GOLDEN_RATIO_64 & np.uint64(
            0xFFFFFFFF << 32
        ) | np.arange(start, end, dtype=np.uint64)
        n_covered = 1
        while n_covered < window_size:
            step = min(n_covered, window_size - n_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered = n_covered + step
        minimizers[start : start + len(ranks)] = ranks & 0xFFFFFFFF
    return minimizers


def _merge_suffix_runs(
    runs: Parcels, length: int, window_route: ShuffleRoute, block_route: ShuffleRoute
) -> Parcels:
    """Merge each partition's runs, then the hot-prefix windows, and route duplicate ranges to their source blocks."""
    suffix_route = runs.route
    schema = f"{SHUFFLE_MESSAGE_SCHEMA}, settled boolean"

    def with_settled_flag(messages: pa.Table, settled: bool) -> pa.Table:
        return messages.append_column(
            "settled", pa.array(np.full(len(messages), settled))
        )

    def merge_suffixes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = key[0].as_py()
        run = suffix_route.unpack(pa.Table.from_batches(batches))
        yield from with_settled_flag(
            block_route.pack(_find_duplicate_ranges(run, length), partition_id), True
        ).to_batches()
        for windows in _hot_prefix_windows(run, length, window_route.n_targets):
            yield from with_settled_flag(
                window_route.pack(windows, partition_id), False
            ).to_batches()

    def make_window_merger(hop: int):
        def merge_windows(key, messages):
            if key[1].as_py():
                return messages
            partition_id = key[0].as_py()
            run = window_route.unpack(messages)
            if hop < window_route.hops:
                return with_settled_flag(
                    window_route.pack(run, partition_id, hop + 1), False
                )
            return with_settled_flag(
                block_route.pack(_find_duplicate_ranges(run, length), partition_id),
                True,
            )

        return merge_windows

    messages_df = runs.rows.groupBy("target").applyInArrow(merge_suffixes, schema)
    for hop in range(1, window_route.hops + 1):
        messages_df = messages_df.groupBy("target", "settled").applyInArrow(
            make_window_merger(hop), schema
        )
    return Parcels.sent(messages_df.drop("settled"), block_route)


def _find_duplicate_ranges(run: Run, length: int) -> np.ndarray:
    """Return the byte range covered by duplicate windows around each suffix of a merged run.

    Two suffixes share the window starting ``offset`` bytes earlier if they are in the same LCP interval at depth
    ``length - offset`` and their reversed left contexts are in the same LCP interval at depth ``offset``.
    """
    context_order, context_lcps = sort_strings(run.befores)
    context_ranks = np.argsort(context_order)
    max_suffix_lcps = np.maximum(run.lcps, np.roll(run.lcps, -1))
    max_context_lcps = np.maximum(context_lcps, np.roll(context_lcps, -1))[
        context_ranks
    ]
    left_lengths = np.zeros(len(run), np.int64)
    right_lengths = np.zeros(len(run), np.int64)
    for offset in range(
        max(0, length - max_suffix_lcps.max()), max_context_lcps.max() + 1
    ):
        candidates = np.flatnonzero(
            (max_suffix_lcps >= length - offset) & (max_context_lcps >= offset)
        )
        interval_keys = (
            np.cumsum(run.lcps < length - offset)[candidates] << 32
            | np.cumsum(context_lcps < offset)[context_ranks[candidates]]
        )
        duplicates = candidates[is_duplicated(interval_keys)]
        left_lengths[duplicates], right_lengths[duplicates] = offset, np.maximum(
            right_lengths[duplicates], length - offset
        )
    matches = np.flatnonzero(right_lengths)
    starts = run["position"][matches] - left_lengths[matches]
    return _SPAN_CODEC.of(
        len(matches),
        block=run["block"][matches],
        start=starts,
        length=(left_lengths + right_lengths)[matches],
    )


def _hot_prefix_windows(run: Run, length: int, n_partitions: int) -> Iterator[Run]:
    """Yield the distinct windows for a partition's hot prefixes as sorted runs of bounded size."""

    def build_run(windows: dict[bytes, tuple[int, int]]) -> Run:
        blocks, positions = zip(*windows.values())
        partition_ids = [zlib.crc32(window) % n_partitions for window in windows]
        position_records = POSITION_CODEC.of(
            len(windows), part=partition_ids, block=blocks, position=positions
        )
        return Run.sorted(list(windows), [b""] * len(windows), position_records)

    index_by_content = {
        run.befores[index][::-1] + run.suffixes[index]: index
        for index in np.flatnonzero(run["crowded"])
    }
    windows = {}
    for content, index in index_by_content.items():
        block = int(run["block"][index])
        start = int(run["position"][index]) - len(run.befores[index])
        for offset in range(len(content) - length + 1):
            windows[content[offset : offset + length]] = block, start + offset
        if len(windows) >= _WINDOWS_PER_RUN:
            yield build_run(windows)
            windows = {}
    if windows:
        yield build_run(windows)


def _expand_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand byte ranges to UTF-8 character boundaries."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _sizes(spans: Spans) -> np.ndarray:
    return np.bincount(
        spans.owners, spans.ends - spans.starts, len(spans.counts)
    ).astype(np.int64)
