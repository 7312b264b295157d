"""Hashing and grouping on numpy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORIZED_SLICE = 320


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At every byte position, the eight bytes that start there as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    loads = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths) ^ (loads[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONGEST_VECTORIZED_SLICE))
    done = 8
    while len(pending):
        rest = lengths[pending] - done
        hashes[pending] = mix64(
            hashes[pending]
            ^ (loads[starts[pending] + done] & LOW_BYTE_MASKS[np.minimum(rest, 8)])
        )
        pending, done = pending[rest > 8], done + 8
    for index in np.flatnonzero(lengths > _LONGEST_VECTORIZED_SLICE):
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, seed: int = 1
) -> np.ndarray:
    """A 64-bit hash of the ``width`` symbols from each start. The symbols are hashes themselves."""
    hashes = np.full(len(starts), mix64(np.array([seed]))[0])
    for step in range(width):
        hashes ^= symbols[step:][starts]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open ranges. They may overlap and stick out."""
    if not len(starts):
        return np.zeros(size, bool)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    borders = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [size]]
    ).clip(0, size)
    return np.repeat(np.arange(len(borders) - 1) % 2 == 1, np.diff(borders))


def is_group_start(*sorted_keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them."""
    opens = np.ones(len(sorted_keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return opens


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    opens = is_group_start(keys[order])
    repeated = np.empty(len(keys), bool)
    repeated[order] = ~(opens & np.roll(opens, -1))
    return repeated


def groups(keys: np.ndarray, at_least: int = 1) -> Iterator[np.ndarray]:
    """For each key that occurs ``at_least`` times, its ascending indexes."""
    order = np.argsort(keys, kind="stable")
    borders = np.append(np.flatnonzero(is_group_start(keys[order])), len(keys))
    for group in np.flatnonzero(np.diff(borders) >= at_least):
        yield order[borders[group] : borders[group + 1]]


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` keys are present, and the places of those that are."""
    places = np.searchsorted(sorted_keys, wanted)
    present = places < len(sorted_keys)
    present[present] = sorted_keys[places[present]] == wanted[present]
    return present, places[present]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
