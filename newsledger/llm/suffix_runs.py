"""Sorted suffix runs, with front coding for the shuffle and a longest-common-prefix (LCP) loser tree for merging.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from newsledger.llm.arrays import lengths_to_offsets
from newsledger.llm.parcels import RecordCodec

POSITION_CODEC = RecordCodec(part="<u4", block="<i8", position="<u4", crowded="?")
_LENGTH_CODEC = RecordCodec(shared="<u2", tail="<u2", before="<u2")
_EXHAUSTED = -1


@dataclass(frozen=True)
class Run:
    """Suffixes in ascending order, with their reversed left contexts (``befores``) and position records (``places``).

    ``lcps[i]`` is the LCP length of suffixes ``i - 1`` and ``i``, or 0 for the first suffix.
    """

    suffixes: list[bytes]
    lcps: np.ndarray
    befores: list[bytes]
    places: np.ndarray

    @classmethod
    def sorted(
        cls,
        suffixes: list[bytes],
        left_contexts: list[bytes],
        position_records: np.ndarray,
    ) -> "Run":
        return cls.arranged(
            suffixes, left_contexts, position_records, *sort_strings(suffixes)
        )

    @classmethod
    def arranged(
        cls,
        suffixes: list,
        left_contexts: list,
        position_records: np.ndarray,
        order: list[int],
        lcps: Sequence,
    ) -> "Run":
        lcps = np.asarray(lcps, np.int64)
        return cls(
            [suffixes[index] for index in order],
            lcps,
            [left_contexts[index] for index in order],
            position_records[order],
        )

    def __len__(self) -> int:
        return len(self.suffixes)

    def __getitem__(self, chosen: str | np.ndarray):
        """Return a position-record field by name, or a run of the suffixes at the given ascending indices."""
        if isinstance(chosen, str):
            return self.places[chosen]
        lcps = np.append(
            0, np.minimum.reduceat(self.lcps[: chosen[-1] + 1], chosen[:-1] + 1)
        )
        return Run.arranged(
            self.suffixes, self.befores, self.places, chosen.tolist(), lcps
        )


class FrontCoding:
    """Run codec that serializes each suffix without the prefix it shares with the previous suffix."""

    def pack(self, run: Run) -> bytes:
        tails = [suffix[lcp:] for suffix, lcp in zip(run.suffixes, run.lcps.tolist())]
        lengths = _LENGTH_CODEC.of(
            len(run),
            shared=run.lcps,
            tail=list(map(len, tails)),
            before=list(map(len, run.befores)),
        )
        return b"".join(
            [
                len(run).to_bytes(4),
                POSITION_CODEC.pack(run.places),
                _LENGTH_CODEC.pack(lengths),
                *tails,
                *run.befores,
            ]
        )

    def unpack(self, payload: bytes) -> Run:
        count = int.from_bytes(payload[:4])
        positions_end = 4 + count * POSITION_CODEC.dtype.itemsize
        lengths_end = positions_end + count * _LENGTH_CODEC.dtype.itemsize
        lengths = _LENGTH_CODEC.unite([payload[positions_end:lengths_end]])
        offsets = (
            lengths_end
            + lengths_to_offsets(np.concatenate([lengths["tail"], lengths["before"]]))
        ).tolist()
        strings = [payload[start:end] for start, end in zip(offsets, offsets[1:])]
        suffixes, suffix = [], b""
        for lcp, tail in zip(lengths["shared"].tolist(), strings):
            suffix = suffix[:lcp] + tail
            suffixes.append(suffix)
        return Run(
            suffixes,
            lengths["shared"],
            strings[count:],
            POSITION_CODEC.unite([payload[4:positions_end]]),
        )

    def unite(self, payloads: Sequence[bytes]) -> Run:
        return merge([self.unpack(payload) for payload in payloads])


def sort_strings(strings: list[bytes]) -> tuple[list[int], np.ndarray]:
    """Return the indices that sort the strings and the LCP array in that order."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    lcps = np.zeros(len(strings), np.int64)
    if len(strings) > 1:
        sorted_strings = [strings[index] for index in order]
        lengths = np.fromiter(map(len, sorted_strings), np.int64)
        byte_matrix = (
            np.array(sorted_strings, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(sorted_strings), -1)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcps[1:] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
    return order, lcps


def merge(runs: Sequence[Run]) -> Run:
    """Merge non-empty sorted runs with a loser tree.

    Each node stores its loser and the loser's LCP with that node's winner. Along the path of the last emitted
    suffix, all LCPs are relative to that suffix, so the longer LCP wins without comparing bytes. Only equal
    LCPs need a byte comparison, which starts after the known common prefix.
    """
    suffixes = [suffix for run in runs for suffix in run.suffixes]
    run_offsets = lengths_to_offsets([len(run) for run in runs]).tolist()
    n_leaves = 1 << (len(runs) - 1).bit_length()
    parents = [
        (n_leaves + run_index) // 2
        for run_index, run in enumerate(runs)
        for _ in range(len(run))
    ]
    next_lcps = [lcp for run in runs for lcp in (*run.lcps[1:].tolist(), _EXHAUSTED)]

    losers = [0] * n_leaves
    loser_lcps = [_EXHAUSTED] * n_leaves
    winners = [None] * n_leaves + run_offsets[:-1] + [None] * (n_leaves - len(runs))
    for node in range(n_leaves - 1, 0, -1):
        winners[node], right_winner = winners[2 * node], winners[2 * node + 1]
        if right_winner is not None:
            winners[node], losers[node], loser_lcps[node] = _compare_with_lcp(
                suffixes, winners[node], right_winner, 0
            )

    order, lcps, winner, lcp = [], [], winners[1], 0
    for _ in suffixes:
        order.append(winner)
        lcps.append(lcp)
        node, winner, lcp = parents[winner], winner + 1, next_lcps[winner]
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcp,
                    lcp,
                )
            elif loser_lcp == lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = _compare_with_lcp(
                    suffixes, winner, losers[node], lcp
                )
            node >>= 1
    left_contexts = [context for run in runs for context in run.befores]
    return Run.arranged(
        suffixes,
        left_contexts,
        np.concatenate([run.places for run in runs]),
        order,
        lcps,
    )


def _compare_with_lcp(
    strings: list[bytes], left_index: int, right_index: int, known_lcp: int
) -> tuple[int, int, int]:
    """Return (smaller string's index, larger string's index, LCP), skipping the first ``known_lcp`` matching bytes."""
    left = strings[left_index]
    right = strings[right_index]
    end = min(len(left), len(right))
    left_tail = left[known_lcp:end]
    right_tail = right[known_lcp:end]
    if left_tail != right_tail:
        end -= (
            (int.from_bytes(left_tail) ^ int.from_bytes(right_tail)).bit_length() + 7
        ) // 8
    return (
        (left_index, right_index, end)
        if left[end : end + 1] <= right[end : end + 1]
        else (right_index, left_index, end)
    )
