"""Remove repeated word sequences, found through difference-cover anchors.

A difference cover modulo ``period`` is a set of remainders such that any two positions, moved on by the same
fewer than ``period`` steps, both land on it. Anchors of ``window - period + 1`` words are hashed only at those
positions, and any two equal windows then hold an equal anchor at the same place.

1. Anchors are counted over the corpus. For the period 13 they start at 4 of 13 words.
2. Each repeated anchor is extended to the windows that hold it. Only these windows are fingerprinted, and each
   block claims its earliest occurrence of each.
3. Claims that an earlier one beats go back to their blocks, which cut the words.

No occurrences are ever paired, and a block sends a fingerprint once however often it holds the passage.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsledger.llm.arrays import (
    range_coverage_mask,
    is_duplicated,
    is_group_start,
    hash_windows,
)
from newsledger.llm.blocks import Block, BlockStore, PartitionLayout
from newsledger.llm.parcels import RecordCodec
from newsledger.llm.texts import SPANS_TYPE

MAX_PERIOD = 31

# Window fingerprints are 96 bits. ``start`` is the word offset within the document, ``position`` within the block.
_OCCURRENCE_CODEC = RecordCodec(
    part="<u4",
    high="<u8",
    low="<u4",
    doc_id="<i8",
    start="<u4",
    block="<i8",
    position="<u4",
)
_POSITION_CODEC = RecordCodec(block="<i8", position="<u4")
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, kept_text string, removed_spans {SPANS_TYPE}"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    period: int = 13,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. Occurrences are ordered by ``doc_id``, then by start offset, and windows
    are matched against the original input. Every row is returned with ``n_words``, ``n_removed``,
    ``kept_text`` (the remaining words joined by spaces) and ``removed_spans`` (byte ranges in the text).

    Null text has no words, and long text is never truncated. Null ids sort last. Rows with the same id are
    ordered as one document: occurrences at the same start offset tie, so duplicate rows get the same result.
    Empty input returns no rows. Other columns are preserved unless an output column overwrites them.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"the period must lie between 1 and the window, and be at most {MAX_PERIOD}"
        )
    scheme = _AnchorScheme(window, period, difference_cover(period))
    blocks = BlockStore(docs, layout)
    counts = blocks.counts

    def find_first_occurrences(block: Block, anchor_counts: np.ndarray) -> np.ndarray:
        tokenized = _TokenizedBlock(block, scheme)
        occurrences = tokenized.claims(
            tokenized.windows_around(
                counts.look_up(tokenized.anchor_hashes, anchor_counts) > 1
            )
        )
        occurrences = occurrences[
            is_group_start(occurrences["high"], occurrences["low"])
        ]
        occurrences["part"] = counts.part(occurrences["high"])
        return occurrences

    anchor_counts = blocks.count_hashes(
        lambda block: _TokenizedBlock(block, scheme).anchor_hashes
    )
    duplicates = blocks.send(
        anchor_counts, find_first_occurrences, blocks.to_parts(_OCCURRENCE_CODEC)
    ).answered(_find_duplicate_positions, blocks.to_blocks(_POSITION_CODEC))
    return blocks.with_columns(
        duplicates,
        lambda block, positions: _TokenizedBlock(block, scheme).cut(positions),
        _RESULT_SCHEMA,
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _AnchorScheme:
    window: int
    period: int
    cover: tuple[int, ...]


class _TokenizedBlock:
    """A block tokenized into words, with its anchor positions and hashes."""

    def __init__(self, block: Block, scheme: _AnchorScheme):
        self._block = block
        self._window = scheme.window
        self._period = scheme.period
        self._spans = block.texts.words()
        self._hashes, self._owners = block.texts.hashes(self._spans), self._spans.owners
        self._starts = np.arange(len(self._spans)) - self._spans.offsets[self._owners]
        self._remaining = self._spans.counts[self._owners] - self._starts
        anchor_width = self._window - self._period + 1
        in_cover = np.isin(np.arange(self._period), scheme.cover)[
            self._starts % self._period
        ]
        self._anchors = np.flatnonzero(in_cover & (self._remaining >= anchor_width))
        self.anchor_hashes = hash_windows(self._hashes, self._anchors, anchor_width)

    def windows_around(self, anchor_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window containing a selected anchor."""
        anchors = self._anchors[anchor_mask]
        return range_coverage_mask(
            len(self._spans), anchors - self._period + 1, anchors + 1
        ) & (self._remaining >= self._window)

    def claims(self, window_mask: np.ndarray) -> np.ndarray:
        """Return an occurrence record per selected window, sorted by fingerprint, ``doc_id`` and start offset."""
        positions = np.flatnonzero(window_mask)
        doc_ids = (
            self._block.rows["doc_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        occurrences = _OCCURRENCE_CODEC.of(
            len(positions),
            high=hash_windows(self._hashes, positions, self._window, seed=2),
            low=hash_windows(self._hashes, positions, self._window, seed=3) >> 32,
            doc_id=doc_ids[self._owners[positions]],
            start=self._starts[positions],
            block=self._block.number,
            position=positions,
        )
        return _sort_occurrences(occurrences)

    def cut(self, cross_block_duplicates: np.ndarray) -> list:
        """Remove duplicates and return the output columns, given the windows that occur earlier in another block."""
        duplicate_mask = np.zeros(len(self._spans), bool)
        duplicate_mask[cross_block_duplicates["position"]] = True
        local_occurrences = self.claims(
            self.windows_around(is_duplicated(self.anchor_hashes))
        )
        first_occurrences = _first_occurrence_per_group(local_occurrences)
        duplicate_mask[local_occurrences["position"]] = (
            _is_later_occurrence(local_occurrences, first_occurrences)
            | duplicate_mask[first_occurrences["position"]]
        )
        starts = np.flatnonzero(duplicate_mask)
        removed_word_mask = range_coverage_mask(
            len(self._spans), starts, starts + self._window
        )
        texts = self._block.texts
        kept_spans = self._spans.where(~removed_word_mask)
        removed_byte_mask = range_coverage_mask(
            len(texts.data),
            self._spans.starts[starts],
            self._spans.ends[starts + self._window - 1],
        )
        n_words = self._spans.counts
        return [
            n_words,
            n_words - kept_spans.counts,
            texts.joined(kept_spans, b" "),
            texts.listed(texts.runs(removed_byte_mask)),
        ]


def _sort_occurrences(claims: np.ndarray) -> np.ndarray:
    return claims[
        np.lexsort([claims[name] for name in ("start", "doc_id", "low", "high")])
    ]


def _first_occurrence_per_group(claims: np.ndarray) -> np.ndarray:
    group_start_mask = is_group_start(claims["high"], claims["low"])
    return claims[np.flatnonzero(group_start_mask)[np.cumsum(group_start_mask) - 1]]


def _is_later_occurrence(
    claims: np.ndarray, first_occurrences: np.ndarray
) -> np.ndarray:
    return (claims["doc_id"] != first_occurrences["doc_id"]) | (
        claims["start"] != first_occurrences["start"]
    )


def _find_duplicate_positions(claims: np.ndarray) -> np.ndarray:
    claims = _sort_occurrences(claims[is_duplicated(claims["high"])])
    duplicates = claims[
        _is_later_occurrence(claims, _first_occurrence_per_group(claims))
    ]
    return _POSITION_CODEC.of(
        len(duplicates), block=duplicates["block"], position=duplicates["position"]
    )
