"""Task-local search for passages within a small word-level edit distance of a set of items.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (STOC 2016). At each step, a random walk emits the
current word, and a random bit derived from the step and word decides whether it advances. Walks over similar passages
diverge at an edit but tend to realign, so a small edit distance maps to a small Hamming distance. Sampling a few
steps then produces locality-sensitive hash (LSH) keys that similar passages share.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from newsledger.llm.arrays import GOLDEN_RATIO_64, is_group_start, expand_ranges
from newsledger.llm.texts import CharacterClassCache, Texts

# Longer items are indexed in chunks; at least one chunk has no more than its proportional share of the edits.
MAX_WINDOW = 64
# Assumed probability that a single walk finds a passage. With 20% of 60 words edited, the measured rate was 0.44
# for randomly placed edits and 0.09 for evenly spaced deletions, the worst pattern tested.
CHANCE_PER_WALK = 0.09
MAX_EDIT_PERCENT = 25

_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 6, 8, 11, 14, 18, 23, 29, 36, 44, 54])
_KEYS_PER_WALK, _STEPS_PER_KEY = 4, 3
_NGRAM_SIZES = (2, 3)
_WINDOW_BATCH_SIZE = 1024


class WordTokenizer:
    """Tokenizes texts into 32-bit symbols, one per case-folded alphanumeric run."""

    def __init__(self):
        self._in_word = CharacterClassCache(lambda char: int(char.isalnum()))

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of symbols and each text's offset into it."""
        texts = texts.case_folded()
        words = texts.runs(self._in_word.of_bytes(texts).view(bool))
        return texts.hashes(words).astype(np.uint32), words.offsets


class ItemIndex:
    """LSH index over item embeddings. Item ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        edit_percent: int,
        min_words: int,
        recall: float,
    ):
        self._symbols = symbols
        self._offsets = offsets
        self.lengths = np.diff(offsets)
        self._max_edits = self.lengths * edit_percent // 100
        rng = np.random.default_rng(0)
        n_walks = math.ceil(math.log1p(-recall) / math.log1p(-CHANCE_PER_WALK))
        self._coins = (
            rng.integers(0, 2**32, (_num_walk_steps(MAX_WINDOW), n_walks, 1), np.uint32)
            | 1
        )

        n_chunks = -(-self.lengths // MAX_WINDOW) * (self.lengths >= min_words)
        self._items = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_positions = expand_ranges(0 * n_chunks, n_chunks)
        lengths = self.lengths[self._items]
        chunk_counts = n_chunks[self._items]
        self._shifts = chunk_positions * lengths // chunk_counts
        sizes = (chunk_positions + 1) * lengths // chunk_counts - self._shifts
        widths = _WINDOW_WIDTHS[np.searchsorted(_WINDOW_WIDTHS, sizes, "right") - 1]
        self._classes = [
            _SizeClass(width, sizes[widths == width], edit_percent, n_walks, rng)
            for width in np.unique(widths)
        ]
        self._grams = [_BitSet(_hash_ngrams(symbols, size)) for size in _NGRAM_SIZES]

        class_masks = np.array(
            [widths == size_class.width for size_class in self._classes]
        )
        entries = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        entries += self._keys(symbols, offsets[self._items] + self._shifts, class_masks)
        keys, chunk_indices = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._pieces = chunk_indices[order].astype(np.int32)
        self._known_keys = _BitSet(keys)

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, item index, edit distance, exclusive end) per best match, ordered by text and item."""
        best_matches = {}
        for text_index, item_index, start, end in self._candidates(symbols, offsets):
            pattern = self._symbols[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ].tolist()
            distance, match_end = find_closest_substring(
                pattern, symbols[start:end].tolist()
            )
            if distance <= self._max_edits[item_index]:
                match = distance, start + match_end - int(offsets[text_index])
                best_matches[text_index, item_index] = min(
                    match, best_matches.get((text_index, item_index), match)
                )
        return ((*pair, *match) for pair, match in best_matches.items())

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, item index, start, end) symbol ranges around windows that share a key with an item."""
        if not self._classes:
            return iter(())
        ngram_hits = [
            ngrams.holds(_hash_ngrams(symbols, size))
            for size, ngrams in zip(_NGRAM_SIZES, self._grams)
        ]
        prefix_sums = [
            np.cumsum(np.pad(hits, (1, 2 * MAX_WINDOW)), dtype=np.uint8)
            for hits in ngram_hits
        ]
        class_masks = np.array(
            [
                size_class.admits(prefix_sums, len(symbols))
                for size_class in self._classes
            ]
        )
        starts = np.flatnonzero(class_masks.any(axis=0))
        packed_hits = [np.zeros(0, np.int64)]
        for keys, window_indices in self._keys(symbols, starts, class_masks[:, starts]):
            may_match = self._known_keys.holds(keys)
            left, right = (
                np.searchsorted(self._sorted_keys, keys[may_match], side)
                for side in ("left", "right")
            )
            chunk_indices = self._pieces[expand_ranges(left, right - left)]
            packed_hits.append(
                np.unique(
                    np.repeat(starts[window_indices[may_match]], right - left) << 32
                    | chunk_indices
                )
            )
        starts, chunk_indices = np.divmod(np.concatenate(packed_hits), 1 << 32)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        item_indices = self._items[chunk_indices]
        match_starts = starts - self._shifts[chunk_indices]
        order = np.lexsort([match_starts, item_indices, text_indices])
        text_indices = text_indices[order]
        item_indices = item_indices[order]
        match_starts = match_starts[order]
        # Walks that start a few words apart can also align, so search a wide margin around the window.
        margin = 2 * self._max_edits[item_indices] + 8
        range_starts = np.maximum(match_starts - margin, offsets[text_indices])
        range_ends = np.minimum(
            match_starts + self.lengths[item_indices] + margin,
            offsets[text_indices + 1],
        )
        is_new_range = is_group_start(text_indices, item_indices) | (
            range_starts > np.roll(range_ends, 1)
        )
        merged = (
            text_indices[is_new_range],
            item_indices[is_new_range],
            range_starts[is_new_range],
            range_ends[np.roll(is_new_range, -1)],
        )
        return zip(*(column.tolist() for column in merged))

    def _keys(
        self, symbols: np.ndarray, starts: np.ndarray, class_masks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of LSH keys with their window indices. ``class_masks`` selects the windows in each size class.

        A short window's embedding is a prefix of a longer window's, so all size classes share one set of walks.
        """
        padded = np.pad(symbols, (0, len(self._coins)))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            positions = np.tile(starts[batch], (self._coins.shape[1], 1))
            n_steps = _num_walk_steps(
                max(size_class.width for size_class in self._classes)
            )
            embeddings = np.empty((n_steps, *positions.shape), np.uint32)
            for words, multipliers in zip(embeddings, self._coins):
                padded.take(positions, out=words, mode="clip")
                positions += words * multipliers >> 31
            for size_class, mask in zip(self._classes, class_masks[:, batch]):
                keys = size_class.keys(embeddings, mask)
                yield keys.ravel(), np.tile(
                    batch_start + np.flatnonzero(mask), len(keys)
                )


class _SizeClass:
    """Sampled walk steps and n-gram filter thresholds for items of similar length."""

    def __init__(
        self,
        width: int,
        sizes: np.ndarray,
        edit_percent: int,
        n_walks: int,
        rng: np.random.Generator,
    ):
        self.width = width
        max_edits = sizes * edit_percent // 100
        n_tables = n_walks * _KEYS_PER_WALK
        self._walks = np.arange(n_tables) % n_walks
        step_fractions = (
            np.arange(_STEPS_PER_KEY)[:, None] + rng.random((_STEPS_PER_KEY, n_tables))
        ) / _STEPS_PER_KEY
        self._sampled_steps = (step_fractions * _num_walk_steps(width)).astype(np.int64)
        self._seeds = rng.integers(0, 2**64, (n_tables, 1), np.uint64)
        self._reach = (sizes + max_edits).max()
        self._needed = [
            int((sizes - size + 1 - size * max_edits).min()) for size in _NGRAM_SIZES
        ]

    def admits(self, prefix_sums: Sequence[np.ndarray], n_words: int) -> np.ndarray:
        """Flag windows with enough indexed n-grams to match an item, given that one edit changes at most n n-grams."""
        counts = (
            prefix_sum[self._reach : self._reach + n_words] - prefix_sum[:n_words]
            for prefix_sum in prefix_sums
        )
        return np.logical_and(
            *(count >= min_count for count, min_count in zip(counts, self._needed))
        )

    def keys(self, embeddings: np.ndarray, mask: np.ndarray) -> np.ndarray:
        keys = self._seeds
        for steps in self._sampled_steps:
            keys = (
                keys ^ keys >> 32 ^ embeddings[steps, self._walks][:, mask]
            ) * GOLDEN_RATIO_64
        return keys


class _BitSet:
    """Single-hash Bloom filter with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray):
        n_bits = min(24, (64 * len(hashes) + 1).bit_length())
        self._shift = 64 - n_bits
        self._flags = np.zeros(1 << n_bits, bool)
        self._flags[hashes >> self._shift] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self._flags[(hashes >> self._shift).view(np.int64)]


def _num_walk_steps(width: int) -> int:
    """Return a step count expected to stay within ``width`` words, as a walk advances every other step on average."""
    return 3 * width // 2


def _hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    padded = np.pad(symbols, (0, size))
    hashes = np.zeros(len(symbols), np.uint64)
    for offset in range(size):
        hashes = (hashes + padded[offset : offset + len(symbols)]) * GOLDEN_RATIO_64
    return hashes


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and where the first such match ends.

    Implements Myers' bit-vector algorithm (1999), which stores each dynamic programming column as +1 and -1 deltas.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit) - (horiz_neg >> high_bit)
        horiz_pos = horiz_pos << 1 & full_mask
        horiz_neg = horiz_neg << 1 & full_mask
        vert_pos = horiz_neg | full_mask ^ (diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
        if distance < best[0]:
            best = distance, end
    return best
