"""Task-local shingle sets, MinHash signatures and Chosen Path trees for set similarity search.

Each tree node selects a MinHash function from its node ID and branches on the resulting value (token). Two sets take
the same branch with probability equal to their Jaccard similarity (Christiani, Pagh and Sivertsen, ICDE 2018).
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from newsledger.llm.arrays import (
    find,
    groups,
    mix64,
    lengths_to_offsets,
    is_group_start,
    expand_ranges,
    hash_windows,
)
from newsledger.llm.texts import Texts

N_TOKENS = 128
# Each set traverses the upper levels independently; lower levels are only built when a task splits an oversized node.
UPPER_LEVELS, LOWER_LEVELS = 4, 3
SMALL_NODE_SIZE = 64

_HASH_MULTIPLIERS = (mix64(np.arange(1, N_TOKENS + 1)) | 1).astype(np.uint32)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` holds the sorted 64-bit hashes ``members[offsets[i]:offsets[i + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "ShingleSets":
        texts = texts.ascii_lower()
        words = texts.words()
        # Zero-pad each text so that one with fewer words than the shingle size still produces a shingle.
        text_starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
        padded = np.zeros(len(words) + len(texts) * shingle_size, np.uint64)
        padded[expand_ranges(text_starts, words.counts)] = texts.hashes(words)
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        shingles = hash_windows(
            padded, expand_ranges(text_starts, counts), shingle_size
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = is_group_start(shingles)
        is_distinct[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_distinct], np.searchsorted(np.flatnonzero(is_distinct), offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per set with ``ufunc``, returning 0 for empty sets."""
        result = np.zeros(len(self.offsets) - 1, values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return result

    def digests(self) -> list[np.ndarray]:
        """Return each set's digest as two 64-bit halves. Equal sets have equal digests."""
        return [
            self._reduced(np.add, values).view(np.int64)
            for values in (self.members, mix64(self.members))
        ]

    def tokens(self) -> np.ndarray:
        """Return the MinHash signatures, one row per set."""
        high_bits = (self.members >> 32).astype(np.uint32)
        return np.column_stack(
            [
                self._reduced(np.minimum, high_bits * multiplier)
                for multiplier in _HASH_MULTIPLIERS
            ]
        )


@dataclass(frozen=True)
class Forest:
    """A forest sized for a Jaccard threshold of ``percent``. Pairs matching on fewer than ``min_tokens`` are skipped."""

    percent: int
    trees: int
    min_tokens: int

    @classmethod
    def planned(cls, percent: int, recall: float) -> "Forest":
        """Size the forest so that a pair exactly at the threshold is compared with probability at least ``recall``.

        All trees share the same MinHash signature, so the probability is summed over the number of matching tokens.
        """
        similarity = percent / 100
        n_matches = np.arange(N_TOKENS + 1)
        binomial_coeffs = np.array([float(math.comb(N_TOKENS, k)) for k in n_matches])
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (N_TOKENS - n_matches)
        )
        min_tokens = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100))
        match_rate = n_matches / N_TOKENS
        collision_prob = (
            (n_matches >= min_tokens)
            * match_rate**UPPER_LEVELS
            * (1 - (1 - match_rate) ** 2) ** LOWER_LEVELS
        )
        return cls(
            percent,
            next(
                n
                for n in count(1)
                if match_pmf @ (1 - collision_prob) ** n <= 1 - recall
            ),
            min_tokens,
        )

    def nodes(self, tokens: np.ndarray) -> np.ndarray:
        """Return the ID of the node that each set reaches in each tree after traversing the upper levels."""
        node_ids = np.tile(mix64(np.arange(1, self.trees + 1)), (len(tokens), 1))
        for _ in range(UPPER_LEVELS):
            node_ids = mix64(
                node_ids
                ^ np.take_along_axis(
                    tokens, (node_ids % N_TOKENS).astype(np.int64), axis=1
                )
            )
        return node_ids.view(np.int64)


class NodeLinker:
    """Links similar sets within a task's nodes. Sets with equal ``labels`` are already connected and never compared."""

    def __init__(self, forest: Forest, sets: ShingleSets, labels: np.ndarray):
        self._forest = forest
        self._sets = sets
        self._sizes = sets.sizes
        self._tokens = sets.tokens()
        self._refuted: dict[int, np.ndarray] = {}
        self.labels = labels.copy()

    def link(self, members: np.ndarray, name: int, level: int = 0) -> None:
        """Split a large node on two more tokens if that halves its pair count; otherwise compare its members."""
        if (self.labels[members] == self.labels[members[0]]).all():
            return
        if len(members) > SMALL_NODE_SIZE and level < LOWER_LEVELS:
            children = [
                (members[group], branch_hash >> 1)
                for branch_hash in mix64(np.array([name, ~name])).tolist()
                for group in groups(
                    self._tokens[members, branch_hash % N_TOKENS], at_least=2
                )
            ]
            if 2 * sum(len(child) ** 2 for child, _ in children) <= len(members) ** 2:
                for child, child_id in children:
                    self.link(child, child_id, level + 1)
                return
        self._compare(members)

    def _compare(self, members: np.ndarray) -> None:
        """Compare members pairwise, smallest components first, so the loop exits before iterating over the largest."""
        _, component_indices, component_sizes = np.unique(
            self.labels[members], return_inverse=True, return_counts=True
        )
        members = members[
            np.lexsort([component_indices, component_sizes[component_indices]])
        ]
        for i, member in enumerate(members.tolist()):
            candidates = members[i:][self.labels[members[i:]] != self.labels[member]]
            if not len(candidates):
                return
            if member in self._refuted:
                candidates = candidates[~np.isin(candidates, self._refuted[member])]
            candidates = candidates[
                (self._tokens[candidates] == self._tokens[member]).sum(axis=1)
                >= self._forest.min_tokens
            ]
            if len(candidates):
                self._confirm(member, candidates)

    def _confirm(self, member: int, candidates: np.ndarray) -> None:
        """Verify candidates by exact Jaccard similarity, merging the components of matches and caching rejections."""
        shingles = self._sets.members
        offsets = self._sets.offsets
        sizes = self._sizes[candidates]
        member_shingles = shingles[offsets[member] : offsets[member + 1]]
        is_shared, _ = find(
            member_shingles, shingles[expand_ranges(offsets[candidates], sizes)]
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        is_similar = 100 * n_shared >= self._forest.percent * (
            sizes + len(member_shingles) - n_shared
        )
        if not is_similar.all():
            self._refuted[member] = np.append(
                self._refuted.get(member, []), candidates[~is_similar]
            ).astype(np.int32)
        if is_similar.any():
            labels_to_merge = self.labels[np.append(candidates[is_similar], member)]
            self.labels[np.isin(self.labels, labels_to_merge)] = labels_to_merge.min()
