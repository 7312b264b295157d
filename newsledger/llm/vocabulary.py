"""Load a byte-level BPE vocabulary and tokenize words by applying its merge rules exactly."""

import heapq
import json
import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from newsledger.llm.arrays import find, is_group_start
from newsledger.llm.texts import Texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

_NO_MERGE_RANK = 1 << 30
_LONGEST_VECTORIZED_WORD = 64


@dataclass(frozen=True)
class Vocabulary:
    """``tokens[id]`` holds a token's bytes. ``pairs[i]`` has merge rank ``ranks[i]`` and produces ``merged[rank]``."""

    tokens: list[bytes]
    special: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a Hugging Face tokenizers file, defaulting to ``DEFAULT_VOCAB_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCAB_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(
                "only byte-level BPE without normalizer, prefix space or dropout is supported"
            )
        ids = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        to_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        by_id = {
            token_id: token.translate(to_bytes).encode("latin-1", "ignore")
            for token, token_id in ids.items()
        }
        by_id |= {token_id: token for token, token_id in special.items()}
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        return cls(
            tokens=[by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            special=special,
            byte_ids=np.array([ids[char] for char in byte_chars]),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs),
            merged=np.array([ids[left + right] for left, right in merges], np.int64),
        )

    def merge(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words (ordered within each word) and each token's word index.

        Repeatedly applies the lowest-ranked merge at its leftmost position until no merge applies.
        """
        ids = self.byte_ids[words.data]
        word_idx = np.repeat(np.arange(len(words)), words.lengths)
        is_long = words.lengths > _LONGEST_VECTORIZED_WORD
        results = [
            (ids[:0], word_idx[:0]),
            *self._merge_in_step(ids[~is_long[word_idx]], word_idx[~is_long[word_idx]]),
        ]
        pair_ranks = (
            dict(zip(self.pairs.tolist(), self.ranks.tolist())) if is_long.any() else {}
        )
        for i in np.flatnonzero(is_long):
            merged_ids = self._merge_by_heap(
                ids[words.offsets[i] : words.offsets[i + 1]].tolist(), pair_ranks
            )
            results.append((np.array(merged_ids), np.full(len(merged_ids), i)))
        return tuple(map(np.concatenate, zip(*results)))

    def _merge_in_step(self, ids: np.ndarray, word_idx: np.ndarray):
        """Apply one merge per unfinished word in each vectorized step, yielding words as they finish."""
        ranks = np.full(len(ids), _NO_MERGE_RANK)
        changed = np.arange(len(ids))
        while len(ids):
            ranks[changed] = _NO_MERGE_RANK
            changed = changed[(changed >= 0) & (changed + 1 < len(ids))]
            changed = changed[word_idx[changed] == word_idx[changed + 1]]
            has_rule, rule_idx = find(self.pairs, ids[changed] << 32 | ids[changed + 1])
            ranks[changed[has_rule]] = self.ranks[rule_idx]

            starts = np.flatnonzero(is_group_start(word_idx))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            unfinished = best >> 32 != _NO_MERGE_RANK
            keep = np.repeat(unfinished, np.diff(starts, append=len(ids)))
            positions = best[unfinished] & 0xFFFFFFFF
            yield ids[~keep], word_idx[~keep]
            ids[positions], keep[positions + 1] = self.merged[ranks[positions]], False
            positions = np.cumsum(keep)[positions] - 1
            ids = ids[keep]
            word_idx = word_idx[keep]
            ranks = ranks[keep]
            changed = np.append(positions - 1, positions)

    def _merge_by_heap(self, ids: list[int], pair_ranks: dict[int, int]) -> list[int]:
        """Apply merges to one long word in O(n log n) time using a heap and a linked list."""
        size, tombstone = len(ids), -1
        heap = sorted(
            (pair_ranks[a << 32 | b], i)
            for i, (a, b) in enumerate(pairwise(ids))
            if a << 32 | b in pair_ranks
        )
        ids, prev_pos, next_pos = (
            [*ids, tombstone],
            list(range(-1, size)),
            list(range(1, size + 1)),
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]]) != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], next_pos[pos] = (
                int(self.merged[rank]),
                tombstone,
                next_pos[right],
            )
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (pair := ids[left] << 32 | ids[next_pos[left]]) in pair_ranks
                ):
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return [token for token in ids if token != tombstone]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary file character: itself if printable, otherwise a code point from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    return uses_byte_level_regex and "merges" in model and not any(unsupported_options)
