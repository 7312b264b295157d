r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

This is a vectorized, batch-level equivalent of the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from newsledger.llm.arrays import range_coverage_mask
from newsledger.llm.texts import CharacterClassCache, Texts

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits texts into words. Each ``special`` token is a single word wherever it occurs."""

    def __init__(self, special: Iterable[bytes]):
        self._classes = CharacterClassCache(_character_class)
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) or b"(?!)"
        )

    def split(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return all words in order and the index of each text's first word. Every byte is preserved."""
        data, size = texts.data, len(texts.data)
        classes = self._classes.of_bytes(texts)
        special_spans = self._find_special(texts)
        is_hard_boundary = np.zeros(size + 3, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans] = True
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:size] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is an ASCII space, attach it to the next word.
        next_positions = (
            np.flatnonzero(
                (classes[:-1] == _SPACE)
                & (classes[1:] != _SPACE)
                & ~is_hard_boundary[1:size]
            )
            + 1
        )
        last_whitespace = next_positions - 1
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_word_start[next_positions[data[last_whitespace] == ord(" ")]] = False
        is_word_start[last_whitespace] = True

        next_positions = np.flatnonzero((data == ord("'")) & is_word_start[:size]) + 1
        padded = np.append(data, np.zeros(2, np.uint8))
        for suffix in _CONTRACTIONS:
            matches = next_positions
            for offset, byte in enumerate(suffix):
                matches = matches[
                    (padded[matches + offset] == byte)
                    & ~is_hard_boundary[matches + offset]
                ]
            is_word_start[matches], is_word_start[matches + len(suffix)] = False, True

        is_word_start[:size] &= ~range_coverage_mask(
            size, special_spans[:, 0] + 1, special_spans[:, 1]
        )
        word_offsets = np.flatnonzero(is_word_start)
        return Texts(data, word_offsets), np.searchsorted(word_offsets, texts.offsets)

    def _find_special(self, texts: Texts) -> np.ndarray:
        data = texts.data.tobytes()
        text_ranges = (
            pairwise(texts.offsets.tolist()) if self._special.search(data) else ()
        )
        spans = [
            match.span()
            for start, end in text_ranges
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _character_class(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
    matching_classes = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matching_classes, _SPACE)
