"""Normalize texts so that common obfuscations of a word map to the same canonical form."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsledger.llm.arrays import expand_ranges
from newsledger.llm.texts import CharacterClassCache, Texts

# Maps Cyrillic, Greek and rare Latin homoglyphs to the ASCII letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авсԁеһніјкморԛѕтԝху" "αβϲεικνορτυχγ" "ıɡøđł",
    "abcdehhijkmopqstwxy" "abceikvoptuxy" "igodl",
)
# Leetspeak substitutions within a word. A 1 can mean i or l, so both letters normalize to i.
_STAND_INS, _MEANT = b"0134578@$", b"oieastbas"

_DROPPED, _KEPT, _SPACE = 0, 1, ord(" ")


class TextNormalizer:
    """Normalizes case, accents, homoglyphs, invisible characters and leetspeak. Punctuation separates words."""

    def __init__(self):
        self._folds = CharacterClassCache(_normalize_character)
        self._meant = np.frombuffer(bytes.maketrans(_STAND_INS, _MEANT), np.uint8)

    def of(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return the normalized texts, with one space between words and at each end, and their word counts."""
        normalized = self._folded_characters(texts.case_folded())
        data = normalized.data
        last_index = max(0, len(normalized.data) - 1)
        runs = normalized.runs((data > ord("!")) & (data < ord("a")))
        after_letter = (data[runs.starts - 1] >= ord("a")) & ~np.isin(
            runs.starts, normalized.offsets
        )
        before_letter = (data[runs.ends.clip(0, last_index)] >= ord("a")) & ~np.isin(
            runs.ends, normalized.offsets
        )
        runs = runs.where(after_letter | before_letter)
        leet_positions = expand_ranges(runs.starts, runs.ends - runs.starts)
        data[leet_positions] = self._meant[data[leet_positions]]
        exclamations = np.flatnonzero(data == ord("!"))
        before_letter = (
            data[(exclamations + 1).clip(0, last_index)] >= ord("a")
        ) & ~np.isin(exclamations + 1, normalized.offsets)
        data[exclamations] = np.where(before_letter, ord("i"), _SPACE)

        words, (empty, space) = normalized.runs(data != _SPACE), pa.array(
            [b"", b" "], pa.large_binary()
        )
        return (
            Texts.of(
                pc.binary_join_element_wise(
                    empty, normalized.joined(words, b" "), empty, space
                )
            ),
            words.counts,
        )

    def of_phrases(self, phrases: list[str]) -> list[bytes]:
        return (
            self.of(Texts.of(pa.array(phrases, pa.string())))[0].to_arrow().to_pylist()
        )

    def _folded_characters(self, texts: Texts) -> Texts:
        data = self._folds.of_bytes(texts)
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        is_preserved = data[non_ascii] == _KEPT
        to_delete = non_ascii[
            ~is_preserved
            & ((data[non_ascii] == _DROPPED) | (texts.data[non_ascii] < 0xC0))
        ]
        data[non_ascii[is_preserved]] = texts.data[non_ascii[is_preserved]]
        return Texts(
            np.delete(data, to_delete),
            texts.offsets - np.searchsorted(to_delete, texts.offsets),
        )


def _normalize_character(character: str) -> int:
    normalized = "".join(
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    )
    normalized = normalized.lower().translate(_HOMOGLYPHS).replace("l", "i")
    if not normalized or unicodedata.category(character) == "Cf":
        return _DROPPED
    if len(normalized) == 1 and normalized.isascii():
        return (
            ord(normalized) if normalized.isalnum() or normalized in "@$!" else _SPACE
        )
    return _KEPT if unicodedata.category(character)[0] in "LMN" else _SPACE
