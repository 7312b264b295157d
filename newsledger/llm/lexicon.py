"""A weighted lexicon and an Aho-Corasick matcher that finds its terms in normalized texts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np

from newsledger.llm.arrays import range_coverage_mask
from newsledger.llm.folding import TextNormalizer
from newsledger.llm.texts import Texts

# Common English insults that seed a lexicon before training.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
# Allowlist of harmless phrases containing a word that is often an insult.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "garbage collection",
    "idiot proof",
    "keep it simple stupid",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "winners and losers",
)
STARTER_WEIGHT, STARTER_BIAS = 25.0, -3.0
# Smoothing constant added to every word count, to limit the influence of one word in a very short text.
_BASE_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, each matching a whole word or phrase, or a prefix if it ends in ``*``.

    A text's score is the logistic function of ``bias`` plus the weighted sum of its term frequencies. A term's
    frequency is its match count divided by the square root of the text's length. Only the longest term starting at
    a given word counts, and matches inside one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, STARTER_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = STARTER_BIAS


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon in one pass. If terms normalize identically, the last is used."""

    def __init__(self, lexicon: Lexicon):
        self._skeleton = TextNormalizer()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._weights = np.array(list(lexicon.weights.values()), float)
        self._bias = lexicon.bias
        phrases = [*lexicon.weights, *lexicon.exceptions]
        normalized = self._skeleton.of_phrases(phrases)
        patterns = [
            pattern[:-1] if phrase.endswith("*") else pattern
            for phrase, pattern in zip(phrases, normalized)
        ]
        self._lengths = np.array(list(map(len, patterns)), np.int64)
        for pattern_id, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern.decode("latin-1"), pattern_id)
        self._automaton.make_automaton()

    def hits(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and length-normalized frequency of each matched (text, term) pair."""
        normalized, n_words = self._skeleton.of(texts)
        matches = (
            self._automaton.iter(str(normalized.data, "latin-1"))
            if len(self._automaton)
            else ()
        )
        ends, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        starts = ends - self._lengths[pattern_ids] + 2
        is_term = pattern_ids < len(self._weights)
        in_exception = range_coverage_mask(
            len(normalized.data), starts[~is_term], ends[~is_term] + 1
        )
        # Matches are ordered by end position, so reversing puts the longest match at each start first.
        selected = np.flatnonzero(
            is_term & ~(in_exception[starts] & in_exception[ends])
        )[::-1]
        selected = selected[np.unique(starts[selected], return_index=True)[1]]
        text_indices = (
            np.searchsorted(normalized.offsets, starts[selected], "right") - 1
        )
        pairs, counts = np.unique(
            text_indices << 32 | pattern_ids[selected], return_counts=True
        )
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts / np.sqrt(n_words[pairs >> 32] + _BASE_WORDS),
        )

    def scores(self, texts: Texts) -> np.ndarray:
        text_indices, term_indices, frequencies = self.hits(texts)
        return logistic(
            self._bias
            + np.bincount(
                text_indices, frequencies * self._weights[term_indices], len(texts)
            )
        )
