"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat, memory-mappable array.

Token ids are emitted on the earliest arc that determines them. Subsequent states then differ only in their
remaining input, so words with a common suffix share states (Mihov and Maurel, 2001).
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np

from newsledger.llm.arrays import find, lengths_to_offsets, expand_ranges
from newsledger.llm.texts import Texts

_END_OF_WORD, _LABELS = 256, 257


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile a lexicon into a serialized FST: root, arc count, arc keys, targets, output offsets, then outputs."""
    state_ids: dict[tuple, int] = {}

    def build_state(entries: list, depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            members = list(group)
            prefix = (
                commonprefix([ids for _, ids in members])
                if len(members) > 1
                else members[0][1]
            )
            target = (
                -1
                if label == _END_OF_WORD
                else build_state(members, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[n_emitted:]))
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    root = build_state(
        sorted(((*word, _END_OF_WORD), ids) for word, ids in lexicon.items()), 0, 0
    )
    arcs = [
        (state_id * _LABELS + label, *rest)
        for outgoing, state_id in state_ids.items()
        for label, *rest in outgoing
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    offsets = lengths_to_offsets(list(map(len, outputs))).tolist()
    ids = (token for output in outputs for token in output)
    return np.array([root, len(arcs), *keys, *targets, *offsets, *ids], "<i8").tobytes()


class Transducer:
    """A serialized FST, memory-mapped so that all workers on a node share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i8", "r").view(np.ndarray)
        self._root, self.n_arcs = data[:2].tolist()
        split_points = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            data[2:], split_points
        )

    def look_up(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, their token ids (ordered within each word), and each token's word index."""
        labels = np.insert(words.data.astype(np.int16), words.offsets[1:], _END_OF_WORD)
        active = np.arange(len(words))
        is_known = np.zeros(len(words), bool)
        positions = words.offsets[:-1] + active
        states = np.full(len(words), self._root)
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        while len(active):
            matched, arcs = find(self._keys, states * _LABELS + labels[positions])
            active = active[matched]
            positions = positions[matched] + 1
            states = self._targets[arcs]
            words_by_step.append(active)
            arcs_by_step.append(arcs)
            non_final = states >= 0
            is_known[active[~non_final]] = True
            active = active[non_final]
            positions = positions[non_final]
            states = states[non_final]
        word_idx = np.concatenate(words_by_step)
        arcs = np.concatenate(arcs_by_step)
        word_idx, arcs = word_idx[is_known[word_idx]], arcs[is_known[word_idx]]
        lengths = self._offsets[arcs + 1] - self._offsets[arcs]
        return (
            is_known,
            self._outputs[expand_ranges(self._offsets[arcs], lengths)],
            np.repeat(word_idx, lengths),
        )
