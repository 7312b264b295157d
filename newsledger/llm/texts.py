"""Store a batch of texts in a single byte buffer for vectorized tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsledger.llm.arrays import hash_slices

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges in a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def where(self, mask: np.ndarray) -> "Spans":
        indices = np.flatnonzero(mask)
        return Spans(
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.offsets),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def ascii_lower(self) -> "Texts":
        return Texts(self.translated(bytes(range(256)).lower()), self.offsets)

    def case_folded(self) -> "Texts":
        """Lowercase the texts and normalize sharp s and final sigma for case-insensitive matching."""
        lower = pc.utf8_lower(self.to_arrow().view(pa.large_string()))
        return Texts.of(
            pc.replace_substring(pc.replace_substring(lower, "ß", "ss"), "ς", "σ")
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        is_first[boundaries], is_last[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_first)
        return Spans(
            starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Split on ASCII whitespace and return the word spans."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_slices(self.data, spans.starts, spans.ends)

    def pieces(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.ends]).ravel(), len(self.data)
        )
        return Texts(self.data, boundaries).to_arrow().take(2 * np.arange(len(spans)))

    def joined(self, spans: Spans, separator: bytes) -> pa.Array:
        """Concatenate the bytes of each text's spans, delimited by ``separator``."""
        segments_by_text = pa.LargeListArray.from_arrays(
            spans.offsets, self.pieces(spans)
        )
        return pc.binary_join(segments_by_text, pa.scalar(separator, pa.large_binary()))

    def listed(self, spans: Spans) -> pa.Array:
        """Return each text's spans as ``SPANS_TYPE``, with byte offsets relative to the start of that text."""
        text_starts = self.offsets[spans.owners]
        ranges = pa.StructArray.from_arrays(
            [spans.starts - text_starts, spans.ends - text_starts], ["start", "end"]
        )
        return pa.LargeListArray.from_arrays(spans.offsets, ranges)

    def wide_characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, byte width and code point of every non-ASCII character."""
        starts = np.flatnonzero(self.data >= 0xC0)
        lead_bytes = self.data[starts].astype(np.int64)
        widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> widths)
        for offset in range(1, 4):
            active = np.flatnonzero(widths > offset)
            code_points[active] = (
                code_points[active] << 6 | self.data[starts[active] + offset] & 0x3F
            )
        return starts, widths, code_points


def slice_by_bytes(sizes: np.ndarray, target_bytes: int) -> Iterator[slice]:
    """Yield similarly sized row slices, with ``target_bytes`` as a soft limit. Rows are never split."""
    ends = np.cumsum(sizes + 1)
    if len(ends):
        n_slices = max(1, round(ends[-1] / target_bytes))
        boundaries = np.unique(
            np.searchsorted(ends, np.linspace(0, ends[-1], n_slices + 1), "right")
        ).tolist()
        yield from map(slice, boundaries, boundaries[1:])


class CharacterClassCache:
    """Cache of small integer character class ids that calls ``classify`` once per character."""

    _UNKNOWN = 0xFF

    def __init__(self, classify):
        self._classify = classify
        self._known = np.full(0x110000, self._UNKNOWN, np.uint8)
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")

    def of_points(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._known[code_points] == self._UNKNOWN]
        ):
            self._known[code_point] = self._classify(chr(code_point))
        return self._known[code_points]

    def of_bytes(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class id of the character it belongs to."""
        classes = texts.translated(self._ascii)
        starts, widths, code_points = texts.wide_characters()
        multibyte_classes = self.of_points(code_points)
        for offset in range(4):
            has_byte = widths > offset
            classes[starts[has_byte] + offset] = multibyte_classes[has_byte]
        return classes
