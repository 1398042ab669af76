"""Vectorised tokenisation of texts into 64-bit word and n-gram hashes, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    mix64,
    counts_to_offsets,
    ranges,
    row_sums,
    unpack_string_array,
)

# Byte class lookup tables. A word is a run of bytes with the same nonzero class; class 0 is ASCII whitespace.
NON_WHITESPACE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    1 if byte > 127 or bytes([byte]).isalnum() else 2 * NON_WHITESPACE_CLASSES[byte]
    for byte in range(256)
)

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The hashed words of a batch of texts.

    The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def padded(
        self, prefix: list[int], suffix: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets with padding tokens around each text, so that no n-gram spans two texts."""
        offsets = counts_to_offsets(self.counts + len(prefix) + len(suffix))
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[ranges(offsets[:-1] + len(prefix), self.counts)] = self.hashes
        for position, token in enumerate(prefix):
            hashes[offsets[:-1] + position] = token
        for position, token in enumerate(suffix, -len(suffix)):
            hashes[offsets[1:] + position] = token
        return hashes, offsets

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets of all ``size``-word shingles. A shorter text with any words yields one shingle."""
        hashes, offsets = self.padded([], [0] * (size - 1))
        rolling_hashes = hashes[: max(len(hashes) - size + 1, 0)].copy()
        for shift in range(1, size):
            rolling_hashes *= _GOLDEN_RATIO_64
            rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), counts_to_offsets(
            counts
        )


class LocatedWords:
    """The words of a batch of texts, with their code point offsets within each text."""

    def __init__(self, texts: pa.Array):
        self.words, (data, text_offsets) = split_words(texts), unpack_string_array(
            texts
        )
        code_points = counts_to_offsets(data & 0xC0 != 0x80)
        origins = np.repeat(code_points[text_offsets[:-1]], self.words.counts)
        self._starts, self._ends = (
            code_points[self.words.starts] - origins,
            code_points[self.words.ends] - origins,
        )

    def hashes(self, row: int) -> np.ndarray:
        return self.words.hashes[self.words.offsets[row] : self.words.offsets[row + 1]]

    def span(
        self, row: int | np.ndarray, start: int | np.ndarray, end: int | np.ndarray
    ) -> np.ndarray:
        """Return the code point span of words ``start:end`` in text ``row``, clamped to the end of the text."""
        offsets = self.words.offsets
        last = np.minimum(offsets[row] + end, offsets[row + 1]) - 1
        return np.array([self._starts[offsets[row] + start], self._ends[last]])


def split_words(
    texts: pa.Array, byte_classes: bytes = NON_WHITESPACE_CLASSES, lower: bool = True
) -> Words:
    """Split non-null texts into words and hash them. ``lower`` lowercases ASCII letters only."""
    data, text_offsets = unpack_string_array(pc.ascii_lower(texts) if lower else texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        hash_spans(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span of ``data`` in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * ranges(1, extra_chunks)
    chunks = (
        windows[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(chunks + mix64(chunk_offsets.astype(np.uint64))),
        counts_to_offsets(extra_chunks),
        np.uint64,
    )
    return mix64(hashes)
