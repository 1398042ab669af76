"""Word-level prefix-free parsing of a corpus (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Whether a window of words is a *trigger* depends only on its hash, not its position. A chunk runs from the start of a
text or trigger to the end of the next trigger or of the text, so adjacent chunks overlap by one window. Repeated
passages are split identically, and the *dictionary* stores each distinct chunk once, with its frequency in the parse.

Chunks are lowercased, with one separator byte after each word: a space, or a full stop where punctuation or a line
break ends a segment. Only the last chunk of a text keeps its trailing separator.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    map_slices,
    counts_to_offsets,
    ranges,
    offsets_to_row_indices,
    unpack_string_array,
    extract_substrings,
)
from tillhouse.llm.words import split_words

# Phrases never cross a segment delimiter; word separators only split words.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_IS_WORD_BYTE = bytes(
    byte not in SEGMENT_DELIMITERS + WORD_SEPARATORS for byte in range(256)
)
_IS_SEGMENT_DELIMITER = np.array([byte in SEGMENT_DELIMITERS for byte in range(256)])
_SPACE, _STOP = b" ."


def build_chunk_dictionary(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return each distinct chunk per ``lang``, with its ``text``, ``frequency`` and owned word count ``owns``.

    On average, one in ``period`` windows of ``window`` words is a trigger. A chunk owns all its words except the
    overlap with the next chunk. Every word in the corpus is therefore owned exactly once, and its chunk includes the
    next ``window`` words unless the text ends first.
    """

    def parse_batch(batch: pa.RecordBatch) -> dict:
        rows, chunks, owned_counts = _split_into_chunks(batch["text"], window, period)
        return {"lang": batch["lang"].take(rows), "text": chunks, "owns": owned_counts}

    chunks_df = map_slices(
        texts.select("lang", "text"),
        parse_batch,
        "lang STRING, text STRING, owns BIGINT",
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("frequency"))


class Chunks:
    """The flattened words of a batch of dictionary rows. ``weights`` holds the frequency of each word's chunk."""

    def __init__(self, batch: pa.RecordBatch):
        self._words = split_words(batch["text"], _IS_WORD_BYTE, lower=False)
        self._data = unpack_string_array(batch["text"])[0]
        self.hashes, self.rows = self._words.hashes, offsets_to_row_indices(
            self._words.offsets
        )
        self.weights = batch["frequency"].to_numpy()[self.rows]
        self.is_owned = (
            ranges(0, self._words.counts) < batch["owns"].to_numpy()[self.rows]
        )
        self.has_next = np.zeros(len(self.rows), bool)
        self.has_next[:-1] = (np.diff(self.rows) == 0) & (
            self._data[self._words.ends[:-1]] == _SPACE
        )

    def phrases(self, start_indices: np.ndarray, size: int) -> pa.Array:
        """Return the text of the ``size``-word phrase starting at each of ``start_indices``."""
        return extract_substrings(
            self._data,
            self._words.starts[start_indices],
            self._words.ends[start_indices + size - 1],
        )


def _split_into_chunks(
    texts: pa.Array, window: int, period: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into chunks, returning each chunk's source row index, text and owned word count."""
    lowered = pc.ascii_lower(texts)
    words = split_words(lowered, _IS_WORD_BYTE, lower=False)
    data = unpack_string_array(lowered)[0]
    rows = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts + 1
    segment_ids = (
        np.flatnonzero(_IS_SEGMENT_DELIMITER[data]).searchsorted(words.starts) + rows
    )
    normalized = np.append(data, np.uint8(0))[ranges(words.starts, lengths)]
    byte_offsets = counts_to_offsets(lengths)
    normalized[byte_offsets[1:] - 1] = np.where(
        np.diff(segment_ids, append=-1), _STOP, _SPACE
    )

    hashes, offsets = words.shingles(window)
    is_chunk_start = np.diff(rows, prepend=-1) > 0
    is_chunk_start[
        ranges(words.offsets[:-1], np.diff(offsets))[hashes % np.uint64(period) == 0]
    ] = True
    starts = np.flatnonzero(is_chunk_start)
    owned_counts = np.diff(starts, append=len(rows))
    has_next = starts + owned_counts < words.offsets[rows[starts] + 1]
    return (
        rows[starts],
        extract_substrings(
            normalized,
            byte_offsets[starts],
            byte_offsets[starts + owned_counts + window * has_next] - has_next,
        ),
        owned_counts,
    )
