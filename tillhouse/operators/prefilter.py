"""Prefilter a large stored table to the rows that may match a batch's ids, without shuffling the table."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, materialize_with_metrics
from tillhouse.operators.joins import BROADCAST_BYTES, stored_bytes

MAX_RANGES = 32
# Up to this size, shuffling a stored table costs less than filtering it.
SMALL_TABLE_BYTES = BROADCAST_BYTES

_BLOOM_BITS_PER_ID = 4
_MAX_IDS_PER_WORD = 16


def is_worth_prefiltering(stored_df: DataFrame) -> bool:
    return stored_bytes(stored_df) > SMALL_TABLE_BYTES


class _IdFilter(NamedTuple):
    """The 64-bit ``words`` to broadcast, the id membership predicate ``has``, and ``ranges`` covering all ids."""

    words: DataFrame
    has: str
    ranges: str = "true"


class IdPrefilter:
    """Splits stored tables at scan time into possible matches (``near``) and definite non-matches (``far``).

    Rows are matched against the ids in ``batch_df``, with no false negatives. The ids are broadcast as a lazily built
    bitmap. If it exceeds ``max_bytes``, it is coarsened so that each bit covers 64 adjacent ids, which allows more
    false positives.

    The id ranges are also pushed down to the scan as plain predicates. Parquet then skips the files, row groups
    and pages outside those ranges, so only the relevant parts of a table sorted by id are read.

    Ids that are too sparse for a bitmap go into a Bloom filter of at most ``max_bytes`` words. This saves no I/O
    but avoids nearly all shuffling. If the ids would saturate the Bloom filter, the bitmap is coarsened further for as
    long as it keeps shrinking. If it still does not fit, nothing is broadcast and every row is a possible match.
    """

    def __init__(
        self, batch_df: DataFrame, id_column: str, max_bytes: int = BROADCAST_BYTES
    ):
        self._batch = batch_df
        self._id_column = id_column
        self._max_bytes = max_bytes

    def near(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that may match one of the batch's ids."""
        return (
            self._joined(df.filter(self._filter.ranges), "left_semi")
            if self._applies_to(df)
            else df
        )

    def far(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``near``: stored rows guaranteed not to match any of the batch's ids."""
        return self._joined(df, "left_anti") if self._applies_to(df) else df.limit(0)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter a large table with ``near``; return a small table unchanged."""
        return self.near(df) if is_worth_prefiltering(df) else df

    def _applies_to(self, df: DataFrame) -> bool:
        return stored_bytes(df) > 0 and self._filter is not None

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self._filter.words), F.expr(self._filter.has), how)

    @cached_property
    def _filter(self) -> _IdFilter | None:
        words = self._batch.selectExpr(f"{self._id_column} AS _word")
        byte_sizes = []
        bit_counts = []
        for shift_bits in range(0, 64, 6):
            # Each level's word indexes become the bit positions of the next, coarser level.
            grouped_df = words.groupBy(F.shiftright("_word", 6)).agg(
                F.expr("bit_or(shiftleft(1L, int(_word & 63)))")
            )
            words, metrics = materialize_with_metrics(
                grouped_df.toDF("_word", "_bits"), cells=F.sum(F.bit_count("_bits"))
            )
            byte_sizes.append(stored_bytes(words))
            bit_counts.append(metrics["cells"] or 0)
            if byte_sizes[-1] <= self._max_bytes:
                return self._bitmap(words, shift_bits)
            if shift_bits and 0 < bit_counts[0] <= _MAX_IDS_PER_WORD * self._max_bytes:
                return self._bloom_filter(min(bit_counts[0], self._max_bytes))
            if shift_bits and byte_sizes[-1] > 0.9 * byte_sizes[-2]:
                break
        return None

    def _bitmap(self, words: DataFrame, shift_bits: int) -> _IdFilter:
        """Build a bitmap filter with at most ``MAX_RANGES`` id ranges, split at the widest gaps between words."""
        word_indexes = np.sort(
            words.select("_word").dropna().toArrow()["_word"].to_numpy()
        )
        gaps = np.diff(word_indexes)
        widest = np.argsort(-gaps, kind="stable")[: MAX_RANGES - 1]
        runs = [
            run
            for run in np.split(word_indexes, np.sort(widest[gaps[widest] > 1]) + 1)
            if len(run)
        ]
        width, limit = 64 << shift_bits, 2**63
        bounds = (
            (
                max(int(run[0]) * width, -limit),
                min((int(run[-1]) + 1) * width, limit) - 1,
            )
            for run in runs
        )
        ranges = (
            f"({self._id_column} >= {low}L AND {self._id_column} <= {high}L)"
            for low, high in bounds
        )
        bit_index = f"shiftright({self._id_column}, {shift_bits})"
        is_set = f"_word = shiftright({bit_index}, 6) AND bit_get(_bits, int({bit_index} & 63)) = 1"
        return _IdFilter(words, is_set, " OR ".join(ranges) or "false")

    def _bloom_filter(self, size: int) -> _IdFilter:
        """Build a blocked Bloom filter of ``size`` words. An id's bits share one word, so one lookup tests them all."""
        id_hash = f"xxhash64({self._id_column})"
        bits = (
            f"shiftleft(1L, int(shiftright({id_hash}, {6 * n}) & 63))"
            for n in range(_BLOOM_BITS_PER_ID)
        )
        word_index = f"shiftrightunsigned({id_hash}, {6 * _BLOOM_BITS_PER_ID}) % {size}"
        mask = f"({' | '.join(bits)})"
        words = (
            self._batch.groupBy(F.expr(word_index))
            .agg(F.expr(f"bit_or({mask})"))
            .toDF("_word", "_bits")
        )
        return _IdFilter(
            materialize(words), f"_word = {word_index} AND (_bits & {mask}) = {mask}"
        )
