"""An exact prefix filter that splits a large cluster of similar texts whose pairs are mostly below the link threshold.

With shingles ordered rarest first, the intersection of two sets lies entirely at or after their rarest shared shingle.
They can therefore be linked only if both have enough shingles left from that point, given their sizes. Pages generated
from one template fail this test on the template's shingles and share no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import distinct_per_row, map_slices, offsets_to_row_indices
from tillhouse.llm.forest import LSHForest
from tillhouse.llm.sieve import build_frequency_filter
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_lookup

# Any ordering is correct if all texts share it. Shingles are ordered by how many of these frequencies they reach.
_RARITY_STEPS = (2, 128)
_ROUNDING_TOLERANCE = 1e-6


def group_by_prefix_filter(
    texts: DataFrame, forest: LSHForest, n_shingles: int
) -> DataFrame:
    """Return each ``text_id`` in the materialized ``texts`` that may have links, as a ``node`` and its ``component``."""

    def get_shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return distinct_per_row(*forest.shingles(batch["text"]))

    frequency_filters = [
        build_frequency_filter(
            texts, lambda batch: (get_shingle_sets(batch)[0], 1), min_count, n_shingles
        )
        for min_count in _RARITY_STEPS
    ]

    def extract_prefixes(batch: pa.RecordBatch) -> dict:
        shingles, offsets = get_shingle_sets(batch)
        rows = offsets_to_row_indices(offsets)
        shingles = shingles[
            np.lexsort(
                [
                    sum(
                        freq_filter.passes(shingles)
                        for freq_filter in frequency_filters
                    ),
                    rows,
                ]
            )
        ]
        sizes = np.diff(offsets)[rows]
        remaining = offsets[rows + 1] - np.arange(len(rows)) + _ROUNDING_TOLERANCE
        max_partner_size = (remaining * (1 + 1 / forest.threshold)).astype(
            np.int64
        ) - sizes
        mask = (remaining >= forest.threshold * sizes) & frequency_filters[0].passes(
            shingles
        )
        columns = {
            "shingle": shingles.view(np.int64),
            "size": sizes,
            "largest_partner": max_partner_size,
        }
        return {"text_id": batch["text_id"].take(rows[mask])} | {
            name: values[mask] for name, values in columns.items()
        }

    schema = "text_id BIGINT, shingle BIGINT, size BIGINT, largest_partner BIGINT"
    prefixes = materialize(map_slices(texts, extract_prefixes, schema))
    bounds = prefixes.groupBy("shingle").agg(
        F.expr("min(size) AS smallest"),
        F.expr("max((largest_partner, text_id)) AS widest"),
    )
    with_bounds = salted_lookup(
        prefixes, materialize(bounds), ["shingle"], by="text_id"
    )
    candidates = with_bounds.filter(
        "largest_partner >= smallest AND widest.largest_partner >= size"
    )
    return connected_components(
        candidates.selectExpr("text_id AS a", "widest.text_id AS b")
        .filter("a <> b")
        .distinct()
    )
