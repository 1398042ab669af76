"""Pseudonymize PII with surrogates that keep the text natural but cannot be used to contact the people mentioned.

The mapping from entities to surrogates is one-to-one across the whole corpus, and no surrogate equals a real value in
it. Given names are not identifying on their own, so they may be swapped for each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.execution import materialize
from tillhouse.llm.arrays import map_slices, slice_batches
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.entities import MENTION_PREFILTER, find_mentions
from tillhouse.llm.names import confirm_mentions
from tillhouse.llm.surrogates import draw, match_format
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.joins import lookup
from tillhouse.operators.picking import first_per_key
from tillhouse.operators.unions import union_all

_ENTITY_KEY = ["kind", "value"]
_MENTIONS_TYPE = """ARRAY<STRUCT<start: INT, end: INT, kind: STRING, value: STRING,
                            if_given: STRING, unless_ordinary: STRING, vouches: BOOLEAN, femininity: INT>>"""
_MAX_DRAWS = 4096


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, the mention count ``n_replaced``, and their ``kinds`` in order.

    Replaces names, emails, phone numbers, IP addresses, payment cards, bank accounts and national ids. Keep ``key``
    secret: anyone who has it can test guesses of the original values. Returns one row per input row, even for null or
    duplicate ids. Text without mentions is unchanged, null text becomes an empty string, and texts are never truncated.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    texts = select_texts(documents)
    # Scanning the corpus twice is cheaper than materializing or shuffling the many texts that contain no PII.
    without_pii = _detect_mentions(texts, with_mentions=False).select(
        "doc_id", "text", F.col("mentions.kind").alias("kinds")
    )
    with_pii = materialize(
        _detect_mentions(texts, with_mentions=True).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    candidates = with_pii.select("row", F.inline("mentions"))
    mention_key = ["row", "start"]
    confirmed = confirm_mentions(candidates, texts).select(
        *mention_key, "end", *_ENTITY_KEY, "gender"
    )
    # If a word could be either a given name or a surname, treat it as a given name.
    mentions = materialize(first_per_key(confirmed, mention_key, ["kind"]))
    resolved = lookup(mentions, assign_surrogates(mentions, key), _ENTITY_KEY)
    edit = F.struct("start", "end", "kind", "surrogate")
    edits = resolved.groupBy("row").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    with_edits = lookup(with_pii.drop("mentions"), edits, ["row"])
    rewritten = map_slices(
        with_edits, _replace_mentions, "doc_id BIGINT, text STRING, kinds ARRAY<STRING>"
    )
    return without_pii.union(rewritten).select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), "kinds"
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    Candidates are generated for all entities in parallel. A candidate is rejected if it is a real value or is already
    assigned, and when several entities collide on a candidate only one gets it. Unassigned entities retry with more
    candidates each round. The result is independent of row order. Given names require a ``gender``. Raises
    ``ValueError`` if a format has no unused values left.
    """
    prepare_workers(entities.sparkSession)
    gender_expr = "gender" if "gender" in entities.columns else "string(NULL) AS gender"
    originals = pending = materialize(
        entities.selectExpr(*_ENTITY_KEY, gender_expr).distinct()
    )
    assigned, attempts = [], range(1)
    while True:
        schema = "kind STRING, value STRING, attempt BIGINT, surrogate STRING"
        candidates = pending.mapInArrow(
            partial(_draw_surrogates, key, attempts), schema
        )
        reserved = originals.where("kind <> 'given_name'").selectExpr(
            "kind", "value AS surrogate"
        )
        claims = union_all(
            [candidates, reserved, *(previous.drop("value") for previous in assigned)]
        )
        by_surrogate = claims.groupBy("kind", "surrogate").agg(
            F.expr("min((attempt, value)) AS winner"),
            F.expr("any(value IS NULL) AS taken"),
        )
        accepted = by_surrogate.where("NOT taken").select(
            "kind", "winner.*", "surrogate"
        )
        assigned.append(
            materialize(
                first_per_key(accepted, _ENTITY_KEY, ["attempt"]).select(
                    *_ENTITY_KEY, "surrogate"
                )
            )
        )
        pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)
        if len(attempts) == _MAX_DRAWS and assigned[-1].isEmpty():
            raise ValueError(
                f"A format of {pending.first().kind} has no free value left for a surrogate."
            )
        attempts = range(
            attempts.stop, attempts.stop + min(8 * len(attempts), _MAX_DRAWS)
        )


def derive_key_from_corpus(documents: DataFrame) -> bytes:
    """Derive a key that takes all the original texts to compute, for reproducible runs without a stored secret."""
    digest = F.sha2("text", 256)
    chunk_sums = [
        F.sum(F.conv(F.substring(digest, 1 + 16 * i, 16), 16, 10).cast("decimal(28)"))
        for i in range(4)
    ]
    return repr(tuple(select_texts(documents).agg(*chunk_sums).first())).encode()


def _detect_mentions(texts: DataFrame, with_mentions: bool) -> DataFrame:
    """Add a ``mentions`` column and keep the rows with mentions, or those without if ``with_mentions`` is false."""
    prepare_workers(texts.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_TYPE))

    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            mentions_by_row = [[] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], MENTION_PREFILTER)
            ):
                mentions_by_row[row] = [
                    tuple(mention)
                    for mention in find_mentions(batch["text"][row].as_py())
                ]
            mask = [bool(mentions) == with_mentions for mentions in mentions_by_row]
            yield batch.append_column(
                "mentions", pa.array(mentions_by_row, arrow_type)
            ).filter(mask)

    return texts.mapInArrow(
        detect, f"doc_id BIGINT, text STRING, mentions {_MENTIONS_TYPE}"
    )


def _draw_surrogates(
    key: bytes, attempts: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "value"):
        entities = [*zip(*batch.to_pydict().values())]
        for attempt in attempts:
            surrogates = [
                draw(key, kind, value, attempt, gender)
                for kind, value, gender in entities
            ]
            columns = {
                "attempt": np.full(len(entities), attempt),
                "surrogate": surrogates,
            }
            yield pa.record_batch({name: batch[name] for name in _ENTITY_KEY} | columns)


def _replace_mentions(batch: pa.RecordBatch) -> dict:
    texts, kinds = [], []
    for text, edits in zip(batch["text"].to_pylist(), batch["edits"].to_pylist()):
        parts, cursor, edits = [], 0, edits or []
        for start, end, kind, surrogate in map(dict.values, edits):
            parts += [
                text[cursor:start],
                match_format(text[start:end], kind, surrogate),
            ]
            cursor = end
        texts.append("".join([*parts, text[cursor:]]))
        kinds.append([edit["kind"] for edit in edits])
    return {"doc_id": batch["doc_id"], "text": texts, "kinds": kinds}
