"""Per-language collocation mining: find phrases whose parts rarely occur without each other.

Phrases are counted in the dictionary of a prefix-free parse instead of in the corpus, so a passage costs the same
whether it appears in one document or a million. A phrase can only be frequent if all of its bigrams are. A first
hash-based frequency filter therefore prunes bigrams, and a second prunes the words and phrases from the remaining
bigrams. Only the n-grams that pass both filters are counted exactly, as strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, materialize_and_clean_up
from tillhouse.llm.arrays import map_slices, mix64
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.parsing import Chunks, build_chunk_dictionary
from tillhouse.llm.positions import with_positions
from tillhouse.llm.sieve import build_frequency_filter
from tillhouse.operators.joins import broadcast_if_small, lookup

NO_LANGUAGE = "und"
# Scores are the Dice coefficient of a phrase's two parts, in millionths.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times.

    A candidate is dropped if a longer one that contains it accounts for at least ``absorbed_percent`` percent of its
    occurrences. ``chunk_words`` is the mean distance between the parse's triggers and does not affect the results.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    chunk_words: int = 32

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.chunk_words) < 1:
            raise ValueError(
                "A phrase has at least two words, and counts and chunks cannot be zero."
            )


def find_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the ``rank``, ``phrase``, ``count`` and ``score`` of each ``lang``'s candidates, excluding subsumed ones.

    A phrase is scored at its lowest-scoring split, taking the first on ties. ``left_count`` and ``right_count`` are the
    counts of that split's two parts, and ``n_words`` is the language's total word count. Ranks start at 1 and are
    ordered by descending score and count, then by the phrase's bytes. See ``phrase_counts`` for the counting rules.
    The result is empty if there are no candidates.
    """
    counts = materialize_and_clean_up(
        documents.sparkSession, lambda: phrase_counts(documents, config)
    )
    candidates = counts.filter("contains(phrase, ' ')").withColumn(
        "words", F.split("phrase", " ")
    )
    scored = materialize(
        _score_at_weakest_split(
            _drop_subsumed_phrases(candidates, config.absorbed_percent), counts
        )
    )
    ranked = with_positions(
        scored, "lang", [F.desc("score"), F.desc("count"), "phrase"]
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n_words")
    return lookup(ranked, totals, ["lang"]).selectExpr(
        "lang",
        "position + 1 AS rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def phrase_counts(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Count each candidate ``phrase`` and its words per ``lang``. The empty phrase holds the total word count.

    The result may include a few other words that reach ``min_count``, also with exact counts.
    Only A to Z are lowercased, phrases never span punctuation or line breaks, and overlapping occurrences all count.
    A null language becomes 'und', null or empty texts have no words, and texts are never truncated. Duplicate rows are
    each counted. IDs and extra columns are ignored regardless of their names, and empty input gives an empty result.
    """
    texts = select_texts(
        documents,
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
    )
    dictionary = materialize(
        build_chunk_dictionary(texts, config.max_words - 1, config.chunk_words)
    )
    keyed = dictionary.withColumn("lang_key", F.xxhash64("lang"))
    n_words = dictionary.agg(F.sum("owns")).first()[0] or 0
    bigram_filter = build_frequency_filter(
        keyed, _get_owned_bigrams, config.min_count, n_words
    )

    def get_candidate_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        chunks = Chunks(batch)
        hashes = _hash_ngrams(chunks, batch, config.max_words)
        starts = _find_candidate_starts(
            chunks, bigram_filter.passes(hashes[1]), config.max_words
        )
        starts.insert(0, np.concatenate([starts[0], starts[0] + 1]))
        return (
            np.concatenate([*map(np.take, hashes, starts)]),
            chunks.weights[np.concatenate(starts)],
        )

    phrase_filter = build_frequency_filter(
        keyed, get_candidate_hashes, config.min_count, n_words
    )

    def count_phrases(batch: pa.RecordBatch) -> dict:
        chunks = Chunks(batch)
        hashes = _hash_ngrams(chunks, batch, config.max_words)
        starts = _find_candidate_starts(
            chunks, bigram_filter.passes(hashes[1]), config.max_words
        )
        starts.insert(0, np.flatnonzero(chunks.is_owned))
        starts = [
            indices[phrase_filter.passes(ngram_hashes[indices])]
            for ngram_hashes, indices in zip(hashes, starts)
        ]
        phrases = pa.concat_arrays(
            [chunks.phrases(indices, size) for size, indices in enumerate(starts, 1)]
        )
        positions = np.concatenate(starts)
        langs = batch["lang"].take(chunks.rows[positions])
        weights = chunks.weights[positions]
        occurrences = pa.table({"lang": langs, "phrase": phrases, "n": weights})
        summed = occurrences.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return {
            name: summed[name].combine_chunks() for name in ("lang", "phrase", "n_sum")
        }

    partial_counts = map_slices(
        keyed, count_phrases, "lang STRING, phrase STRING, n_sum BIGINT"
    )
    partial_counts = partial_counts.union(
        dictionary.selectExpr("lang", "''", "owns * frequency")
    )
    counts = partial_counts.groupBy("lang", "phrase").agg(F.sum("n_sum").alias("count"))
    return counts.filter(f"count >= {config.min_count} OR phrase = ''")


def _hash_ngrams(
    chunks: Chunks, batch: pa.RecordBatch, max_words: int
) -> list[np.ndarray]:
    """For n from 1 to ``max_words``, hash the n-gram starting at each word, seeded with its language."""
    hashes = [batch["lang_key"].to_numpy().view(np.uint64)[chunks.rows]]
    for shift in range(max_words):
        hashes.append(mix64(hashes[-1] + np.roll(chunks.hashes, -shift)))
    return hashes[1:]


def _get_owned_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    chunks = Chunks(batch)
    is_bigram_start = chunks.is_owned & chunks.has_next
    return (
        _hash_ngrams(chunks, batch, 2)[1][is_bigram_start],
        chunks.weights[is_bigram_start],
    )


def _find_candidate_starts(
    chunks: Chunks, is_frequent: np.ndarray, max_words: int
) -> list[np.ndarray]:
    """For n from 2 to ``max_words``, return the start positions of the owned n-grams whose bigrams are all frequent."""
    can_extend = chunks.has_next & is_frequent
    starts = [np.flatnonzero(chunks.is_owned & can_extend)]
    for shift in range(1, max_words - 1):
        starts.append(starts[-1][can_extend[starts[-1] + shift]])
    return starts


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    subphrases_sql = """flatten(transform(sequence(2, size(words) - 1), length -> transform(
                   sequence(1, size(words) - length + 1), first -> array_join(slice(words, first, length), ' '))))"""
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "count"
    )
    longer_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    return lookup(
        candidates,
        longer_counts,
        ["lang", "phrase"],
        "left_anti",
        where=f"100BD * longer >= {percent}BD * count",
    )


def _score_at_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "* EXCEPT (words)",
        "size(words) AS size",
        "explode(sequence(1, size(words) - 1)) cut",
    )
    for side, index_sql in {"left": "cut", "right": "cut - size"}.items():
        part_counts = broadcast_if_small(counts.toDF("lang", "part", f"{side}_count"))
        with_part = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        splits = lookup(with_part, part_counts, ["lang", "part"])
    # Use decimals so the product stays exact beyond 64 bits.
    score = F.expr(
        f"({2 * SCORE_SCALE}BD * count) DIV (0BD + left_count + right_count) AS score"
    )
    weakest = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest)
        .select("lang", "phrase", "count", "weakest.*")
    )
