"""Classify candidate person names using corpus-wide statistics.

A word is a given name if it is listed as one, if it follows a title anywhere, or if it precedes a surname more often
than it appears in lowercase. A word that mostly appears in lowercase is *ordinary* and does not count as a surname for
this purpose. Gender comes from the name list, falling back to the titles and pronouns around all mentions of the name,
and then to its suffix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, materialize_with_metrics
from tillhouse.llm.arrays import slice_batches, unpack_string_array, extract_substrings
from tillhouse.llm.entities import FEMALE_SUFFIXES, NAME_TO_POOL
from tillhouse.llm.sieve import build_frequency_filter
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import broadcast_if_small, lookup

# Every word in the corpus is tested against the filter, so oversize it by this factor to limit false positives.
_FILTER_SIZE_FACTOR = 16


def confirm_mentions(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the candidate mentions that corpus statistics confirm, adding ``gender`` for given names."""
    words = _classify_candidates(candidates, texts)
    given_names = broadcast_if_small(
        words.filter("is_given").selectExpr("word AS if_given", "true AS is_given")
    )
    ordinary_words = broadcast_if_small(
        words.filter("is_ordinary").selectExpr("word AS unless_ordinary")
    )
    genders = broadcast_if_small(
        words.filter("is_given").selectExpr("word AS value", "gender")
    )
    supported = lookup(candidates, given_names, ["if_given"]).filter(
        "if_given IS NULL OR is_given"
    )
    confirmed = lookup(supported, ordinary_words, ["unless_ordinary"], "left_anti")
    return lookup(confirmed, genders, ["value"], where="kind = 'given_name'")


def _classify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    mentions_by_word = candidates.filter("kind IN ('given_name', 'surname')").groupBy(
        F.col("value").alias("word")
    )
    word_stats = mentions_by_word.agg(
        F.expr("any(kind = 'given_name' AND if_given IS NULL) AS is_certain"),
        F.expr("count(*) AS mentions"),
        F.expr("sum(femininity) AS femininity"),
    )
    ambiguous_words = candidates.selectExpr(
        "explode(if(vouches, array(value, if_given), array(unless_ordinary))) AS word"
    )
    word_stats = word_stats.join(
        _count_lowercase_occurrences(ambiguous_words.dropna().distinct(), texts),
        "word",
        "left",
    ).fillna({"lower": 0})
    word_stats = materialize(
        word_stats.withColumn("is_ordinary", F.expr("lower >= mentions"))
    )
    ordinary_words = word_stats.filter("is_ordinary").selectExpr("word AS value")
    supporting_mentions = lookup(
        candidates.filter("vouches"),
        broadcast_if_small(ordinary_words),
        ["value"],
        "left_anti",
    )
    word_stats = word_stats.join(
        supporting_mentions.groupBy(F.col("if_given").alias("word")).count(),
        "word",
        "left",
    )

    word = F.col("word")
    gender = F.when(F.lit(False), "")
    for label in ("female", "male"):
        gender = gender.when(
            word.isin(
                [
                    name.lower()
                    for name, (_, name_gender) in NAME_TO_POOL.items()
                    if name_gender == label
                ]
            ),
            label,
        )
    has_female_suffix = word.rlike(f"(?:{'|'.join(FEMALE_SUFFIXES)})$")
    is_female = F.when(F.col("femininity") != 0, F.col("femininity") > 0).otherwise(
        has_female_suffix
    )
    return materialize(
        word_stats.select(
            word,
            F.expr("is_certain OR (count > lower) IS TRUE AS is_given"),
            "is_ordinary",
            gender.when(is_female, "female").otherwise("male").alias("gender"),
        )
    )


def _count_lowercase_occurrences(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the case-sensitive, whitespace-delimited occurrences of each ``word``.

    The result may include a few other words that are false positives of the filter.
    """

    def hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, int]:
        return split_words(batch["text"], lower=False).hashes, 1

    words, metrics = materialize_with_metrics(
        words.selectExpr("word AS text"), count=F.count("*")
    )
    if not metrics["count"]:
        return words.selectExpr("text AS word", "0L AS lower")
    word_filter = build_frequency_filter(
        words, hash_words, 1, _FILTER_SIZE_FACTOR * metrics["count"]
    )

    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches):
            tokens = split_words(batch["text"], lower=False)
            mask = word_filter.passes(tokens.hashes)
            matches = extract_substrings(
                unpack_string_array(batch["text"])[0],
                tokens.starts[mask],
                tokens.ends[mask],
            )
            counts.update(
                dict(
                    zip(
                        *(
                            column.to_pylist()
                            for column in matches.value_counts().flatten()
                        )
                    )
                )
            )
        if counts:
            yield pa.record_batch({"word": [*counts], "count": [*counts.values()]})

    counts = texts.select("text").mapInArrow(
        count_occurrences, "word STRING, count BIGINT"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("lower"))
