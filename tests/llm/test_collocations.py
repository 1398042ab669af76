import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, documents, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.llm import collocations, queries, sieve
from tillhouse.llm.arrays import mix64
from tillhouse.llm.collocations import CollocationConfig, phrase_counts
from tillhouse.llm.expected_sql import PHRASE_COLLOCATIONS
from tillhouse.llm.parsing import build_chunk_dictionary


def generate_punctuated_text(seed, num_words):
    rng = random.Random(seed)
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        " ;",
        ":",
        "!?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    vocabulary = ["New", "york", "É", "é", "a-b", "x\xa0y", "\x00", "\N{GRINNING FACE}"]
    return "".join(
        rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
    )


ROWS = [
    *(
        (n, generate_punctuated_text(n // 2, n), ["ka", None, "und", ""][n % 7 % 4])
        for n in range(150)
    ),
    *((doc_id, text, "odd") for doc_id, text in edge_case_rows(long_words=400_000)),
    (200, "again " * 500, "ka"),
    (201, "...", "signs"),
]


def assert_counts_match_brute_force(spark, rows, config):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + config.max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    frequent_keys = {
        key for key, count in counts.items() if count >= config.min_count or not key[1]
    }
    required_keys = {
        (lang, part)
        for lang, phrase in frequent_keys
        if " " in phrase
        for part in [phrase, *phrase.split(" ")]
    }
    actual = {
        (lang, phrase): count
        for lang, phrase, count in collect_rows(
            phrase_counts(documents(spark, rows), config)
        )
    }
    assert (
        required_keys | {(lang, "") for lang, _ in counts}
        <= actual.keys()
        <= frequent_keys
    )
    assert actual == {key: counts[key] for key in actual}


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(4, 5, chunk_words=1),
        CollocationConfig(5, 4, chunk_words=3),
        CollocationConfig(2, 300),
        CollocationConfig(),
    ],
)
def test_counts_each_occurrence_once_regardless_of_chunk_boundaries(spark, mining):
    assert_counts_match_brute_force(spark, ROWS, mining)


def test_saturated_frequency_filter_does_not_change_counts(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORD_BITS", 1)
    monkeypatch.setattr(sieve, "HASHES_AT_ONCE", 500)
    assert_counts_match_brute_force(spark, ROWS[:150], CollocationConfig(min_count=3))


def test_frequency_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "HASHES_AT_ONCE", 10_000)
    df = (
        spark.range(0, 103_000, 1, 5)
        .selectExpr("if(id < 3000, id % 1000, id) AS id", "'' AS text")
        .repartition(4)
    )
    frequency_filter = sieve.build_frequency_filter(
        df, lambda batch: (mix64(batch["id"].to_numpy().view(np.uint64)), 1), 3, 103_000
    )
    passes = frequency_filter.passes(mix64(np.arange(103_000, dtype=np.uint64)))
    assert passes[:1000].all() and passes[1000:].mean() < 0.01


def test_chunk_dictionary_deduplicates_shared_passages(spark):
    texts = [
        (
            "ka",
            f"{generate_text(n, n % 9)} {generate_text('shared', 2000)} {generate_text(-n, 5)}",
        )
        for n in range(100)
    ]
    dictionary = collect_rows(
        build_chunk_dictionary(frame(spark, "lang string, text string", texts), 3, 8),
        "owns",
        "frequency",
    )
    assert sum(owned_words * frequency for owned_words, frequency in dictionary) == sum(
        len(text.split()) for _, text in texts
    )
    assert sum(owned_words for owned_words, _ in dictionary) < 6000


def test_scores_splits_and_subsumption_match_hand_computed_values(spark):
    text = (
        "New York City. " * 4 + "new york, " + "York; " * 3 + "b a. " * 2 + "a b! " * 2
    )
    # 'new york city' accounts for exactly 80% of the 5 occurrences of 'new york'.
    # Both of its splits score 8 / 9, and the tie goes to the first.
    assert collect_rows(
        collocations.find_collocations(
            documents(spark, [(1, text, None)]), CollocationConfig(min_count=2)
        )
    ) == [
        ("und", 1, "new york city", 4, 5, 4, 25, 888_888),
        ("und", 2, "a b", 2, 4, 4, 25, 500_000),
        ("und", 3, "b a", 2, 4, 4, 25, 500_000),
    ]


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 3 * 10**18 - 1
    left_count = 6 * 10**18
    right_count = 6 * 10**18
    counts = [
        ("ka", "", 1),
        ("ka", "a", left_count),
        ("ka", "b", right_count),
        ("ka", "a b", phrase_count),
    ]
    counts_df = frame(spark, "lang string, phrase string, count bigint", counts)
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts_df)
    assert collect_rows(collocations.find_collocations(counts_df), "score") == [
        (499_999,)
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    columns, expected = run_corpus_sql(medium_dir, PHRASE_COLLOCATIONS)
    result = queries.phrase_collocations(spark, medium_dir)
    assert result.columns == columns and len(expected) > 100
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_same_rows(collect_rows(result), expected)
