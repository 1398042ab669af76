import re
from math import ceil

import pytest

from tests.llm.support import (
    run_corpus_sql,
    documents,
    edited,
    edge_case_rows,
    generate_text,
)
from tests.support.comparing import assert_same_rows, final_plan, collect_rows
from tests.support.tables import frame
from tillhouse.llm import decontamination, expected_sql, queries
from tillhouse.llm.decontamination import MatchConfig, measure_contamination
from tillhouse.operators import joins

ITEM = generate_text("item", 25)
OTHER = generate_text("second item", 14)
ITEMS = [
    (10, ITEM),
    (10, ITEM),
    (9, ITEM[:-20]),
    (2, OTHER),
    (3, "Été à Paris"),
    (4, "Q42"),
    (5, "!!"),
    (6, None),
]
ITEMS += [(7, "ha " * 12), (None, "nobody's item")]
TEXTS = [
    f"{generate_text(1, 30)} {ITEM.upper()}, {generate_text(2, 5)} ({OTHER.replace(' ', '_')})",
    " ".join(ITEM.split()[3:13]),
    " ".join(ITEM.split()[3:12]),
    " ".join(reversed(ITEM.split())),
    edited(ITEM, {0, 11, 24}),
    "ÉTÉ À PARIS été à paris",
    "un Été à PARIS: q42 q421",
    "ha " * 40,
    "q42",
    "This is nobody's item.",
]


def brute_force_contamination(rows, config):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    window_size = config.window_words
    shingle_size = config.shingle_words
    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in ITEMS if tokenize(text)
    ]
    windows = [
        (item_id, item[n : n + window_size])
        for item_id, item in tokenized_items
        for n in range(max(len(item) - window_size + 1, 1))
    ]
    for doc_id, text in rows:
        doc_words, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            offsets, span = range(max(len(window) - shingle_size, 0) + 1), min(
                shingle_size, len(window)
            )
            for start in range(len(doc_words) - len(window) + 1):
                num_matches = sum(
                    doc_words[start + n : start + n + span] == window[n : n + span]
                    for n in offsets
                )
                if num_matches >= ceil(len(offsets) * config.containment):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [(MatchConfig(), 2**20), (MatchConfig(12, 2, 0.75), -1)],
)
def test_finds_all_occurrences_with_and_without_broadcast(
    spark, configure, monkeypatch, matching, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    if broadcast_bytes < 0:
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    rows = [
        *enumerate(TEXTS),
        (1, TEXTS[1]),
        (None, TEXTS[0]),
        *edge_case_rows(long_words=5000),
    ]
    result = measure_contamination(
        documents(spark, rows),
        frame(spark, "item_id bigint, text string", ITEMS),
        matching,
    )
    assert_same_rows(
        collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, matching),
    )


def test_empty_benchmark_produces_no_matches(spark):
    result = measure_contamination(
        documents(spark, [(1, ITEM)]), frame(spark, "item_id bigint, text string", [])
    )
    assert collect_rows(result) == [(1, 25, 0, [], [])]


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir)
    columns, expected = run_corpus_sql(medium_dir, expected_sql.BENCHMARK_CONTAMINATION)
    assert result.columns == columns and not re.search(
        "Python|Pandas|Arrow", final_plan(result)
    )
    assert_same_rows(result.collect(), expected)
