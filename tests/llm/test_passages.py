import random
import re
import time
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edited, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.execution import materialize
from tillhouse.llm import leftovers, queries
from tillhouse.llm import passages as passage_search
from tillhouse.llm.chaining import Match, align, find_chains
from tillhouse.llm.passages import SearchConfig, remove_repeats, find_repeated_passages


def unique(label, num_words):
    return " ".join(f"{label}é{n}" for n in range(num_words))


PASSAGE = unique("p", 120)
JUST_ENOUGH = unique("j", 50)
TOO_SHORT = unique("t", 49)
QUOTED = unique("q", 70)
FUZZY_PASSAGE = (
    edited(PASSAGE, {20, 41, 42, 90})
    .replace("pé60 ", "")
    .replace("pé75 ", "pé75 two more ")
)
# Each case is one text, split into (retained prefix, removed passage, retained suffix).
CASES = [
    (" ".join(QUOTED.split()[:48]), "", ""),
    (
        f"{unique('a', 70)} {PASSAGE}\n{unique('b', 20)} {JUST_ENOUGH} {unique('c', 20)} {TOO_SHORT}",
        "",
        "",
    ),
    (
        f"\N{GRINNING FACE} {unique('d', 200)} ",
        PASSAGE.replace("p", "P").replace(" ", "\n"),
        f" {unique('e', 9)}",
    ),
    (f"{unique('f', 3)} ", FUZZY_PASSAGE, f" {unique('g', 80)}"),
    (f"{unique('h', 30)} ", JUST_ENOUGH, f" {unique('i', 30)} {TOO_SHORT}"),
    (f"{unique('k', 60)} {unique('k', 60)}", "", ""),
    ("again " * 400, "", ""),
    ("", "again " * 299 + "again", ""),
    (f"{unique('l', 10)} {QUOTED}", "", ""),
    ("", QUOTED, f" {unique('m', 10)}"),
    *((f"{unique(n, 15)} ", PASSAGE, "") for n in range(30)),
]


def test_removes_only_later_occurrences(spark):
    rows = [*((n, "".join(case)) for n, case in enumerate(CASES)), *edge_case_rows()]
    expected = [
        (n, prefix + suffix, len(removed))
        for n, (prefix, removed, suffix) in enumerate(CASES)
    ]
    expected += [(doc_id, text or "", 0) for doc_id, text in edge_case_rows()]
    cleaned_df = remove_repeats(documents(spark, rows))
    actual = collect_rows(
        cleaned_df, "doc_id", "text", "n_removed_chars", "n_copies", "has_repeat"
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert {doc_id: n_copies for doc_id, _, _, n_copies, _ in actual if n_copies} == {
        1: 33,
        6: 1,
        8: 1,
    }
    assert all(
        has_repeat == bool(n_removed or n_copies)
        for _, _, n_removed, n_copies, has_repeat in actual
    )


def test_reports_passage_offsets_in_both_documents(spark):
    long_text = generate_text("long", 20_000)
    texts = {
        1: f"{unique('a', 5)} {PASSAGE}",
        2: f"{FUZZY_PASSAGE} end",
        3: long_text,
        4: edited(long_text, range(50, 20_000, 97)),
    }
    fuzzy, full_doc = sorted(
        find_repeated_passages(documents(spark, texts.items())).collect()
    )
    assert (
        texts[2][fuzzy.start : fuzzy.end],
        texts[1][fuzzy.source_start : fuzzy.source_end],
    ) == (FUZZY_PASSAGE, PASSAGE)
    assert (fuzzy.source_id, fuzzy.n_words, fuzzy.n_equal) == (1, 121, 115)
    assert (full_doc.source_id, full_doc.n_words, full_doc.n_equal) == (
        3,
        20_000,
        20_000 - 206,
    )


def adversarial_texts():
    """Return passages preceded by all their fragments, periodic texts, and texts built from a few shared lines."""
    rng, words = random.Random(5), PASSAGE.split()
    texts = [" ".join(words[start : start + 30]) for start in range(0, 100, 5)]
    texts += [
        f"{unique(n, n)} {' '.join(words[n : n + 50 + 2 * n])} {unique(-n, 7)}"
        for n in range(20)
    ]
    for period in (1, 2, 3, 7, 13, 30):
        phrase = unique(f"r{period}", period).split() * 200
        texts += [
            " ".join(phrase[rng.randrange(9) : rng.randrange(35, 150)])
            for _ in range(12)
        ]
    lines = [unique(f"l{n}", rng.randrange(5, 25)) for n in range(5)]
    return texts + [
        "\n".join(rng.choices(lines, k=rng.randrange(2, 14))) for _ in range(120)
    ]


def test_passages_cover_all_exact_repeats_found_by_brute_force(spark):
    texts, seen_ngrams = adversarial_texts(), set()
    passages = find_repeated_passages(
        documents(spark, [*enumerate(texts), (25, texts[25])])
    ).collect()
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\S+", text))
        ngrams = [
            tuple(word[0] for word in words[start : start + 50])
            for start in range(len(words) - 49)
        ]
        repeated_offsets = {
            word.start()
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for word in words[i : i + 50]
        }
        assert repeated_offsets <= {
            offset
            for row in passages
            if row.doc_id == doc_id
            for offset in range(row.start, row.end)
        }
        seen_ngrams.update(ngrams)
    for row in passages:
        copy_words = texts[row.doc_id][row.start : row.end].split()
        source_words = texts[row.source_id][row.source_start : row.source_end].split()
        assert row.source_id < row.doc_id and (copy_words[0], copy_words[-1]) == (
            source_words[0],
            source_words[-1],
        )
        assert copy_words == texts[row.doc_id].split()[row.first_word :][: row.n_words]
        assert row.n_words >= 50 and 0.8 * row.n_words <= row.n_equal <= len(
            source_words
        )


def contains_passage(copy, source):
    """Check by brute force whether the texts share a passage, allowing substitutions only.

    A passage spans at least 50 words, starts and ends on a matching word, is at least 80% identical,
    and has at most 8 consecutive edits.
    """
    match_positions = [
        i
        for i, (copy_word, source_word) in enumerate(zip(copy.split(), source.split()))
        if copy_word == source_word
    ]
    spans = (
        match_positions[start:end]
        for start in range(len(match_positions))
        for end in range(start + 40, len(match_positions) + 1)
    )
    return any(
        50 <= span[-1] - span[0] + 1 <= 1.25 * len(span)
        and all(b - a <= 9 for a, b in zip(span, span[1:]))
        for span in spans
    )


def test_edited_passages_shared_by_two_documents_match_brute_force(spark):
    # The texts and their corrupted copies are synthetic test data.
    rng, rows, expected = random.Random(3), [], set()
    sizes = [(60, 3), (60, 6), (60, 9), (60, 12), (50, 10), (100, 20), (60, 15)]
    cases = [
        (num_words, rng.sample(range(num_words), num_edits))
        for num_words, num_edits in sizes
        for _ in range(50)
    ]
    cases += [(100, range(step - 1, 100, step)) for step in (4, 5, 6, 7, 10, 20)]
    for n, (num_words, edit_positions) in enumerate(cases):
        source = unique(f"s{n}", num_words)
        copy = edited(source, edit_positions, f"x{n}é")
        rows += [
            (2 * n, f"{unique(f'a{n}', 9)} {source}"),
            (2 * n + 1, f"{copy} {unique(f'b{n}', 30)}"),
        ]
        expected |= {2 * n + 1} if contains_passage(copy, source) else set()
    passages = find_repeated_passages(documents(spark, rows)).collect()
    actual = {row.doc_id for row in passages}
    assert (
        actual == expected
    ), f"{len(actual & expected)} of {len(expected)} found, {len(actual - expected)} false"
    assert all(
        row.n_words >= 50 and 5 * row.n_equal >= 4 * row.n_words for row in passages
    )


def test_edited_copies_match_source_regardless_of_earlier_fragments(spark, monkeypatch):
    monkeypatch.setattr(leftovers, "BLOCK_WORDS", 2000)
    # The texts and their corrupted copies are synthetic test data.
    rng, texts, expected = random.Random(4), [], {}
    cases = [(70, 1, [34]), (70, 40, [34]), (70, 40, range(6, 64, 7))]
    cases += [
        (60, num_quotes, rng.sample(range(60), num_edits))
        for num_quotes in (1, 40)
        for num_edits in (3, 6, 9, 12) * 5
    ]
    for n, (num_words, num_quotes, edit_positions) in enumerate(cases):
        source = unique(f"s{n}", num_words)
        words = source.split()
        copy = edited(source, edit_positions, f"x{n}é")
        texts += [" ".join(words[:45]), " ".join(words[25:])] * num_quotes + [
            source,
            copy,
        ]
        expected |= (
            {len(texts) - 1: len(texts) - 2} if contains_passage(copy, source) else {}
        )
    passages = find_repeated_passages(documents(spark, [*enumerate(texts)])).collect()
    actual = {row.doc_id: row.source_id for row in passages}
    assert (
        actual == expected
    ), f"{len(actual.items() & expected.items())} of {len(expected)} found"
    assert [(row.n_words, row.n_equal) for row in passages if row.doc_id == 3] == [
        (70, 69)
    ]


def best_alignment_is_a_passage(copy, source):
    """Check by brute force whether the texts share a passage, allowing any kind of edit.

    For each pair of matching words, compute the best score of an alignment ending there from each start word.
    """
    xs, ys = np.nonzero(np.array(copy)[:, None] == np.array(source))
    scores = np.full((len(xs), len(copy)), -np.inf)
    for i, (x, y) in enumerate(zip(xs, ys)):
        edits = np.maximum(x - xs, y - ys) - 1
        is_predecessor = (xs < x) & (ys < y) & (edits <= 8)
        scores[i] = 1 + (scores[is_predecessor] - 4 * edits[is_predecessor, None]).max(
            axis=0, initial=-np.inf
        )
        scores[i, x] = 1
    return any((score[: max(x - 48, 0)] >= 0).any() for x, score in zip(xs, scores))


def test_finds_passages_with_insertions_and_deletions_around_common_line(
    spark, medium_dir
):
    # The passages are sampled from synthetic prose, and their corrupted copies are generated for this test.
    rng = random.Random(6)
    word_pool = (
        " ".join(
            pq.read_table(f"{medium_dir}/documents.parquet")["text"]
            .drop_null()
            .to_pylist()
        )
        .lower()
        .split()
    )
    common_line = rng.choices(word_pool, k=20)
    texts, expected = [
        [*rng.choices(word_pool, k=40), *common_line, *rng.choices(word_pool, k=40)]
        for _ in range(300)
    ], set()
    for i in range(400):
        source = rng.choices(word_pool, k=rng.choice([52, 60, 80]))
        source[10:30] = common_line if i % 2 else source[10:30]
        copy = list(source)
        for pos in sorted(
            rng.sample(range(len(source)), len(source) // rng.choice([5, 6, 8])),
            reverse=True,
        ):
            copy[pos : pos + 1] = rng.choice(
                [[], [rng.choice(word_pool)], [rng.choice(word_pool), copy[pos]]]
            )
        texts += [source, copy]
        expected |= (
            {len(texts) - 1} if best_alignment_is_a_passage(copy, source) else set()
        )
    actual = {
        row.doc_id
        for row in find_repeated_passages(
            documents(spark, enumerate(map(" ".join, texts)))
        ).collect()
    }
    print(f"{len(actual)} of {len(expected)} found")
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 200


def test_documents_sharing_only_a_short_line_are_not_compared(spark, monkeypatch):
    def aligned_spy(candidates_df, *args, original=passage_search._aligned):
        candidate_counts.append(candidates_df.count())
        return original(candidates_df, *args)

    candidate_counts = []
    monkeypatch.setattr(passage_search, "_aligned", aligned_spy)
    monkeypatch.delattr(passage_search, "leftover_passages")
    texts = [
        f"{unique(n, 60)} {unique('line', 20)} {unique(-n, 60)}" for n in range(1, 2000)
    ]
    assert find_repeated_passages(
        documents(spark, enumerate(texts))
    ).isEmpty() and candidate_counts == [0]


def test_texts_sharing_only_a_short_run_of_one_word_are_not_aligned(monkeypatch):
    monkeypatch.delattr(leftovers, "passages_along")
    texts = [f"{unique(n, 20)} {'the ' * 45}{unique(-n, 20)}" for n in range(1, 30)]
    constant_columns = dict.fromkeys(
        ("text_key", "first", "begin", "block", "other"), [0] * len(texts)
    )
    tile = pa.table({"doc_id": range(len(texts)), "text": texts} | constant_columns)
    assert leftovers._Tile(tile, SearchConfig()).passages().num_rows == 0


def test_aligns_long_periodic_texts_within_seconds():
    # The phrase and its corrupted copy are synthetic test data.
    phrase = unique("r", 30)
    texts = [f"{phrase} " * 300, f"more {edited(phrase, {7, 15, 23})} " * 300]
    constant_columns = dict.fromkeys(
        ("text_key", "first", "begin", "block", "other"), [0] * len(texts)
    )
    tile = pa.table({"doc_id": range(len(texts)), "text": texts} | constant_columns)
    start_time = time.thread_time()
    passages = leftovers._Tile(tile, SearchConfig()).passages().to_pylist()
    assert time.thread_time() - start_time < 10
    assert {
        row["first_word"] + n for row in passages for n in range(row["n_words"])
    } == set(range(1, 31 * 300))


def test_search_cleans_up_intermediate_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs_df = materialize(
        documents(spark, [(n, generate_text(n // 2, 500)) for n in range(100)])
    )
    files_before = list_shuffle_files()
    assert not find_repeated_passages(docs_df).isEmpty()
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < 10_000
    )


def test_job_leaves_no_50_gram_shared_between_documents(spark, medium_dir):
    doc_id_by_ngram = {}
    cleaned_rows = collect_rows(
        queries.passage_dedup(spark, medium_dir), "doc_id", "text", "n_removed_chars"
    )
    for doc_id, text, _ in cleaned_rows:
        words = text.lower().split()
        assert {
            doc_id_by_ngram.setdefault(hash(tuple(words[n : n + 50])), doc_id)
            for n in range(len(words) - 49)
        } <= {doc_id}
    assert 0.05 < np.mean([n_removed > 0 for *_, n_removed in cleaned_rows]) < 0.4


def test_seed_length_is_bounded_by_guaranteed_exact_match_length():
    assert [
        SearchConfig(min_identity=identity).seed_words for identity in (0.7, 0.8, 0.9)
    ] == [3, 4, 8]
    with pytest.raises(ValueError, match="4 equal words"):
        SearchConfig(seed_words=5)


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_quadratic_recurrence(seed):
    def gap_size(a, b):
        return b.x + b.y - a.x - a.y - 2 * a.size

    rng, best_scores = random.Random(seed), {}
    matches = sorted(
        {
            Match(rng.randrange(200), rng.randrange(200), rng.randrange(4, 20))
            for _ in range(60)
        }
    )
    for match in matches:
        predecessors = [
            prev
            for prev in best_scores
            if min(match.x - prev.x, match.y - prev.y) >= prev.size
        ]
        best_scores[match] = match.size + max(
            [
                0,
                *(
                    best_scores[prev] - 0.25 * gap_size(prev, match)
                    for prev in predecessors
                ),
            ]
        )
    chains = list(find_chains(matches, 0.25, overlap=0, max_gap=200))
    assert sorted(match for chain in chains for match in chain) == matches
    assert sum(match.size for match in chains[0]) - 0.25 * sum(
        map(gap_size, chains[0], chains[0][1:])
    ) == max(best_scores.values())


@pytest.mark.parametrize("vocabulary", [1, 2, 5, 40, 10_000])
def test_alignment_matches_difflib_for_any_gap_size(vocabulary):
    def repeat_with_edits(phrase):
        words = (phrase * 300)[rng.randrange(9) : rng.choice([0, 20, 100, 300])]
        edit_options = ([[word], [], [word + 1], [word, word]] for word in words)
        return [
            word
            for options in edit_options
            for word in rng.choices(options, [30, 1, 1, 1])[0]
        ]

    rng = random.Random(vocabulary)
    for _ in range(60):
        phrases = [
            rng.choices(range(vocabulary), k=rng.choice([1, 3, 30, 300]))
            for _ in range(2)
        ]
        a = repeat_with_edits(phrases[0])
        b = repeat_with_edits(rng.choice(phrases))
        expected = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()[
            :-1
        ]
        assert align(np.array(a, np.uint64), np.array(b, np.uint64), []) == expected
