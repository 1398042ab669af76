"""Tests for SetSketch deduplication. The texts and their corrupted copies are synthetic test data."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edited, edge_case_rows, generate_text
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm import queries, sketch_dedup
from tillhouse.llm.arrays import mix64, counts_to_offsets
from tillhouse.llm.setsketch import JointLikelihood, SetSketch
from tillhouse.llm.sketch_dedup import LinkConfig, candidate_pairs, duplicate_components

SKETCH = SetSketch()


def unique(label, num_words):
    return " ".join(f"{label}é{n}" for n in range(num_words))


def brute_force_clusters(rows, shingle_size, threshold_pct=80):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            hash(tuple(words[n : n + shingle_size]))
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = [{idx} for idx in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and j not in components[i]
        ):
            if 100 * (overlap := len(left & right)) >= threshold_pct * (
                min_size + max_size - overlap
            ):
                for idx in (merged := components[i] | components[j]):
                    components[idx] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            (rows[idx][0] for idx in component if rows[idx][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def compute_registers(*sets):
    return SKETCH.registers(
        mix64(np.concatenate(sets).astype(np.uint64)),
        counts_to_offsets([*map(len, sets)]),
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs in each pass."""
    pair_counts, original = [], sketch_dedup._seats

    def seats_spy(members):
        tiles = original(members).groupBy("low", "high")
        counts_df = tiles.applyInArrow(
            lambda tile: pa.table({"n": [candidate_pairs(tile).sum()]}), "n BIGINT"
        )
        pair_counts.append(sum(n for (n,) in counts_df.collect()))
        return original(members)

    monkeypatch.setattr(sketch_dedup, "_seats", seats_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("size", "block_nodes"), [(2, 16), (5, sketch_dedup.BLOCK_NODES)]
)
def test_components_match_brute_force(spark, monkeypatch, size, block_nodes):
    monkeypatch.setattr(sketch_dedup, "BLOCK_NODES", block_nodes)
    rng = random.Random(size)
    chain_words = unique("d", 400).split()
    texts = ["One", "one\n", "ONE two", "É", "é", "a a a a a a", "a a a a a a a a"]
    texts += [
        unique("t", 99 + size),
        unique("t", 79 + size),
        unique("u", 99 + size),
        unique("u", 78 + size),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(300, 0, -9)]
    texts += [
        edited(
            generate_text("far", 200),
            rng.sample(range(200), 13 // size + n % 2),
            f"x{n}é",
        )
        for n in range(300)
    ]
    texts += [
        f"{unique('page', 100)} {generate_text(n, rng.randrange(8, 30))}"
        for n in range(200)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(long_words=400_000),
        (None, texts[0]),
        (-5, generate_text("long", 390_000)),
    ]
    assert_same_rows(
        collect_rows(duplicate_components(documents(spark, rows), LinkConfig(size))),
        brute_force_clusters(rows, size),
    )


def test_job_matches_brute_force(spark, medium_dir):
    rows = [
        *zip(
            *pq.read_table(
                f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    ]
    result_df = queries.sketch_dedup(spark, medium_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(collect_rows(result_df), brute_force_clusters(rows, 2))


def test_near_duplicates_and_templated_pages_need_few_comparisons_per_document(
    spark, compared_pairs
):
    copies = [
        edited(unique("copy", 150), {n % 150, n // 150}, f"x{n}é") for n in range(3000)
    ]
    pages = [f"{unique('page', 100)} {unique(n, 18)}" for n in range(3000)]
    result_df = duplicate_components(
        documents(spark, enumerate(copies + pages)), LinkConfig(2)
    )
    assert collect_rows(result_df.filter("kept"), "doc_id") == [
        (0,),
        *zip(range(3000, 6000)),
    ]
    assert sum(compared_pairs) < 10 * 6000


def test_merged_registers_equal_registers_of_union():
    for sizes in ((1, 1), (3, 700), (5000, 40), (0, 9)):
        left = np.arange(sizes[0])
        right = np.arange(sizes[1]) + 10**6
        left_registers, right_registers, union_registers = compute_registers(
            left, right, np.concatenate([right, left])
        )
        assert (SKETCH.merged(left_registers, right_registers) == union_registers).all()


@pytest.mark.parametrize(
    ("own", "common", "other"),
    [(100, 800, 100), (0, 8, 2), (300, 400, 0), (500, 0, 400)],
)
def test_max_likelihood_estimate_is_close_to_true_jaccard(own, common, other):
    left_bounds = [(start, start + own + common) for start in range(0, 10**6, 5000)]
    sets = [
        np.arange(*bounds)
        for start, end in left_bounds
        for bounds in ((start, end), (start + own, end + other))
    ]
    left = np.arange(0, len(sets), 2)
    true_jaccard = common / (own + common + other)
    likelihood = JointLikelihood(
        SKETCH, compute_registers(*sets), np.array([*map(len, sets)]), left, left + 1
    )
    errors = likelihood.estimate() - true_jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.025
    assert set(likelihood.may_reach(0.8, LinkConfig().evidence)) == {
        true_jaccard >= 0.8
    }
