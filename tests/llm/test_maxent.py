import random
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, edge_case_rows
from tests.support.comparing import collect_rows
from tillhouse.llm import maxent, queries
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.maxent import MaxentModel, TrainingConfig
from tillhouse.llm.outcomes import WIDTH, Tree
from tillhouse.llm.packing import unpack
from tillhouse.llm.softmax import FeatureConfig, Softmax
from tillhouse.llm.words import split_words


def generate_skip_gram_text(seed, num_pairs=60):
    """Generate text in which every third word is determined by the word two positions earlier."""
    rng = random.Random(seed)
    return " ".join(
        f"Open{(n := rng.randrange(8))} any{rng.randrange(8)} close{n}"
        for _ in range(num_pairs)
    )


TRAINING_ROWS = [
    *((n, generate_skip_gram_text(n)) for n in range(150)),
    (150, "É é x\x0by"),
    *edge_case_rows(long_words=12_000),
]


@pytest.fixture(scope="module")
def model(spark):
    return MaxentModel.fit(documents(spark, TRAINING_ROWS))


def test_counts_and_base_scores_are_exact(spark, model):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    rows = [(1, "OPEN1 never seen É"), *TRAINING_ROWS[-12:]]
    total = counts.total()
    actual = collect_rows(model.score(documents(spark, rows)))
    expected_counts = [
        (
            n,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
        )
        for n, text in rows
    ]
    expected_scores = [
        sum(
            log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in tokenize(x)
        )
        for _, x in rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected_counts)
    assert sorted(row[4] for row in actual) == pytest.approx(
        sorted(expected_scores), rel=1e-12
    )


def test_score_matches_sum_of_reference_softmax_log_probabilities(spark, model):
    text = f"{generate_skip_gram_text('scored', 5)} never seen"
    softmax = model.softmax
    tokens_by_count = sorted(
        collect_rows(model.tokens, "key", "count"),
        key=lambda token: (-token[1], token[0]),
    )
    leaf_by_key = {key: leaf for leaf, (key, _) in enumerate(tokens_by_count)}
    keys = [*split_words(pa.array([text])).hashes.view(np.int64).tolist(), maxent._END]
    choices, _ = model.vocabulary.choices(
        pa.array([[leaf_by_key.get(key, len(leaf_by_key)) for key in keys]]),
        model.features,
    )
    expected = 0
    for weight_rows, prior_index, outcome in zip(
        choices.rows.T, choices.priors, choices.outcomes
    ):
        unnormalized_probs = (
            np.exp(softmax.weights[weight_rows].sum(axis=0, dtype=float))
            * softmax.priors[prior_index]
        )
        expected += log10(unnormalized_probs[outcome] / unnormalized_probs.sum())
    assert len(choices) > 2 * len(keys)
    assert collect_rows(model.score(documents(spark, [(1, text)])), "score") == [
        (pytest.approx(expected, abs=1e-3),)
    ]


def test_learns_skip_gram_features(spark, model):
    held_out_text = generate_skip_gram_text("held out")
    rows = [(1, held_out_text), (2, held_out_text.replace("close1", "close2"))]
    (*_, base_score, score), (*_, corrupted_score) = collect_rows(
        model.score(documents(spark, rows))
    )
    assert score > 0.55 * base_score and corrupted_score < score - 5


def test_tokens_sharing_a_slot_have_distinct_context_features(model):
    sequences = pa.array([[leaf, 0] for leaf in range(3072, 5072)])
    choices, _ = replace(model.vocabulary, tree=Tree.of(5072)).choices(
        sequences, model.features
    )
    assert len(np.unique(choices.rows[:, 1 : 2 * len(sequences) : 2].T, axis=0)) == len(
        sequences
    )


def test_context_disambiguates_rare_tokens_in_same_slot(spark):
    common_rows = [
        (n, " ".join(f"common{word}" for word in range(3080))) for n in range(30)
    ]
    rare_rows = [(n, "north fjord south lagoon") for n in range(30, 54)]
    model = MaxentModel.fit(documents(spark, common_rows + rare_rows))
    texts = [
        "north fjord",
        "north lagoon",
        "north fjord south lagoon",
        "north fjord south fjord",
    ]
    scores = [
        score
        for *_, score in collect_rows(
            model.score(documents(spark, list(enumerate(texts))))
        )
    ]
    assert model.vocabulary.tree.starts[-2:].tolist() == [2912, 3086]
    assert scores[0] > scores[1] + 0.05 and scores[2] > scores[3] + 0.05


def test_outcome_probabilities_sum_to_one(model):
    sequences = pa.array([[3, 9, 1, leaf] for leaf in range(model.vocabulary.size)])
    choices, token_indices = model.vocabulary.choices(sequences, model.features)
    log_probs = np.bincount(token_indices, model.softmax.log10_probabilities(choices))
    assert model.vocabulary.tree.depths.any() and (
        10 ** log_probs[3::4]
    ).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("size", [1, 96, 97, 608, 609, 900_001, 10**11])
def test_each_leaf_has_unique_path_and_equal_share_of_slot_prior(size):
    tree = Tree.of(size)
    offsets = np.arange(min(size, 60_000))
    leaves = np.unique(
        np.concatenate(
            [
                offsets,
                size - 1 - offsets,
                np.random.default_rng(1).integers(0, size, 1000),
            ]
        )
    )
    priors = tree.priors(np.diff(tree.starts))
    levels = tree.levels(leaves)
    paths = np.zeros(len(leaves), np.int64)
    probabilities = np.ones(len(leaves))
    for depth, level in enumerate(levels):
        paths[level.tokens] += level.outcomes * WIDTH**depth
        probabilities[level.tokens] *= priors[level.priors, level.outcomes]
    assert (
        len(np.unique(paths)) == len(leaves)
        and np.allclose(probabilities * size, 1)
        and len(priors) < 80
    )


def test_averaging_phases_increase_with_tokens_per_task():
    config = TrainingConfig(tokens_per_task=1000)
    assert [
        config.phases(num_tokens, tasks=10) for num_tokens in (0, 20_000, 20_001, 10**6)
    ] == [2, 2, 3, 100]


def test_each_training_token_is_assigned_to_exactly_one_phase(spark, model):
    batches = collect_rows(
        model._dealt(select_texts(documents(spark, TRAINING_ROWS)), phases=3, tasks=2),
        "phase",
        "leaves",
    )
    leaves = np.concatenate([unpack(batch)[0].values for _, batch in batches])
    expected = model.vocabulary.counts_of(np.arange(model.vocabulary.size - 1))
    assert {phase for phase, _ in batches} == {0, 1, 2} and np.bincount(
        leaves
    ).tolist() == expected.tolist()


def test_weight_updates_match_reference_minibatch_sgd():
    rng = np.random.default_rng(1)
    features = FeatureConfig(class_rows=8, member_rows=16, further_rows=8)
    tree = Tree.of(4000)
    leaves = rng.integers(3000, 3200, 503)
    choices = features.choices(leaves, np.arange(3, 503), tree.levels(leaves[3:]))
    softmax = Softmax.untrained(tree.priors(rng.random(len(tree.depths))), features)
    update_counts = np.zeros(features.size, np.int64)
    softmax.weights[:] = expected = rng.normal(size=softmax.weights.shape)
    softmax.descend(choices, update_counts, learning_rate=0.3)

    for batch in map(
        choices.take,
        np.array_split(
            np.random.default_rng(len(choices)).permutation(len(choices)), 32
        ),
    ):
        unnormalized_probs = (
            np.exp(expected[batch.rows].sum(axis=0)) * softmax.priors[batch.priors]
        )
        errors = np.eye(WIDTH)[
            batch.outcomes
        ] - unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)
        np.add.at(
            expected,
            batch.rows,
            0.3 / np.sqrt(update_counts[batch.rows, None] + 16) * errors,
        )
    assert softmax.weights == pytest.approx(expected, abs=1e-4)


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    scores_df = MaxentModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    ((*counts, score),) = collect_rows(scores_df)
    assert counts == [1, 3, 0, 0, pytest.approx(0)] and score == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.maxent_scores(spark, medium_dir).filter("held_out")
    ((num_held_out, gain),) = collect_rows(
        held_out_df.selectExpr("count(*)", "sum(score - base_score) / sum(n_tokens)")
    )
    assert num_held_out > 150 and gain > 0.05
