from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES_BY_LANG,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm import language, queries
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.language import (
    LanguageModel,
    TrainingConfig,
    drop_rejected,
    identify_language,
)

# "ka" and "zh" share a label to simulate one language written in two scripts.
LABELS = {"ka": "two scripts", "zh": "two scripts", "lu": "lu"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 120, source_lang), LABELS[source_lang])
        for n in range(40)
        for source_lang in SYLLABLES_BY_LANG
    ]
    unusable_rows = [
        (1, None, "null text"),
        (2, "123", "no letter"),
        (3, "qqq www", None),
    ]
    return LanguageModel.fit(
        documents(spark, rows + unusable_rows), TrainingConfig(max_documents=60)
    )


def test_each_script_of_a_language_gets_separate_centroids(spark, model):
    rows = [
        (n, generate_text("unseen", 200, source_lang).upper())
        for n, source_lang in enumerate(LABELS)
    ]
    predictions = collect_rows(identify_language(documents(spark, rows), model))
    assert set(model.languages) == set(LABELS.values())
    assert [
        (lang, score > 0.85, rejected) for _, lang, score, rejected in predictions
    ] == [(lang, True, False) for lang in LABELS.values()]


def reference_ngram_counts(text):
    """Count the hashed character n-grams of a text using a non-vectorized reference implementation."""
    a, b, c, d, e, f = language._HASH_MULTIPLIERS.tolist()
    code_points = [ord(char) * char.isalpha() for char in f" {text.lower()}  "]
    trigrams = zip(code_points, code_points[1:], code_points[2:])
    ngram_hashes = [
        ngram_hash
        for x, y, z in trigrams
        for ngram_hash in (y * a, x * b + y * c, (x * d + y * e + z * f) * (y > 0))
    ]
    return Counter(
        feature
        for ngram_hash in ngram_hashes
        if (feature := ngram_hash % 2**32 * language._NUM_FEATURES >> 32)
    )


def test_idf_weights_and_predictions_match_brute_force(spark, model):
    training_texts = [
        generate_text(n, 120, source_lang)
        for n in range(40)
        for source_lang in SYLLABLES_BY_LANG
    ]
    doc_frequencies = Counter(
        feature for text in training_texts for feature in reference_ngram_counts(text)
    )
    idf = (
        np.log(
            (1 + len(training_texts))
            / (
                1
                + np.array([doc_frequencies[n] for n in range(language._NUM_FEATURES)])
            )
        )
        + 1
    )
    assert model.idf == pytest.approx(idf, rel=1e-5)

    texts = [
        f"{generate_text(n, n, a)}, {generate_text(-n, 9, b).upper()}."
        for n in (2, 40)
        for a in LABELS
        for b in LABELS
    ]
    for doc_id, lang, score, _ in collect_rows(
        identify_language(documents(spark, enumerate(texts)), model)
    ):
        vector = np.zeros(len(idf))
        for feature, count in reference_ngram_counts(texts[doc_id]).items():
            vector[feature] = (1 + np.log(count)) * idf[feature]
        similarities = model.centroids @ vector / np.linalg.norm(vector)
        assert (lang, score) == (
            model.languages[similarities.argmax()],
            pytest.approx(similarities.max(), abs=1e-5),
        )


def test_rejects_unknown_languages_but_keeps_short_texts(spark, model):
    accepted_rows = [(1, "kaki"), (2, generate_text(2, 3, "lu"))]
    rejected_rows = [
        (3, "ελληνικό κείμενο " * 20),
        (4, "jumpy fjords vex glyph dwarfs " * 20),
        (5, "12 + 34"),
        (6, None),
    ]
    docs = documents(spark, accepted_rows + rejected_rows)
    result = drop_rejected(docs, model)
    assert (
        result.columns == docs.columns
        and collect_rows(result, "doc_id", "text") == accepted_rows
    )


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions = collect_rows(
        identify_language(documents(spark, edge_case_rows()), model)
    )
    expected = [
        (doc_id, "two scripts" if (text or "").strip() else "und")
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(
        rejected == (lang == "und") == (score == 0)
        for _, lang, score, rejected in predictions
    )


def test_model_without_labeled_data_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert collect_rows(identify_language(docs, LanguageModel.fit(docs))) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]


def test_duplicates_do_not_dominate_training_sample_or_drop_centroids(spark):
    rows = [(n, generate_text(n, 20), f"copies {n}") for n in range(4)] * 1500
    rows += [
        (n, generate_text(n, 60, source_lang), "mixed")
        for n, source_lang in enumerate(SYLLABLES_BY_LANG)
    ] * 10
    model = LanguageModel.fit(documents(spark, rows), TrainingConfig(max_documents=3))
    assert set(model.languages) == {lang for _, _, lang in rows}
    assert all(
        score > 0.99
        for _, _, score, _ in collect_rows(
            identify_language(documents(spark, rows[-3:]), model)
        )
    )


def test_median_similarity_is_computed_over_all_rows_not_the_sample(spark):
    docs = documents(spark, [(n, generate_text(n, 600), "ka") for n in range(41)])
    model = LanguageModel.fit(docs, TrainingConfig(max_documents=1))
    scores = sorted(
        score for _, _, score, _ in collect_rows(identify_language(docs, model))
    )
    assert model.usual[0, -1] == pytest.approx(scores[20], abs=1e-3)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    held_out_df = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(read_corpus(spark, medium_dir), "doc_id")
    )
    outcomes = collect_rows(held_out_df.selectExpr("lang = lang_pred", "rejected"))
    assert len(outcomes) > 150 and outcomes.count((True, False)) > 0.97 * len(outcomes)
