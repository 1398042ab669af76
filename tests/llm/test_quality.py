import re
from collections import Counter, defaultdict
from math import log10

import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.comparing import collect_rows
from tests.support.tables import frame
from tillhouse.llm import kneser_ney, ngram_counts, queries
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.llm.quality import classify_quality, sample_trusted_documents

TRUSTED_TEXTS = (
    [generate_text(n, 400).replace(" ka ", ", ") + "." for n in range(40)]
    + ["ki ku"] * 3
    + ["ra ri"] * 4
)


class ReferenceKneserNey:
    """Reference trigram model that follows the recursive definition of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[order - 1] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context)][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.following.items()
        }

    @staticmethod
    def trigrams(text):
        tokens = ["<s>", "<s>", *re.findall(r"\w+|[^\w\s]+", text or ""), "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.following[()]) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.following[context].get(word, 0),
            self.totals[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(
            log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.trigrams(text)
        )


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.fit(documents(spark, enumerate(TRUSTED_TEXTS)))


def test_scores_match_reference_model(spark, model):
    reference, rows = ReferenceKneserNey(TRUSTED_TEXTS), [
        (1, TRUSTED_TEXTS[0]),
        (2, "ki ku ### Unseen, ka"),
        *edge_case_rows(),
    ]
    assert sum(
        reference.probability(("ki", "ku"), word)
        for word in [*reference.following[()], "?"]
    ) == pytest.approx(1)
    actual = collect_rows(
        model.score(documents(spark, rows)), "doc_id", "n_tokens", "log10_probability"
    )
    expected = [
        (doc_id, len(reference.trigrams(text)), reference.score(text))
        for doc_id, text in rows
    ]
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    assert sorted(row[2] for row in actual) == pytest.approx(
        sorted(row[2] for row in expected), rel=1e-5
    )


def test_large_model_is_joined_in_chunks_and_matches_reference(
    spark, model, monkeypatch
):
    def join_spy(texts, table, original=kneser_ney.join_positions, **kwargs):
        chunk_sizes.append(table.count())
        return original(texts, table=table, **kwargs)

    chunk_sizes, rows = [], [
        *enumerate(TRUSTED_TEXTS),
        (1, TRUSTED_TEXTS[0]),
        (1, TRUSTED_TEXTS[1]),
        (2, "ki ku ### Unseen, ka"),
        (3, None),
    ]
    monkeypatch.setattr(ngram_counts, "CELL_TOKENS", 800)
    monkeypatch.setattr(kneser_ney, "join_positions", join_spy)
    reference = ReferenceKneserNey(TRUSTED_TEXTS)
    large_model = KneserNeyModel.fit(documents(spark, enumerate(TRUSTED_TEXTS)))
    actual = sorted(
        score
        for (score,) in collect_rows(
            large_model.score(documents(spark, rows)), "log10_probability"
        )
    )
    assert actual == pytest.approx(
        sorted(reference.score(text) for _, text in rows), rel=1e-5
    )
    assert (
        large_model.weights.count() == model.weights.count()
        and max(chunk_sizes) < sum(chunk_sizes) / 2
    )


def test_empty_training_set_scores_all_documents_equally(spark):
    docs_df = documents(spark, [(1, "ki ku"), (2, None)])
    actual = collect_rows(
        KneserNeyModel.fit(docs_df.limit(0)).score(docs_df),
        "doc_id",
        "n_tokens",
        "log10_probability",
    )
    assert actual == [(1, 3, 0), (2, 1, 0)]


def test_threshold_is_per_language_and_ties_are_classified_equally(spark, model):
    ka_rows = [(n, generate_text(f"new {n}", 200), "ka") for n in range(9)] + [
        (9, "### $$$ KA!! " * 30, "ka")
    ]
    zh_rows = [(10 + n, generate_text(0, 50, "zh"), "zh") for n in range(3)]
    rows = [*ka_rows, *zh_rows, (20, "ka ki", None), (21, None, "ka"), (22, " ", "ka")]
    actual = {
        row[0]: row[3:]
        for row in collect_rows(classify_quality(documents(spark, rows), model))
    }
    assert [doc_id for doc_id, (*_, keep) in actual.items() if not keep] == [9, 21, 22]
    assert actual[9][1:3] == (0.9, "tail") and actual[21] == (None, None, None, False)
    assert {actual[doc_id][1:3] for doc_id in (10, 11, 12, 20)} == {(0, "head")}


def test_trusted_sample_respects_limit_and_excludes_low_quality_and_toxic_documents(
    spark,
):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    docs_df = documents(spark, enumerate("abcdef"))
    labels = frame(spark, "doc_id bigint, quality int, toxic int", labels)
    assert collect_rows(sample_trusted_documents(docs_df, labels), "doc_id") == [
        (1,),
        (2,),
    ]
    assert sample_trusted_documents(docs_df, labels, 1).count() == 1


def test_job_separates_held_out_documents_by_quality_label(spark, medium_dir):
    result_df = queries.perplexity_quality(spark, medium_dir, max_trusted=100)
    confusion = Counter(
        collect_rows(
            result_df.join(read_corpus(spark, medium_dir, "labels"), "doc_id"),
            "quality",
            "keep",
        )
    )
    assert (
        confusion[1, False] < 0.02 * (confusion[1, True] - 100)
        and confusion[0, False] > confusion[0, True]
    )


def test_job_trains_on_all_trusted_documents(spark, model, tmp_path, monkeypatch):
    def fake_fit(trusted_df):
        training_sizes.append(trusted_df.count())
        return model

    training_sizes = []
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'ki ku' AS text", "'ka' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr(
        "doc_id", "int(doc_id >= 500) AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(KneserNeyModel, "fit", fake_fit)
    assert queries.perplexity_quality(
        spark, str(tmp_path)
    ).count() == 3000 and training_sizes == [2500]
