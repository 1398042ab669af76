"""Pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns. Each result is written to Parquet and read back,
so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import materialize_and_clean_up
from tillhouse.llm import bpe, credentials, decontamination, language, similarity
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.queries import TOKENIZER


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, contains no letters or is dissimilar to every language in the ``lang`` column.

    Texts are never truncated, and duplicate rows are kept or dropped together. Extra columns pass through regardless
    of their names. Empty input returns an empty DataFrame.
    """
    return language.drop_rejected(docs, language.LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates.

    Identical rows also count as duplicates, but rows with no words are always kept. Texts are never truncated. Extra
    columns pass through regardless of their names. Empty input returns an empty DataFrame.
    """
    return similarity.keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table in ``sf_dir``. Rows with no words are kept.

    Texts are never truncated, and duplicate rows are kept or dropped together. Extra columns pass through regardless
    of their names. Empty input returns an empty DataFrame.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their linked credential parts without dropping any rows.

    Null texts stay null, texts are never truncated, and duplicate rows are masked identically. Extra columns pass
    through regardless of their names. Empty input returns an empty DataFrame.
    """
    return credentials.mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, the token count, and digests of the ids and of the decoded text.

    A null text has no tokens. Texts are never truncated, and duplicate rows each produce an output row. Extra columns
    are dropped regardless of their names. Empty input returns an empty DataFrame.
    """
    return bpe.compute_digests(
        bpe.round_trip(docs, bpe.Vocabulary.from_file(TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table returns an empty DataFrame."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
