"""Helpers for reading corpus tables and joining per-document findings back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.prefilter import IdPrefilter, is_worth_prefiltering
from tillhouse.operators.unions import union_all
from tillhouse.sources.tables import table_path

# The text hash distinguishes rows with null or duplicate IDs.
DOCUMENT_KEY = ("doc_id", "text_key")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``embeddings`` table with all the columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(text: Column) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_columns`` and the sanitized ``text``, dropping the rest to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"),
        *extra_columns,
        sanitize_text(F.col("text")).alias("text"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the sanitized ``text``."""
    return select_texts(documents, F.xxhash64("text").alias("text_key"))


def join_findings(
    keyed: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Left- or inner-join ``findings``, which must have one row per ``DOCUMENT_KEY``.

    The findings are materialized first so that a small result can be broadcast without shuffling any text. For a large
    result, a prefilter limits the shuffle to the texts that may match.
    """
    materialized = materialize(findings)
    if not is_worth_prefiltering(materialized):
        return lookup(keyed, broadcast_if_small(materialized), DOCUMENT_KEY, how)
    prefilter = IdPrefilter(materialized, "text_key")
    joined = lookup(prefilter.near(keyed), materialized, DOCUMENT_KEY, how)
    return union_all([joined, prefilter.far(keyed)]) if how == "left" else joined


def join_documents(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join materialized ``findings`` to ``documents`` on ``DOCUMENT_KEY``, without adding a key column to the input."""
    same_id = documents["doc_id"].cast("long").eqNullSafe(findings["doc_id"])
    same_text = F.xxhash64(documents["text"]) == findings["text_key"]
    return documents.join(broadcast_if_small(findings), same_id & same_text, how)


def get_qualified_columns(documents: DataFrame) -> dict[str, Column]:
    """Map each column name to a column reference that stays unambiguous after a join."""
    return {
        name: documents["`" + name.replace("`", "``") + "`"]
        for name in documents.columns
    }
