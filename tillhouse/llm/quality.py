"""Quality filtering that ranks documents within each language by perplexity under a model of trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize_and_clean_up
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.operators.joins import lookup, materialize_for_join

KEEP_QUANTILE = 0.9

# Bin perplexities at about 0.25% resolution so that quantiles can be computed from a histogram of bounded size.
_BINS_PER_DECADE = 1000


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return documents labelled good and not toxic; for trial runs, sample up to ``max_documents`` ids by hash."""
    trusted_ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1 AND doc_id IS NOT NULL")
        .select("doc_id")
        .distinct()
    )
    if max_documents is not None:
        trusted_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    return documents.join(materialize_for_join(trusted_ids), "doc_id", "left_semi")


def classify_quality(
    documents: DataFrame, model: KneserNeyModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Compute each document's ``perplexity`` and ``quantile``, the fraction of same-language documents scoring lower.

    ``bucket`` is the tercile, and ``keep`` is true if the quantile is below ``keep_quantile``. Ties share a quantile,
    so they are kept or dropped together. Documents with a null ``lang`` are ranked as one group. Text that is null or
    has no tokens gets a null perplexity and is not kept. Returns one row per input row, even for null or duplicate ids.
    Texts are never truncated, extra columns are ignored regardless of name, and empty input returns no rows.
    """
    scores = materialize_and_clean_up(
        documents.sparkSession, lambda: model.score(documents)
    )
    log_perplexity = F.when(
        F.col("n_tokens") > 1, F.expr("-log10_probability / n_tokens")
    )
    scores = scores.withColumns(
        {
            "perplexity": F.pow(10.0, log_perplexity),
            "bin": F.floor(log_perplexity * _BINS_PER_DECADE),
        }
    )

    lang_window = Window.partitionBy("lang")
    histogram = scores.filter("bin IS NOT NULL").groupBy("lang", "bin").count()
    quantile = (
        F.sum("count").over(lang_window.orderBy("bin")) - F.col("count")
    ) / F.sum("count").over(lang_window)
    return lookup(
        scores,
        histogram.select("lang", "bin", quantile.alias("quantile")),
        ["lang", "bin"],
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "quantile",
        F.get(
            F.lit(["head", "middle", "tail"]),
            F.floor(3 * F.col("quantile")).cast("int"),
        ).alias("bucket"),
        F.coalesce(F.col("quantile") < keep_quantile, F.lit(False)).alias("keep"),
    )
