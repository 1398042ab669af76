"""Jobs that run each corpus operator on the full tables in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    credentials,
    decontamination,
    language,
    neighbours,
    passages,
    pii,
    quality,
    similarity,
)
from tillhouse.llm.collocations import find_collocations
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.llm.manifest import LEAF_FIELDS, build_manifest, folded_root, leaf_digest
from tillhouse.llm.maxent import MaxentModel
from tillhouse.llm.sketch_dedup import LinkConfig, duplicate_components

TOKENIZER = "word_bpe_49k.json"
FOLDS = 5


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in every text with surrogates. If no ``key`` is given, derive one from the original corpus."""
    documents = read_corpus(spark, data_dir)
    return pii.pseudonymize(
        documents, key.encode() if key else pii.derive_key_from_corpus(documents)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode every text, returning its token count and digests of the token ids and decoded text."""
    return bpe.compute_digests(
        bpe.round_trip(
            read_corpus(spark, data_dir), bpe.Vocabulary.from_file(tokenizer)
        )
    ).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    contamination = decontamination.measure_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings of three basic kinds, plus all findings' ``spans``."""
    basic_kinds = ("assign", "access", "hex")
    strong_findings = F.filter(
        "findings",
        lambda finding: finding["strong"] & finding["kind"].isin(*basic_kinds),
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(strong_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return credentials.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, basic_kinds),
        F.sha2(serialize_findings(strong_findings), 256).alias("base_sha256"),
        serialize_findings(F.col("findings")).alias("spans"),
    )


def language_id(
    spark: SparkSession, data_dir: str, held_out_fold: int = 0
) -> DataFrame:
    """Predict the language of every document using a model trained with one of five folds held out."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(held_out_fold)
    predictions = language.identify_language(
        documents, language.LanguageModel.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def perplexity_quality(
    spark: SparkSession, data_dir: str, max_trusted: int | None = None
) -> DataFrame:
    """Rank documents by perplexity under a trigram model fit on trusted ones, optionally capped at ``max_trusted``."""
    documents = read_corpus(spark, data_dir)
    trusted = quality.sample_trusted_documents(
        documents, read_corpus(spark, data_dir, "labels"), max_trusted
    )
    return quality.classify_quality(documents, KneserNeyModel.fit(trusted))


def maxent_scores(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Compute the log probability of every document using a model trained with one of five folds held out."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(held_out_fold)
    scores = MaxentModel.fit(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles and a 0.8 threshold."""
    return similarity.near_duplicate_classes(read_corpus(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of fifty or more words that also occur in an earlier document."""
    return passages.remove_repeats(read_corpus(spark, data_dir))


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` neighbours by integer inner product of each vector whose id is divisible by ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize(F.col("embedding"), scale).alias("vector")
    )
    return neighbours.top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def sketch_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Assign each document to a connected component of near duplicates and flag the one to keep per component."""
    return duplicate_components(
        read_corpus(spark, data_dir), LinkConfig(shingle_words, percent)
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the top phrases per language, with counts of the phrase (a), its two parts (l, r) and all words (n)."""
    top_phrases = find_collocations(read_corpus(spark, data_dir)).filter(
        F.col("rank") <= per_language
    )
    return top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, tamper_one_in: int = 3
) -> DataFrame:
    """Build a Merkle manifest and verify each document against the root, lowercasing some to simulate tampering."""
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    presented_text = F.when(_in_fold(0, tamper_one_in), lowercased).otherwise(
        F.col("text")
    )
    presented_digest = leaf_digest(
        [presented_text if name == "text" else name for name in LEAF_FIELDS]
    )
    siblings = F.array_join(
        F.transform("witness", lambda step: F.concat(step["left"], step["right"])), ""
    )
    proofs = build_manifest(
        read_corpus(spark, data_dir), presented=presented_digest
    ).select(
        *("doc_id", "leaf", "subroot", "root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root("presented").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def _in_fold(fold: int, n_folds: int = FOLDS) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
