"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams. The examples of each language are
clustered with spherical k-means, so that different scripts or styles are not averaged into one centroid. Short texts
always have low cosine similarity, so the rejection threshold is relative to the median for texts of the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    map_slices,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    slice_batches,
    unpack_string_array,
)
from tillhouse.llm.corpus import select_texts, sanitize_text
from tillhouse.llm.workers import prepare_workers

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.4

_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
# Odd multipliers for the characters of unigrams, bigrams and trigrams.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51], np.uint32
)
# Text lengths, in letters, at which the median cosine similarity is measured. Other lengths are interpolated.
_CALIBRATION_LENGTHS = 4 ** np.arange(7)
_COSINE_BINS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. Centroids are fitted on at most ``max_documents`` distinct texts per language, sampled by hash."""

    max_documents: int = 1000
    centroids: int = 4
    iterations: int = 8
    max_languages: int = 256


@dataclass(frozen=True)
class SparseVectors:
    """Sparse feature vectors in CSR layout, with the letter count of each source text."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> SparseVectors:
        weights = (1 + np.log(self.weights)) * idf[self.features]
        norms = np.sqrt(row_sums(weights * weights, self.offsets)).astype(np.float32)
        return SparseVectors(
            self.features,
            weights / np.repeat(norms, np.diff(self.offsets)),
            self.offsets,
            self.letters,
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                row_sums(centroid[self.features] * self.weights, self.offsets)
                for centroid in centroids
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, each with its language and that language's median cosine (``usual``) at each calibration length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Fit on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Document frequencies and median cosines are computed from all rows; only the clustering uses the bounded sample.
        """
        prepare_workers(labelled_df.sparkSession)
        examples_df = labelled_df.select(
            "lang", sanitize_text(F.col("text")).alias("text")
        )
        examples_df = examples_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        distinct_df = materialize(
            examples_df.groupBy("lang", F.xxhash64("text").alias("text_key")).count()
        )
        lang_counts = distinct_df.groupBy("lang").agg(
            F.count("*").alias("texts"), F.sum("count").alias("rows")
        )
        lang_counts = lang_counts.limit(config.max_languages + 1).collect()
        if len(lang_counts) > config.max_languages:
            raise ValueError(
                f"There are more than {config.max_languages} languages; raise max_languages."
            )
        if not lang_counts:
            return cls(
                np.ones(_NUM_FEATURES, np.float32),
                np.empty((0, _NUM_FEATURES)),
                np.empty(0, object),
                np.empty(0),
            )

        idf = np.log(
            (1 + sum(row.rows for row in lang_counts))
            / (1 + _document_frequencies(examples_df))
        )
        idf = idf.astype(np.float32) + 1
        vectors_df = map_slices(
            _sample_per_language(
                examples_df,
                distinct_df,
                {row.lang: row.texts for row in lang_counts},
                config.max_documents,
            ),
            lambda batch: _vectorize_examples(batch, idf),
            "lang STRING, rank INT, features ARRAY<INT>, weights ARRAY<FLOAT>, letters BIGINT",
        )
        schema = "lang STRING, number BIGINT, centroid ARRAY<FLOAT>"
        fitted = vectors_df.groupBy("lang").applyInArrow(
            lambda table: _fit_language(table, config), schema
        )
        fitted = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("number", "ascending")]
        )
        centroids = np.stack(fitted["centroid"].to_numpy())
        languages = fitted["lang"].to_numpy()
        return cls(
            idf,
            centroids,
            languages,
            _compute_median_cosines(examples_df, idf, centroids, languages),
        )

    def predict(
        self, texts: pa.Array, min_relative_similarity: float
    ) -> pa.RecordBatch:
        vectors = count_ngrams(texts).tf_idf(self.idf)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = vectors.letters == 0
        if len(self.centroids):
            cosines = vectors.cosines(self.centroids)
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).clip(0, 1)
            languages = np.where(rejected, languages, self.languages[nearest])
            log_lengths = np.log(np.maximum(vectors.letters, 1))
            median_cosines = np.stack(
                [
                    np.interp(log_lengths, np.log(_CALIBRATION_LENGTHS), curve)
                    for curve in self.usual
                ],
                axis=1,
            )
            rejected |= (
                scores
                <= min_relative_similarity
                * median_cosines[np.arange(len(texts)), nearest]
            )
        return pa.record_batch(
            {
                "lang_pred": pa.array(languages, pa.string()),
                "score": scores,
                "rejected": rejected,
            }
        )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

    A text is rejected if its score is at most ``min_relative_similarity`` times the median for its language and
    length. Ties go to the language that sorts first. Null texts and texts without letters are labelled ``und`` and
    rejected. A model fitted on no examples labels every text ``und`` but rejects only null or letterless texts.

    Each input row produces one output row, even if its id is null or duplicated. Texts are never truncated, extra
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    prediction = _predict_language(
        documents.sparkSession, model, min_relative_similarity, F.col("text")
    )
    return (
        select_texts(documents)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_rejected(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Return the rows that ``identify_language`` does not reject, unchanged and without a shuffle."""
    return documents.filter(
        ~_predict_language(
            documents.sparkSession,
            model,
            min_relative_similarity,
            sanitize_text(F.col("text")),
        ).rejected
    )


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the lower-cased n-grams of one to three characters within each word, including word boundaries."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    lengths = pc.utf8_length(padded).to_numpy()
    codes = _letter_codes()[
        np.frombuffer(
            unpack_string_array(padded)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
    ]
    prev_codes = codes[:-2]
    curr_codes = codes[1:-1]
    next_codes = codes[2:]
    a, b, c, d, e, f = _HASH_MULTIPLIERS
    hashes = np.stack(
        [
            curr_codes * a,
            prev_codes * b + curr_codes * c,
            (prev_codes * d + curr_codes * e + next_codes * f) * (curr_codes > 0),
        ]
    )

    # Pack row and feature into one key so a single sort counts all texts. Feature 0 collects n-grams between words.
    row_bits = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    keys = np.sort(
        hashes >> (32 - _FEATURE_BITS) | np.repeat(row_bits[:-1], lengths)[1:-1],
        axis=None,
    )
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    counts = np.diff(key_offsets).astype(np.float32)
    is_in_word = keys % _NUM_FEATURES > 0
    keys = keys[is_in_word]
    letter_counts = row_sums(codes > 0, counts_to_offsets(lengths), np.int64)
    return SparseVectors(
        (keys % _NUM_FEATURES).astype(np.intp),
        counts[is_in_word],
        np.searchsorted(keys, row_bits),
        letter_counts,
    )


@cache
def _letter_codes() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return codes * np.char.isalpha(codes.view("U1"))


def _predict_language(
    spark: SparkSession,
    model: LanguageModel,
    min_relative_similarity: float,
    text: Column,
) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def nearest_language(texts: pa.Array) -> pa.Array:
        batches = slice_batches(pa.table({"text": texts}).to_batches())
        predictions = [
            broadcast_model.value.predict(batch["text"], min_relative_similarity)
            for batch in batches
        ]
        return pa.concat_batches(predictions).to_struct_array()

    return F.arrow_udf(
        nearest_language, "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    )(text)


def _document_frequencies(examples_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slice_batches(batches):
            totals += np.bincount(
                count_ngrams(batch["text"]).features, minlength=_NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts_df = examples_df.select("text").mapInArrow(
        count_partition, "feature BIGINT, documents BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), _NUM_FEATURES
    )


def _sample_per_language(
    examples_df: DataFrame,
    distinct_df: DataFrame,
    text_counts: dict[str, int],
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, by lowest hash. Only the sampled texts are shuffled."""
    fractions = F.map_from_arrays(
        F.lit(list(text_counts)),
        F.lit([(1.5 * limit + 32) / count for count in text_counts.values()]),
    )
    candidates_df = distinct_df.filter(
        F.col("text_key") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("text_key"))
    )
    sampled_keys_df = F.broadcast(ranked_df.filter(F.col("rank") <= limit))
    sampled_df = examples_df.withColumn("text_key", F.xxhash64("text")).join(
        sampled_keys_df, ["lang", "text_key"]
    )
    return sampled_df.select("lang", "rank", "text").distinct()


def _vectorize_examples(batch: pa.RecordBatch, idf: np.ndarray) -> dict:
    vectors = count_ngrams(batch["text"]).tf_idf(idf)
    return {
        "lang": batch["lang"],
        "rank": batch["rank"],
        "features": to_list_array(vectors.features.astype(np.int32), vectors.offsets),
        "weights": to_list_array(vectors.weights, vectors.offsets),
        "letters": vectors.letters,
    }


def _fit_language(table: pa.Table, config: TrainingConfig) -> pa.Table:
    table = table.sort_by("rank")
    (features, offsets), (weights, _) = unpack_list_array(
        table["features"]
    ), unpack_list_array(table["weights"])
    vectors = SparseVectors(
        features.to_numpy().astype(np.intp),
        weights.to_numpy(),
        offsets,
        table["letters"].to_numpy(),
    )
    centroids = _spherical_k_means(vectors, config)
    num_centroids = len(centroids)
    return pa.table(
        {
            "lang": table["lang"][:num_centroids],
            "number": range(num_centroids),
            "centroid": list(centroids),
        }
    )


def _compute_median_cosines(
    examples_df: DataFrame,
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: np.ndarray,
) -> np.ndarray:
    """Return, per centroid, its language's median cosine at each calibration length, from a histogram of all examples."""
    broadcast_centroids = examples_df.sparkSession.sparkContext.broadcast(
        {lang: centroids[languages == lang] for lang in languages}
    )

    def bin_cosines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                vectors = count_ngrams(_with_excerpts(texts)).tf_idf(idf)
                has_letters = vectors.letters > 0
                cosines = vectors.cosines(broadcast_centroids.value[lang.as_py()]).max(
                    axis=1
                )[has_letters]
                length_bins = np.abs(
                    np.log(vectors.letters[has_letters, None] / _CALIBRATION_LENGTHS)
                ).argmin(axis=1)
                cosine_bins = np.rint(cosines * _COSINE_BINS).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(length_bins)),
                        "band": length_bins,
                        "step": cosine_bins,
                    }
                )

    histogram = examples_df.mapInArrow(
        bin_cosines, "lang STRING, band BIGINT, step BIGINT"
    ).groupBy("lang", "band", "step")
    median = F.percentile("step", 0.5, F.col("count")) / _COSINE_BINS
    medians = sorted(histogram.count().groupBy("lang", "band").agg(median).collect())
    broadcast_centroids.unpersist()

    def interpolate_medians(lang: str) -> np.ndarray:
        points = [
            (length_bin, cosine)
            for row_lang, length_bin, cosine in medians
            if row_lang == lang
        ]
        return np.interp(np.arange(len(_CALIBRATION_LENGTHS)), *zip(*points))

    return np.stack([interpolate_medians(lang) for lang in languages])


def _with_excerpts(texts: pa.Array) -> pa.Array:
    """Return the full texts plus a centred excerpt at each shorter calibration length, to measure cosine by length."""
    full_texts = texts.to_pylist()
    spans = (
        (text, (len(text) - size) // 2, size)
        for text in full_texts
        for size in _CALIBRATION_LENGTHS.tolist()
        if size < len(text)
    )
    return pa.array(
        full_texts + [text[start : start + size] for text, start, size in spans]
    )


def _spherical_k_means(vectors: SparseVectors, config: TrainingConfig) -> np.ndarray:
    """Return unit-length centroids. Small outlier clusters are dropped so that noise does not get its own centroid."""
    row_indices = offsets_to_row_indices(vectors.offsets)
    num_vectors = len(vectors.letters)
    clusters = np.arange(num_vectors) % config.centroids
    for _ in range(config.iterations):
        flat_indices = clusters[row_indices] * _NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.weights, config.centroids * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
        sums = sums[
            np.bincount(clusters, minlength=config.centroids)
            >= num_vectors / (4 * config.centroids)
        ]
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        ).astype(np.float32)
        clusters = vectors.cosines(centroids).argmax(axis=1)
    return centroids
