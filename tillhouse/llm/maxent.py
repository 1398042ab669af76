"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

All training tokens are counted and ranked in a sharded table, and each token's rank determines its leaf in the
hierarchical softmax tree. The weights are trained in a single pass over the training text by iterative parameter mixing
(McDonald, Hall and Mann, 2010): each task runs gradient descent on its partition of the documents, and the weight
updates are periodically averaged through a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
    scratch_scope,
)
from tillhouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    map_slices,
    counts_to_offsets,
    split_by_size,
    ranges,
    row_sums,
    slice_batches,
    unpack_string_array,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.outcomes import WIDTH, Tree
from tillhouse.llm.packing import pack, unpack
from tillhouse.llm.sharding import JoinedBatch, NumberShard, join_positions
from tillhouse.llm.softmax import DecisionBatch, FeatureConfig, Softmax
from tillhouse.llm.words import split_words
from tillhouse.operators.ranking import with_rank

SMOOTHING = 0.5

_BEGIN, _END = -1, 2
_ROWS_PER_MESSAGE = 1024
# Approximate token count of the minibatches distributed to tasks. A minibatch contains only whole documents.
_MINIBATCH_TOKENS = 2**11
# With fewer tokens than this, tasks would learn too little for their averaged updates to be useful.
_MIN_TASK_TOKENS = 2**17
_SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each phase trains on up to ``tokens_per_task`` tokens per core, then averages the updates."""

    features: FeatureConfig = FeatureConfig()
    learning_rate: float = 0.3
    min_phases: int = 2
    tokens_per_task: int = 2**23

    def __post_init__(self) -> None:
        if min(self.learning_rate, self.min_phases, self.tokens_per_task) <= 0:
            raise ValueError(
                "The learning rate, the phases and the tokens per task must be above 0."
            )

    def phases(self, n_tokens: int, tasks: int) -> int:
        return max(self.min_phases, -(-n_tokens // (tasks * self.tokens_per_task)))


@dataclass(frozen=True)
class Vocabulary:
    """Tokens grouped by frequency: leaves ``starts[i]:starts[i + 1]`` of ``tree`` were each seen ``counts[i]`` times.

    The last leaf represents any out-of-vocabulary token, so the model is a distribution over all texts. A corpus of N
    tokens has fewer than sqrt(2N) distinct counts.
    """

    counts: np.ndarray
    starts: np.ndarray
    tree: Tree

    @classmethod
    def of(cls, tokens: DataFrame) -> Vocabulary:
        histogram = (
            tokens.groupBy("count")
            .agg(F.count("*").alias("size"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        starts = counts_to_offsets(np.append(histogram["size"].to_numpy(), 1))
        return cls(
            np.append(histogram["count"].to_numpy(), 0), starts, Tree.of(starts[-1])
        )

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    @property
    def total(self) -> int:
        return int(self.counts @ np.diff(self.starts))

    def priors(self) -> np.ndarray:
        cumulative_mass = (
            counts_to_offsets(self.counts * np.diff(self.starts))
            + SMOOTHING * self.starts
        )
        return self.tree.priors(
            np.diff(np.interp(self.tree.starts, self.starts, cumulative_mass))
        )

    def leaves(self, ranked: JoinedBatch) -> pa.ListArray:
        """Map the tokens of each text to leaves. Ranks start at 1; out-of-vocabulary tokens have rank 0."""
        return to_list_array(
            (ranked.values.to_numpy()[ranked.slots] - 1) % self.size, ranked.offsets
        )

    def counts_of(self, leaves: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, leaves, "right") - 1]

    def choices(
        self, texts: pa.ListArray, features: FeatureConfig
    ) -> tuple[DecisionBatch, np.ndarray]:
        """Return the tree decisions that predict the leaves in ``texts``, and the token index of each decision."""
        leaves, offsets = unpack_list_array(texts)
        leaves = leaves.to_numpy()
        lengths = np.diff(offsets)
        padded_offsets = counts_to_offsets(lengths + features.reach)
        tokens = np.full(padded_offsets[-1], _BEGIN)
        target_positions = ranges(padded_offsets[:-1] + features.reach, lengths)
        tokens[target_positions], levels = leaves, self.tree.levels(leaves)
        return features.choices(tokens, target_positions, levels), np.concatenate(
            [level.tokens for level in levels]
        )


@dataclass(frozen=True)
class MaxentModel:
    """A maximum-entropy language model. ``tokens`` has each distinct training token's ``key``, ``count`` and ``rank``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end-of-text token is appended to each text.
    """

    tokens: DataFrame
    vocabulary: Vocabulary
    features: FeatureConfig
    softmax: Softmax

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> MaxentModel:
        """Train on every row, including duplicates. A null text contributes only its end-of-text token.

        Token counts are exact, and ties in rank are broken by key. The weights also depend slightly on how the rows
        are partitioned.
        """
        spark = documents.sparkSession
        texts = select_texts(documents)
        tokens = materialize_and_clean_up(spark, lambda: _rank_tokens(texts))
        vocabulary = Vocabulary.of(tokens)
        model = cls(
            tokens,
            vocabulary,
            config.features,
            Softmax.untrained(vocabulary.priors(), config.features),
        )

        tasks = min(
            spark.sparkContext.defaultParallelism,
            vocabulary.total // _MIN_TASK_TOKENS + 1,
        )
        phases = config.phases(vocabulary.total, tasks)
        with scratch_scope(spark):
            minibatches = model._dealt(texts, phases, tasks)
            for phase in range(phases):
                phase_minibatches = minibatches.filter(
                    F.col("phase") == phase
                ).coalesce(tasks)
                model = model._trained(
                    phase_minibatches, config.learning_rate / (phase + 1)
                )
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's log10 probability under the model (``score``) and unigram counts (``base_score``).

        ``n_tokens`` includes the end-of-text token, ``n_known`` counts the tokens seen in training, and
        ``train_tokens`` is the size of the training text. Each input row produces one output row, even if its id is
        null or duplicated. A null text is scored as an empty one. A model trained on no text knows only the
        out-of-vocabulary token and scores 0. Texts are never truncated, extra columns are ignored whatever their
        names, and an empty input returns no rows.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.features, self.softmax)
        )

        def predict(ranked: JoinedBatch) -> dict:
            vocabulary, features, softmax = broadcast_model.value
            leaves = vocabulary.leaves(ranked)
            n_tokens = np.diff(ranked.offsets)
            decisions, token_indices = vocabulary.choices(leaves, features)
            counts = vocabulary.counts_of(leaves.values.to_numpy())
            unigram_log_probs = np.log10(
                (counts + SMOOTHING) / (vocabulary.total + SMOOTHING * vocabulary.size)
            )
            return {
                "doc_id": ranked.rows["doc_id"],
                "n_tokens": n_tokens,
                "n_known": row_sums(counts > 0, ranked.offsets, np.int64),
                "train_tokens": np.full(len(n_tokens), vocabulary.total),
                "base_score": row_sums(unigram_log_probs, ranked.offsets),
                "score": row_sums(
                    np.bincount(token_indices, softmax.log10_probabilities(decisions)),
                    ranked.offsets,
                ),
            }

        return self._with_ranks(select_texts(documents), predict, _SCORES_SCHEMA)

    def _with_ranks(
        self,
        texts: DataFrame,
        process_batch: Callable[[JoinedBatch], dict],
        schema: str,
    ) -> DataFrame:
        ranks = self.tokens.select("key", F.col("rank").alias("value"))
        return join_positions(
            texts,
            _tokenize_batches,
            lambda: NumberShard(pa.int64()),
            process_batch,
            schema,
            ranks,
        )

    def _dealt(self, texts: DataFrame, phases: int, tasks: int) -> DataFrame:
        """Write the texts as minibatches of packed ``leaves``, in evenly sized files: one per task per ``phase``."""
        vocabulary = self.vocabulary
        path = new_scratch_path(texts.sparkSession, "lots")

        def pack_minibatches(ranked: JoinedBatch) -> dict:
            leaves = vocabulary.leaves(ranked)
            return {
                "leaves": [
                    pack(leaves[chunk])
                    for chunk in split_by_size(
                        np.diff(ranked.offsets), _MINIBATCH_TOKENS
                    )
                ]
            }

        minibatches = self._with_ranks(
            texts, pack_minibatches, "leaves BINARY"
        ).repartition(phases * tasks)
        minibatches = minibatches.withColumn("phase", F.spark_partition_id() % phases)
        minibatches.write.partitionBy("phase").parquet(path)
        return texts.sparkSession.read.schema(minibatches.schema).parquet(path)

    def _trained(self, minibatches: DataFrame, learning_rate: float) -> MaxentModel:
        """Run one training phase. Updates to each weight row are averaged, weighted by how often each task used it."""
        broadcast_model = minibatches.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.features, self.softmax)
        )

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, features, initial_softmax = broadcast_model.value
            local_softmax = replace(
                initial_softmax, weights=initial_softmax.weights.copy()
            )
            usage_counts = np.zeros(features.size, np.int64)
            for batch in slice_batches(batches, "leaves"):
                leaves = pa.concat_arrays(
                    [unpack(minibatch)[0] for minibatch in batch["leaves"].to_pylist()]
                )
                local_softmax.descend(
                    vocabulary.choices(leaves, features)[0], usage_counts, learning_rate
                )
            if usage_counts.any():
                deltas = (local_softmax.weights - initial_softmax.weights).astype(
                    np.float16
                )
                chunk_starts = range(0, features.size, _ROWS_PER_MESSAGE)
                usage_chunks, delta_chunks = (
                    [
                        rows[start : start + _ROWS_PER_MESSAGE].tobytes()
                        for start in chunk_starts
                    ]
                    for rows in (usage_counts.astype(np.float32), deltas)
                )
                yield pa.record_batch(
                    {
                        "first": chunk_starts,
                        "uses": usage_chunks,
                        "change": delta_chunks,
                    }
                )

        updates = minibatches.select("leaves").mapInArrow(
            train_partition, "first BIGINT, uses BINARY, change BINARY"
        )
        weights = self.softmax.weights.copy()
        for start, delta in (
            updates.groupBy("first")
            .applyInArrow(_average_updates, "first BIGINT, change BINARY")
            .collect()
        ):
            weights[start : start + _ROWS_PER_MESSAGE] += np.frombuffer(
                delta, np.float16
            ).reshape(-1, WIDTH)
        broadcast_model.unpersist()
        return replace(self, softmax=replace(self.softmax, weights=weights))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = split_words(texts).padded([], [_END])
    return keys.view(np.int64), offsets


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keys": to_list_array(*_tokenize(batch["text"])),
            }
        )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    return dict(
        zip(
            ("key", "count"), np.unique(_tokenize(batch["text"])[0], return_counts=True)
        )
    )


def _rank_tokens(texts: DataFrame) -> DataFrame:
    partial_counts = map_slices(texts, _count_tokens, "key BIGINT, count BIGINT")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    return with_rank(counts, [F.desc("count"), "key"], "rank")


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a streaming, usage-weighted average of all tasks' updates to one range of weight rows."""
    weighted_sum = total_usage = 0.0
    for batch in slice_batches(batches, "change"):
        usage_counts = (
            unpack_string_array(batch["uses"])[0]
            .view(np.float32)
            .reshape(len(batch), -1, 1)
        )
        weighted_sum += (
            usage_counts
            * unpack_string_array(batch["change"])[0]
            .view(np.float16)
            .reshape(len(batch), -1, WIDTH)
        ).sum(axis=0)
        total_usage += usage_counts.sum(axis=0)
    mean = (weighted_sum / np.maximum(total_usage, 1)).astype(np.float16)
    yield pa.record_batch({"first": batch["first"][:1], "change": [mean.tobytes()]})
