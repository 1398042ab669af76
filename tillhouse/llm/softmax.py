"""Training and scoring for a hashed maximum-entropy model with a class-factored softmax (Mikolov et al., 2011).

Each token is a short path of decisions in a class tree. Each decision is predicted by a softmax over ``WIDTH``
outcomes, whose logits are a log prior plus one weight row per feature. With zero weights, the model equals the prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

from tillhouse.llm.outcomes import WIDTH, TreeLevel

# Decisions per batch, chosen so that the working arrays fit in a single core's cache.
_BATCH_SIZE = 1024
_MAX_LOGIT = 20
_ROW_DTYPE = np.dtype(f"V{4 * WIDTH}")
_PAIRS = np.arange(WIDTH // 2)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings.

    Each of the ``templates`` lists the backward offsets of a feature's context words: (1, 2) is a trigram and (2,) a
    skip-gram. Each template hashes into its own weight rows: ``class_rows`` for the class decision, ``member_rows`` for
    the member decision, and ``further_rows`` for all deeper decisions.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    class_rows: int = 2**14
    member_rows: int = 2**15
    further_rows: int = 2**15

    @property
    def reach(self) -> int:
        return max(map(max, self.templates))

    @property
    def size(self) -> int:
        return len(self.templates) * (
            self.class_rows + self.member_rows + self.further_rows
        )

    def choices(
        self, tokens: np.ndarray, positions: np.ndarray, levels: list[TreeLevel]
    ) -> DecisionBatch:
        """Build the decisions and hashed features for ``tokens`` at ``positions``, concatenated level by level."""
        lagged = {
            lag: tokens[positions - lag].astype(np.uint32)
            for lag in range(1, self.reach + 1)
        }
        token_indices, nodes, priors, outcomes = (
            np.concatenate(
                [getattr(level, name) for level in levels],
                dtype=np.uint32,
                casting="unsafe",
            )
            for name in ("tokens", "nodes", "priors", "outcomes")
        )
        rows = np.empty((len(self.templates), len(outcomes)), np.int32)
        for i, template in enumerate(self.templates):
            context = reduce(
                lambda acc, word: _mix_bits(acc) + word,
                (lagged[lag] for lag in template),
            )
            node_hashes = _mix_bits(
                _mix_bits(context).take(token_indices[len(context) :])
                + nodes[len(context) :]
            )
            classes, members, deeper = np.split(
                rows[i], [len(context), 2 * len(context)]
            )
            classes[:] = _fast_mod(context, self.class_rows)
            members[:] = (
                _fast_mod(node_hashes[: len(context)], self.member_rows)
                + self.class_rows
            )
            deeper[:] = (
                _fast_mod(node_hashes[len(context) :], self.further_rows)
                + self.class_rows
                + self.member_rows
            )
            rows[i] += i * self.size // len(self.templates)
        return DecisionBatch(rows, priors, outcomes)


@dataclass(frozen=True)
class DecisionBatch:
    """A sparse batch of softmax decisions, each with a weight row per template, a prior row and a true outcome."""

    rows: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray

    def __len__(self) -> int:
        return len(self.outcomes)

    def __getitem__(self, index: slice) -> DecisionBatch:
        return DecisionBatch(
            self.rows[:, index], self.priors[index], self.outcomes[index]
        )

    @property
    def outcome_cells(self) -> np.ndarray:
        """The flat indices of the true outcomes in an array with one row per decision."""
        return np.arange(0, len(self) * WIDTH, WIDTH) + self.outcomes

    def take(self, indices: np.ndarray) -> DecisionBatch:
        return DecisionBatch(
            self.rows.take(indices, axis=1),
            self.priors[indices],
            self.outcomes[indices],
        )


@dataclass(frozen=True)
class Softmax:
    """A softmax model with one distribution per node type in ``priors`` and one ``weights`` row per hashed feature."""

    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, features: FeatureConfig) -> Softmax:
        return cls(
            priors.astype(np.float32), np.zeros((features.size, WIDTH), np.float32)
        )

    def log10_probabilities(self, decisions: DecisionBatch) -> np.ndarray:
        probabilities = np.empty(len(decisions))
        buffers = np.empty((2, _BATCH_SIZE, WIDTH), np.float32)
        for start in range(0, len(decisions), _BATCH_SIZE):
            batch = decisions[start : start + _BATCH_SIZE]
            scores, scratch = buffers[:, : len(batch)]
            self.weights.take(batch.rows[0], axis=0, out=scores, mode="clip")
            for rows in batch.rows[1:]:
                scores += self.weights.take(rows, axis=0, out=scratch, mode="clip")
            totals = self._logits_to_odds(batch, scores, scratch)
            probabilities[start : start + _BATCH_SIZE] = (
                scores.take(batch.outcome_cells) / totals
            )
        return np.log10(probabilities)

    def descend(
        self, decisions: DecisionBatch, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run SGD over shuffled minibatches. Each row's step size decays with its entry in ``update_counts``.

        During the pass, each weight row is divided by its step size, so a decision's gradient can be added to all of
        its rows without scaling.
        """
        update_counts += np.bincount(
            decisions.rows.ravel(), minlength=len(update_counts)
        )
        step_sizes = (-learning_rate / np.sqrt(update_counts + 16)).astype(np.float32)
        order = np.random.default_rng(len(decisions)).permutation(len(decisions))
        batches = np.array_split(order, max(len(order) // _BATCH_SIZE, 32))
        buffers = np.empty((2, len(batches[0]), WIDTH), np.float32)
        gather_buffer = np.empty(
            (len(decisions.rows) * len(batches[0]), WIDTH), np.float32
        )

        np.divide(self.weights, step_sizes[:, None], out=self.weights)
        for batch in map(decisions.take, batches):
            rows, (gradients, scratch) = (
                batch.rows.ravel().astype(np.intp),
                buffers[:, : len(batch)],
            )
            batch_weights = self.weights.take(
                rows, axis=0, out=gather_buffer[: len(rows)], mode="clip"
            )
            by_template = batch_weights.reshape(*batch.rows.shape, WIDTH)
            scores = np.einsum(
                "tij,ti->ij", by_template, step_sizes.take(batch.rows), out=scratch
            )
            np.einsum(
                "ij,i->ij",
                scores,
                1 / self._logits_to_odds(batch, scores, gradients),
                out=gradients,
            )
            gradients.ravel()[batch.outcome_cells] -= 1
            by_template += gradients
            self._write_back(rows, batch_weights, gradients)
        np.multiply(self.weights, step_sizes[:, None], out=self.weights)

    def _logits_to_odds(
        self, batch: DecisionBatch, scores: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Convert summed weights to unnormalised probabilities in place, and return each decision's total."""
        if max(scores.max(initial=0), -scores.min(initial=0)) > _MAX_LOGIT:
            scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores)
        np.exp(scores, out=scores)
        scores *= self.priors.take(batch.priors, axis=0, out=scratch, mode="clip")
        return np.einsum("ij->i", scores)

    def _write_back(
        self, rows: np.ndarray, updated_weights: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Store ``updated_weights`` with the same result as ``np.add.at``, but several times faster.

        Each row is written as a single element, so the last write wins for duplicate indices. Only the gradients that
        were overwritten this way need a scatter-add, which handles two weights at a time.
        """
        self.weights.view(_ROW_DTYPE).ravel()[rows] = updated_weights.view(
            _ROW_DTYPE
        ).ravel()

        positions = np.arange(len(rows), dtype=np.int32)
        last_position = np.empty(len(self.weights), np.int32)
        last_position.put(rows, positions, mode="clip")
        overwritten = np.flatnonzero(last_position.take(rows) != positions)
        pair_indices = (rows[overwritten, None] * len(_PAIRS) + _PAIRS).ravel()
        lost_gradients = gradients.take(overwritten, axis=0, mode="wrap")
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            pair_indices,
            lost_gradients.view(np.complex64).ravel(),
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values + 1) * np.uint32(0x9E3779B1)
    return values ^ values >> 15


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` using floor division, which NumPy vectorises."""
    return values - values // modulus * modulus
