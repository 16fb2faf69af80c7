"""A factorization machine for binary classification over sparse feature sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innpick.llm.scores import sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam, with a learning rate that decays to 0 over ``n_steps``.

    ``dropout`` randomly masks features, so one that always co-occurs with a stronger feature still
    learns its own weight. Weights have an L1 penalty, relaxed once a feature's evidence exceeds
    ``chance_evidence``; factors have an L2 penalty. Both scale with 1 / sqrt(row count).
    """

    n_factors: int = 8
    n_steps: int = 1000
    batch_rows: int = 256
    learning_rate: float = 0.1
    dropout: float = 0.3
    weight_penalty: float = 0.001
    factor_penalty: float = 0.15
    chance_evidence: float = 8.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models a row's logit as the sum of a bias, feature weights and pairwise factor interactions.

    The interaction term is divided by sqrt(feature count) to avoid a bias towards long rows.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: pa.ListArray,
        labels: np.ndarray,
        evidence: np.ndarray,
        training: TrainingConfig,
    ) -> FactorizationMachine:
        """Minimise the logistic loss. Each row lists distinct feature indices into ``evidence``."""
        rng = np.random.default_rng(training.seed)
        model = cls(
            np.log([(labels.sum() + 1) / ((~labels).sum() + 1)]),
            np.zeros(len(evidence), np.float32),
            rng.normal(0, 0.05, (len(evidence), training.n_factors)).astype(np.float32),
        )
        is_unseen = np.bincount(rows.flatten().to_numpy(), minlength=len(evidence)) == 0
        model.factors[is_unseen] = 0
        if len(rows):
            model._descend(rows, labels, evidence, training, rng)
        return model

    def logits(self, rows: pa.ListArray) -> np.ndarray:
        """Return the log odds of label 1 for each row, independently of the other rows."""
        row_indices, features = _to_coo_indices(rows)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[features], len(rows))

        interactions = sum(sum_by_row(f) ** 2 for f in self.factors.T) - sum_by_row(
            (self.factors**2).sum(axis=1)
        )
        return (
            self.bias
            + sum_by_row(self.weights)
            + interactions / 2 * _interaction_scale(row_indices, len(rows))
        )

    def _descend(
        self,
        rows: pa.ListArray,
        labels: np.ndarray,
        evidence: np.ndarray,
        training: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        confidence = (
            0.05 + 0.95 * (evidence / (evidence + training.chance_evidence)) ** 2
        )
        l1 = training.weight_penalty / np.sqrt(len(rows)) / confidence
        l2 = training.factor_penalty / np.sqrt(len(rows))
        weights, factors = self.weights, self.factors
        optimizers = [
            _AdamOptimizer(self.bias),
            _AdamOptimizer(weights),
            _AdamOptimizer(factors),
        ]
        for step in range(training.n_steps):
            batch = rng.integers(len(rows), size=training.batch_rows)
            row_indices, features = _to_coo_indices(rows.take(batch))
            keep_mask = rng.random(len(features)) >= training.dropout
            gradients = self._gradients(
                row_indices[keep_mask], features[keep_mask], labels[batch]
            )
            lr = training.learning_rate * (1 - step / training.n_steps)
            _, weight_rates, factor_rates = (
                opt.step(g, lr) for opt, g in zip(optimizers, gradients)
            )
            weights -= np.clip(weights, -weight_rates * l1, weight_rates * l1)
            factors /= 1 + factor_rates * l2

    def _gradients(
        self, row_indices: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bias, weight and factor gradients. ``row_indices`` must be ascending."""
        counts, features = np.bincount(
            row_indices, minlength=len(labels)
        ), features.astype(np.intp)
        row_offsets = (np.cumsum(counts) - counts)[counts > 0]

        def sum_by_row(feature_values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(labels))
            sums[counts > 0] = np.add.reduceat(
                feature_values.take(features), row_offsets
            )
            return sums

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                features, np.repeat(row_values, counts), len(self.weights)
            )
            return sums.astype(np.float32)

        scale = _interaction_scale(row_indices, len(labels))
        factor_sums = [sum_by_row(factor) for factor in self.factors.T]
        squared_norms = np.einsum("ij,ij->i", self.factors, self.factors)
        interactions = sum(x**2 for x in factor_sums) - sum_by_row(squared_norms)
        logits = self.bias + sum_by_row(self.weights) + interactions / 2 * scale
        errors = (sigmoid(logits) - labels) / len(labels)
        factor_gradients = self.factors * sum_by_feature(-errors * scale)[:, None]
        for i, sums in enumerate(factor_sums):
            factor_gradients[:, i] += sum_by_feature(sums * errors * scale)
        return errors.sum(keepdims=True), sum_by_feature(errors), factor_gradients


class _AdamOptimizer:
    """Adam optimizer that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray):
        self._values, self._n_steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, lr: float) -> np.ndarray:
        """Apply one update and return the effective learning rate of each parameter."""
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        effective_rates = lr / (
            np.sqrt(self._square / (1 - 0.99**self._n_steps)) + 1e-4
        )
        self._values -= effective_rates * self._mean / (1 - 0.9**self._n_steps)
        return effective_rates


def _to_coo_indices(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(rows).to_numpy(), rows.flatten().to_numpy()


def _interaction_scale(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.bincount(row_indices, minlength=n_rows), 1))
