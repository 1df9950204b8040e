"""A second-order factorisation machine over sparse rows (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerwind.llm.arrays import expand_ranges, prefix_sums


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format.

    Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``, and must not be empty.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        starts = self.bounds[row_indices]
        ends = self.bounds[row_indices + 1]
        _, entries = expand_ranges(starts, ends)
        return SparseRows(
            prefix_sums(ends - starts), self.features[entries], self.values[entries]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss.

    Training stops after ``steps`` batches or ``max_passes`` epochs, whichever comes first.
    """

    rank: int = 8
    steps: int = 800
    max_passes: int = 100
    batch_rows: int = 128
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 42


@dataclass
class FactorisationMachine:
    """A binary classifier with factorised pairwise feature interactions.

    The logit is ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``, where ``v[i]`` is a column of
    ``factors``.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.row_sums(terms)
        # Sum all pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        interactions = 0.5 * (np.square(sums) - rows.row_sums(np.square(terms))).sum(
            axis=0
        )
        logits = (
            self.bias
            + rows.row_sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        counts = np.diff(rows.bounds)
        n_features = len(self.weights)
        weight_grads = np.repeat(errors, counts) * rows.values
        factor_grads = (np.repeat(sums, counts, axis=1) - terms) * weight_grads
        grads = np.stack(
            [
                np.bincount(rows.features, grad, n_features)
                for grad in (weight_grads, *factor_grads)
            ]
        )
        return errors.sum(), grads[0], grads[1:]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> FactorisationMachine:
        """Fit a model on feature indices below ``n_features``. With no training rows, it always predicts 0.5."""
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = cls(prior, np.zeros(n_features), np.zeros((config.rank, n_features)))
        if not len(labels):
            return model
        rng = np.random.default_rng(config.seed)
        model.factors += rng.normal(0, 0.01, model.factors.shape)
        # Nonzero initial accumulators prevent a full-size update on a rare word's first, tiny gradient.
        accumulators = [1e-3, 1e-3, 1e-3]
        batch_size = min(config.batch_rows, len(labels))
        for _ in range(
            min(config.steps, config.max_passes * len(labels) // batch_size)
        ):
            batch = rng.choice(len(labels), batch_size, replace=False)
            bias_grad, weight_grads, factor_grads = model.gradient(
                rows.take(batch), labels[batch]
            )
            weight_grads += config.penalty * model.weights
            factor_grads += config.penalty * model.factors
            grads = bias_grad, weight_grads, factor_grads
            accumulators = [
                acc + np.square(grad)
                for acc, grad in zip(accumulators, grads, strict=True)
            ]
            model.bias -= config.learning_rate * bias_grad / np.sqrt(accumulators[0])
            model.weights -= (
                config.learning_rate * weight_grads / np.sqrt(accumulators[1])
            )
            model.factors -= (
                config.learning_rate * factor_grads / np.sqrt(accumulators[2])
            )
        return model
