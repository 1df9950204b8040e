"""NumPy reference implementations, independent of MLlib, for validating the fitted Spark models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerwind.plans.storms_sql import FEATURE_VECTORS, KEYED_SPLIT
from tests.support import run_sql

STATUS_SLOT = 6


@dataclass(frozen=True)
class Examples:
    row_no: np.ndarray
    x: np.ndarray
    y: np.ndarray
    is_train: np.ndarray
    season: np.ndarray
    fold: np.ndarray

    @classmethod
    def load(cls, data_dir: str, task: str) -> Examples:
        sql = f"""
            SELECT row_no, features, label, subset = 'train', year(observed_at), ('0x' || md5(storm_id)[:8])::BIGINT % 3
            FROM ({FEATURE_VECTORS}) JOIN ({KEYED_SPLIT}) USING (row_no) JOIN storm_observations USING (row_no)
            WHERE task = '{task}' ORDER BY row_no"""
        return cls(*map(np.array, zip(*run_sql(sql, data_dir).fetchall(), strict=True)))

    def where(self, mask: np.ndarray) -> Examples:
        return Examples(*(column[mask] for column in vars(self).values()))

    def split(self) -> tuple[Examples, Examples]:
        return self.where(self.is_train), self.where(~self.is_train)


def area_under_roc(is_positive: np.ndarray, score: np.ndarray) -> float:
    return float(
        (1 + np.sign(score[is_positive, None] - score[~is_positive])).mean() / 2
    )


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(train: Examples) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the weights."""
    design = add_intercept(train.x)
    scale = np.linalg.norm(design, axis=0).clip(min=1e-300)
    return np.linalg.lstsq(design / scale, train.y, rcond=None)[0] / scale


def predict_class_probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return softmax probabilities given one row of intercept and weights per class, or a single row if binomial."""
    margins = add_intercept(x) @ weights.T
    if len(weights) == 1:
        margins = np.column_stack([np.zeros(len(x)), margins])
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def log_loss(dataset: Examples, weights: np.ndarray) -> float:
    class_indices = np.unique(dataset.y, return_inverse=True)[1]
    return float(
        -np.log(
            predict_class_probabilities(dataset.x, weights)[
                np.arange(len(dataset.y)), class_indices
            ]
        ).mean()
    )


def logistic_objective(train: Examples, weights: np.ndarray, reg_param: float) -> float:
    scaled_weights = weights[:, 1:] * train.x.std(axis=0, ddof=1)
    return log_loss(train, weights) + reg_param * float(
        (0.8 * abs(scaled_weights) + 0.1 * scaled_weights**2).sum()
    )


def fit_logistic(
    train: Examples, reg_param: float, binomial: bool, num_iterations: int = 1500
) -> np.ndarray:
    """Minimise :func:`logistic_objective` by accelerated proximal gradient descent."""
    mean = train.x.mean(axis=0)
    std = train.x.std(axis=0, ddof=1)
    std[std < 1e-12] = np.inf
    standardized = (train.x - mean) / std
    design = add_intercept(standardized)
    one_hot_labels = train.y[:, None] == np.unique(train.y)
    step_size = 2 * len(design) / np.linalg.norm(design, 2) ** 2
    current = np.zeros((1 if binomial else one_hot_labels.shape[1], design.shape[1]))
    current[:, 0] = 0 if binomial else np.log(one_hot_labels.mean(axis=0))
    lookahead = current
    for step in range(num_iterations):
        errors = (
            predict_class_probabilities(standardized, lookahead) - one_hot_labels
        )[:, -len(current) :]
        updated = lookahead - step_size * errors.T @ design / len(design)
        magnitudes = np.maximum(
            abs(updated[:, 1:]) - step_size * reg_param * 0.8, 0
        ) / (1 + step_size * reg_param * 0.2)
        updated[:, 1:] = np.sign(updated[:, 1:]) * magnitudes
        lookahead = updated + step / (step + 3) * (updated - current)
        current = updated
    weights = current[:, 1:] / std
    return np.column_stack([current[:, 0] - weights @ mean, weights])


def fit_predict_forest(
    train: Examples,
    x: np.ndarray,
    categorical: bool,
    max_depth: int = 5,
    num_trees: int = 100,
) -> np.ndarray:
    """Fit a random forest with exact Gini splits and return its class probabilities for ``x``."""
    rng = np.random.default_rng(0)
    votes = np.zeros((len(x), train.y.max() + 1))
    one_hot_labels = np.eye(votes.shape[1])[train.y]

    def find_best_split(train_idx: np.ndarray, test_idx: np.ndarray, feature_idx: int):
        train_values = train.x[train_idx, feature_idx]
        test_values = x[test_idx, feature_idx]
        if categorical and feature_idx == STATUS_SLOT:
            codes = train_values.astype(int)
            num_categories = int(max(train_values.max(), test_values.max())) + 1
            label_means = (
                np.bincount(codes, train.y[train_idx], num_categories) + 1e-9
            ) / (np.bincount(codes, minlength=num_categories) + 1e-9)
            train_values = label_means[codes]
            test_values = label_means[test_values.astype(int)]
        order = np.argsort(train_values)
        split_positions = np.flatnonzero(np.diff(train_values[order]))
        if not len(split_positions):
            return 0.0, None, None
        left_counts = one_hot_labels[train_idx[order]].cumsum(axis=0)
        left_counts, right_counts = (
            left_counts[split_positions],
            left_counts[-1] - left_counts[split_positions],
        )
        purity = (left_counts**2).sum(axis=1) / (split_positions + 1) + (
            right_counts**2
        ).sum(axis=1) / (len(train_idx) - split_positions - 1)
        best_position = split_positions[purity.argmax()]
        threshold = train_values[order[best_position : best_position + 2]].mean()
        return purity.max(), train_values <= threshold, test_values <= threshold

    def grow_tree(
        train_idx: np.ndarray, test_idx: np.ndarray, remaining_depth: int
    ) -> None:
        class_probabilities = one_hot_labels[train_idx].mean(axis=0)
        if remaining_depth and len(test_idx) and class_probabilities.max() < 1:
            splits = [
                find_best_split(train_idx, test_idx, feature_idx)
                for feature_idx in rng.choice(x.shape[1], 5, replace=False)
            ]
            purity, train_left_mask, test_left_mask = max(
                splits, key=lambda split: split[0]
            )
            if purity:
                grow_tree(
                    train_idx[train_left_mask],
                    test_idx[test_left_mask],
                    remaining_depth - 1,
                )
                grow_tree(
                    train_idx[~train_left_mask],
                    test_idx[~test_left_mask],
                    remaining_depth - 1,
                )
                return
        votes[test_idx] += class_probabilities

    for _ in range(num_trees):
        grow_tree(
            rng.integers(len(train.y), size=len(train.y)), np.arange(len(x)), max_depth
        )
    return votes / num_trees
