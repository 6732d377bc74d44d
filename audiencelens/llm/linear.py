"""Linear classifiers over sparse features, trained in numpy on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Feature rows one after the other: row ``i`` has ``columns[starts[i]:starts[i + 1]]`` and their values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Sparse:
        starts = np.concatenate(([0], np.cumsum([len(c) for c, _ in rows]))).astype(np.int64)
        columns = np.concatenate([np.asarray(c, np.int64) for c, _ in rows] or [np.zeros(0, np.int64)])
        return cls(starts, columns, np.concatenate([np.asarray(v, np.float64) for _, v in rows] or [np.zeros(0)]))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train_softmax(
    data: Sparse, targets: np.ndarray, features: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(features, classes)`` and biases of a logistic regression on soft ``targets``, by Adam on all rows."""
    size, classes = targets.shape
    weights, bias, rows = np.zeros((features, classes)), np.zeros(classes), data.rows
    means, squares = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(rows, data.values * weights[data.columns, k], size) for k in range(classes)], axis=1)
        wrong = (softmax(scores + bias) - targets) / max(size, 1)
        slope = [np.bincount(data.columns, data.values * wrong[rows, k], features) for k in range(classes)]
        slope = np.vstack([np.stack(slope, axis=1) + decay * weights, wrong.sum(axis=0)])
        means = 0.9 * means + 0.1 * slope
        squares = 0.999 * squares + 0.001 * slope**2
        move = rate * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias
