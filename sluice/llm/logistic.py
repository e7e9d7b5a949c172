"""Logistic regression on sparse hashed features, small enough to train in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Features:
    """Sparse rows: entry ``k`` gives row ``owner[k]`` the feature ``index[k]`` with ``value[k]``."""

    rows: int
    owner: np.ndarray
    index: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Linear:
    bias: float
    weights: np.ndarray

    def probability(self, x: Features) -> np.ndarray:
        z = np.bincount(x.owner, self.weights[x.index] * x.value, x.rows) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(x: Features, target: np.ndarray, size: int, weight: np.ndarray | None = None, rounds: int = 150, rate: float = 0.3, ridge: float = 1e-5) -> Linear:
    """Fit to targets between 0 and 1 by full gradients with a step size per feature (AdaGrad)."""
    weight = np.ones(x.rows) if weight is None else weight
    total = max(weight.sum(), 1e-9)
    used, index = np.unique(x.index, return_inverse=True)
    w, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    mean = float(np.clip((weight * target).sum() / total, 1e-3, 1 - 1e-3))
    bias, seen_bias = float(np.log(mean / (1 - mean))), 1e-8
    x = Features(x.rows, x.owner, index, x.value)
    for _ in range(rounds):
        error = weight * (Linear(bias, w).probability(x) - target) / total
        step = np.bincount(index, error[x.owner] * x.value, len(used)) + ridge * w
        seen += step * step
        w -= rate * step / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    weights = np.zeros(size, dtype=np.float32)
    weights[used] = w
    return Linear(bias, weights)
