"""A generative model of noisy voters, and a linear classifier for its labels."""

from __future__ import annotations

import numpy as np


class LabelModel:
    """How often each voter votes no (-1), abstains (0) or votes yes (1) in either class.

    Expectation-maximisation starts from the majority.  With ``correlated``, voters
    that agree beyond what their class explains share one voice: each counts by the
    inverse of its summed correlation with the others."""

    def __init__(self, votes: np.ndarray, prior: float = 0.5, rounds: int = 60, correlated: bool = False,
                 smoothing: float = 1.0):
        n, m = votes.shape
        shown = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(np.float64)
        self.voice, self.prior, self.correlation = np.ones(m), prior, np.eye(m)
        lead = votes.sum(1)
        yes = np.where(lead > 0, 0.9, np.where(lead < 0, 0.1, prior))
        for step in range(rounds):
            weight = np.stack([1 - yes, yes])
            counts = np.einsum("cn,nmv->cmv", weight, shown) + smoothing
            self.chance = counts / counts.sum(2, keepdims=True)
            self.prior = float((yes.sum() + 1) / (n + 2))
            if correlated and step >= rounds // 2 and step % 5 == 0 and n > 1:
                level = self.chance[..., 2] - self.chance[..., 0]
                rest = votes - np.outer(1 - yes, level[0]) - np.outer(yes, level[1])
                scale = rest.std(0) + 1e-9
                self.correlation = (rest - rest.mean(0)).T @ (rest - rest.mean(0)) / n / np.outer(scale, scale)
                self.voice = 1 / np.maximum(np.clip(self.correlation, 0, 1).sum(1), 1)
            yes = self.posterior(votes)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of votes."""
        odds = np.log(self.chance[1] / self.chance[0]) * self.voice[:, None]
        total = np.log(self.prior / (1 - self.prior)) + odds[np.arange(votes.shape[1]), votes + 1].sum(1)
        return sigmoid(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_linear(row: np.ndarray, column: np.ndarray, value: np.ndarray, target: np.ndarray, n_columns: int,
               penalty: float = 1e-3, rounds: int = 300, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows against soft targets (Adam on the whole set)."""
    weights, bias, n = np.zeros(n_columns + 1), 0.0, max(len(target), 1)
    first, second = np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    mean = float(np.clip(target.mean(), 1e-3, 1 - 1e-3)) if len(target) else 0.5
    weights[-1] = np.log(mean / (1 - mean))
    for step in range(1, rounds + 1):
        miss = sigmoid(np.bincount(row, weights[column] * value, n) + weights[-1])[:len(target)] - target
        slope = np.append(np.bincount(column, miss[row] * value, n_columns) / n + penalty * weights[:-1], miss.sum() / n)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8) / np.sqrt(step)
    return weights[:-1], float(weights[-1])
