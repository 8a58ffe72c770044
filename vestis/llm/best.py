"""Running lists of the best-scoring candidates of many searches."""

from __future__ import annotations

import numpy as np

NO_ID = np.iinfo(np.int64).max


class Best:
    """The ``k`` highest scores of each row so far; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.score, self.id = np.full((n, k), -np.inf), np.full((n, k), NO_ID)

    def beaten_by(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        worst = self.score[rows, -1]
        return (score > worst) | (score == worst) & (ids < self.id[rows, -1])

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k, touched = self.score.shape[1], np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        order = np.lexsort((ids, -score, rows))
        begin = np.searchsorted(rows[order], touched)
        best = order[begin[:, None] + np.arange(k)]
        self.score[touched], self.id[touched] = score[best], ids[best]
