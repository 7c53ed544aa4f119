"""Gradient-boosted decision trees over yes-or-no tests, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """A sum of small trees that gives the log-odds of label 1. Every tree is complete, ``depth`` tests deep."""

    def __init__(self, trees: int = 100, depth: int = 5, rate: float = 0.3, smoothing: float = 3.0, seed: int = 1):
        self.trees, self.depth, self.rate, self.smoothing, self.seed = trees, depth, rate, smoothing, seed
        self.base = 0.0
        self.test = np.zeros((trees, 2**depth - 1), np.int32)
        self.value = np.zeros((trees, 2**depth), np.float32)

    def fit(self, tests: np.ndarray, labels: np.ndarray, part: float = 0.2) -> BoostedTrees:
        """Fit to rows of 0 and 1 per test, each tree to a random part of the rows.

        Each leaf is cut by the test that lowers the log loss most (to second order).
        """
        r, y = np.random.default_rng(self.seed), labels.astype(np.float32)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base, np.float32)
        for tree in range(self.trees):
            rows = np.flatnonzero(r.random(len(y)) < part)
            x, p = tests[rows].astype(np.float32), 1 / (1 + np.exp(-score[rows]))
            slope, bend = y[rows] - p, p * (1 - p)
            leaf = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                first, n = 2**level - 1, 2**level
                at = leaf == np.arange(n)[:, None]
                g, h = at * slope, at * bend
                g_yes, h_yes = g @ x, h @ x
                g_no, h_no = g.sum(1)[:, None] - g_yes, h.sum(1)[:, None] - h_yes
                best = (g_yes**2 / (h_yes + self.smoothing) + g_no**2 / (h_no + self.smoothing)).argmax(1)
                self.test[tree, first : first + n] = best
                leaf = 2 * leaf + tests[rows, best[leaf]]
            g, h = np.bincount(leaf, slope, 2**self.depth), np.bincount(leaf, bend, 2**self.depth)
            self.value[tree] = self.rate * g / (h + self.smoothing)
            leaf = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                leaf = 2 * leaf + tests[np.arange(len(y)), self.test[tree, 2**level - 1 + leaf]]
            score += self.value[tree][leaf]
        return self

    def log_odds(self, tests: np.ndarray, some: int = 20_000) -> np.ndarray:
        out, tree = np.full(len(tests), self.base, np.float32), np.arange(self.trees)
        for i in range(0, len(tests), some):
            rows = tests[i : i + some]
            leaf = np.zeros((len(rows), self.trees), np.int64)
            for level in range(self.depth):
                leaf = 2 * leaf + np.take_along_axis(rows, self.test[tree, 2**level - 1 + leaf], 1)
            out[i : i + some] += self.value[tree, leaf].sum(1)
        return out
