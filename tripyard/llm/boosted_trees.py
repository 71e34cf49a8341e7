"""Gradient-boosted trees for yes-or-no questions, on numpy arrays of a bounded training set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Tree:
    """A full binary tree: node i leads to 2i + 1 (at most ``cut``) or 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), int)
        for _ in range(int(np.log2(len(self.value)))):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), self.feature[at]] > self.cut[at])
        return at - len(self.feature)


@dataclass
class Model:
    start: float
    trees: list[Tree]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self.start + sum((t.value[t.leaves(rows)] for t in self.trees), np.zeros(len(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, ridge: float = 5.0) -> Model:
    """Fit trees one after the other to the logistic loss that is left, by Newton steps."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.array([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)])
    share = labels.mean().clip(1e-3, 1 - 1e-3)
    model = Model(float(np.log(share / (1 - share))), [])
    logits = np.full(len(rows), model.start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logits))
        slope, curve = labels - chance, chance * (1 - chance)
        at, feature, cut = np.zeros(len(rows), int), np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = (at - first) * BINS
            gain = np.empty((len(binned), width, BINS))
            for f, bins in enumerate(binned):
                g, h = (np.bincount(key + bins, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve))
                gain[f] = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            for node, (f, b) in enumerate(zip(*divmod(best, BINS))):
                feature[first + node], cut[first + node] = f, cuts[f][b] if b < len(cuts[f]) else np.inf
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > cut[at])
        leaf = at - len(feature)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        model.trees.append(Tree(feature, cut, value))
        logits += value[leaf]
    return model
