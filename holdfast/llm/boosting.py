"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from holdfast.llm.convnet import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one set of arrays.

    A row moves to ``left[node]`` if its feature value is at most the node's threshold, and otherwise
    to ``left[node] + 1``. Leaves point to themselves, so all rows can traverse all trees in ``depth``
    vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(samples, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with log loss on quantile-binned features.

    Each tree uses a random ``feature_share`` fraction of the features, so the ensemble does not rely
    on just one of several features that separate a small sample equally well.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 5
    feature_share: float = 0.5
    seed: int = 42

    def _best_split(
        self,
        binned: np.ndarray,
        grad_stats: np.ndarray,
        constraints: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[float, tuple[int, int, float] | None]:
        """Return a node's value and its best valid split as (feature, bin, child value midpoint), or None."""
        n_features = binned.shape[1]
        flat_bins = (binned + np.arange(n_features) * self.bins).ravel()
        hists = [
            np.bincount(flat_bins, np.repeat(stat, n_features), n_features * self.bins)
            for stat in grad_stats
        ]
        left_sums = np.reshape(hists, (3, n_features, self.bins)).cumsum(axis=2)
        gradient, hessian, counts = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )
        values = np.clip(-gradient / (hessian + self.l2), low, high)
        loss = (gradient * values + (hessian + self.l2) * values**2 / 2).sum(axis=0)
        is_valid = (counts.min(axis=0) >= self.min_leaf_rows) & (
            constraints[:, None] * (values[1] - values[0]) >= 0
        )
        gain = np.where(is_valid, loss[0, -1] - loss, 0)
        feature, bin_idx = np.unravel_index(gain.argmax(), gain.shape)
        split = (
            (feature, bin_idx, values[:, feature, bin_idx].mean())
            if gain[feature, bin_idx] > 1e-9
            else None
        )
        return values[0, 0, -1], split

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> Forest:
        """Fit a forest with per-feature monotonic constraints: 1 non-decreasing, -1 non-increasing, 0 none.

        A split on a constrained feature must order its child values accordingly, and their midpoint
        then bounds all values in both subtrees. With no samples, every predicted probability is 0.5.
        """
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        bin_edges = (
            np.quantile(samples, quantiles, axis=0).T
            if len(samples)
            else np.zeros((len(constraints), 1))
        )
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
        )
        margins = np.full(len(samples), prior)
        nodes = []
        roots = []
        rng = np.random.default_rng(self.seed)
        for _ in range(self.trees):
            sampled_cols = rng.permutation(len(constraints))[
                : math.ceil(self.feature_share * len(constraints))
            ]
            probs = sigmoid(margins)
            grad_stats = np.stack(
                [probs - labels, probs * (1 - probs), np.ones(len(samples))]
            )
            roots.append(len(nodes))
            # Grow breadth-first, so a node's queue position is also its index within the tree's arrays.
            queue = [(np.arange(len(samples)), 0, -np.inf, np.inf)]
            for row_ids, depth, low, high in queue:
                node_bins = binned[np.ix_(row_ids, sampled_cols)]
                value, split = self._best_split(
                    node_bins,
                    grad_stats[:, row_ids],
                    constraints[sampled_cols],
                    low,
                    high,
                )
                if split is None or depth == self.depth:
                    margins[row_ids] += self.learning_rate * value
                    nodes.append((0, np.inf, len(nodes), self.learning_rate * value))
                    continue
                col_idx, bin_idx, midpoint = split
                feature = sampled_cols[col_idx]
                nodes.append(
                    (feature, bin_edges[feature, bin_idx], roots[-1] + len(queue), 0.0)
                )
                lower = (low, midpoint)
                upper = (midpoint, high)
                inherited = (low, high)
                child_bounds = {
                    1: (lower, upper),
                    -1: (upper, lower),
                    0: (inherited, inherited),
                }[constraints[feature]]
                goes_left = binned[row_ids, feature] <= bin_idx
                queue.append((row_ids[goes_left], depth + 1, *child_bounds[0]))
                queue.append((row_ids[~goes_left], depth + 1, *child_bounds[1]))
        return Forest(
            *map(np.array, zip(*nodes, strict=True)),
            np.array(roots),
            self.depth,
            float(prior),
        )
