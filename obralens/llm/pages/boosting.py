"""Gradient-boosted trees for binary classification, small enough to serialise with every task.

The trees are oblivious: all nodes at the same depth use the same split. The split outcomes form the
bits of the leaf index, so a batch can be scored without branching.
"""

from typing import NamedTuple

import numpy as np

N_BINS = 32
LEAF_RIDGE = 2.0
FEATURES_PER_LEVEL = 24


class BoostedTrees(NamedTuple):
    """Each tree's split feature and threshold per level, and its leaf values in log-odds."""

    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for input of shape (n_features, n_examples)."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            leaf_ids = np.zeros(len(total), np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (columns[feature] > threshold)
            total += leaf_values[leaf_ids]
        return total


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit by Newton boosting on logistic loss with histogram-based splits. Requires `depth` <= 8."""
    quantiles = np.linspace(0, 1, N_BINS + 1)[1:-1]
    bin_edges = [
        np.unique(np.quantile(np.unique(column), quantiles)) for column in columns
    ]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, columns)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        residuals, hessians = labels - probs, probs * (1 - probs)
        # Search for splits on all examples with large residuals plus a random sample of the rest.
        sample_probs = np.clip(10 * abs(residuals), 0.02, 1)
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sample_bins, weights = (
            bins[:, sample],
            np.array([residuals, hessians])[:, sample] / sample_probs[sample],
        )

        leaf_ids, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            offsets = leaf_ids[sample] * N_BINS
            _, split, feature = max(
                (
                    *_find_best_split(
                        offsets + sample_bins[i], weights, 2**level, len(bin_edges[i])
                    ),
                    i,
                )
                for i in rng.permutation(len(columns))[:FEATURES_PER_LEVEL]
            )
            leaf_ids += leaf_ids + (bins[feature] > split)
            features.append(feature)
            thresholds.append(bin_edges[feature][split])
        residual_sum, hessian_sum = (
            np.bincount(leaf_ids, w, 2**depth) for w in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sum / (hessian_sum + LEAF_RIDGE)
        log_odds += leaf_values[leaf_ids]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_split(
    leaf_bins: np.ndarray, weights: np.ndarray, n_leaves: int, n_thresholds: int
) -> tuple[float, int]:
    """Return the best threshold's gain and index, given each example's flat (leaf, bin) index."""
    histograms = np.array(
        [np.bincount(leaf_bins, w, n_leaves * N_BINS) for w in weights]
    )
    left_sums = histograms.reshape(2, n_leaves, N_BINS).cumsum(axis=2)
    gains = sum(
        (residual_sum**2 / (hessian_sum + LEAF_RIDGE)).sum(axis=0)
        for residual_sum, hessian_sum in (left_sums, left_sums[:, :, -1:] - left_sums)
    )[:n_thresholds]
    return gains.max(), gains.argmax()
