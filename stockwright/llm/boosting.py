"""Gradient-boosted binary classifier, small enough to serialize with a task and score on executors."""

from math import ceil
from typing import NamedTuple

import numpy as np

from stockwright.llm.arrays import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0
# Split gain uses weaker regularization than leaf values, so a few clear examples can justify a split.
_SPLIT_L2_PENALTY = 0.1


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees of equal depth. The root is 1; node n has children 2n and 2n + 1."""

    base: float  # prior log odds of the training sample
    features: np.ndarray  # split feature per tree and internal node
    thresholds: np.ndarray  # values above the threshold go to the right child (2n + 1)
    leaves: np.ndarray

    @property
    def base_rate(self) -> float:
        return float(sigmoid(self.base))

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        scores = np.full(len(matrix), self.base)
        n_leaves = self.leaves.shape[1]
        flat_values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(matrix), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_values[row_offsets + features[node]] > thresholds[node]
                )
            scores += leaves[node - n_leaves]
        return scores


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return sorted quantile and equal-width thresholds between values, inf-padded to ``_NUM_BINS``."""
    distinct = np.unique(values)
    steps = np.linspace(0, 1, _NUM_BINS // 2)[:-1]
    candidates = np.append(
        np.quantile(values, steps), distinct[0] + steps * np.ptp(distinct)
    )
    lower_indices = np.unique(np.searchsorted(distinct, candidates, "right") - 1)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    thresholds = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(thresholds, (0, _NUM_BINS - len(thresholds)), constant_values=np.inf)


def _find_best_splits(bins, node, n_nodes: int, gradient, hessian, min_gain: float):
    """Find the highest-gain feature and bin per node, using a second-order approximation of the log loss.

    The last bin sends all rows left (no split). It is chosen unless a real split beats it by ``min_gain``.
    """
    node_offsets = node * _NUM_BINS
    histogram_size = n_nodes * _NUM_BINS
    left_g, left_h = (
        np.array(
            [
                np.bincount(node_offsets + column, weights, histogram_size)
                for column in bins
            ]
        )
        .reshape(len(bins), n_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    right_g = left_g[..., -1:] - left_g
    right_h = left_h[..., -1:] - left_h
    gain = left_g**2 / (left_h + _SPLIT_L2_PENALTY) + right_g**2 / (
        right_h + _SPLIT_L2_PENALTY
    )
    gain[..., -1] += min_gain
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.25,
    min_gain: float = 1.0,
    rows_per_tree: int = 20_000,
    feature_share: float = 0.7,
) -> BoostedTrees:
    """Fit trees to 0/1 ``labels``. With one class or no rows, the model predicts the smoothed base rate.

    Each tree samples a random ``feature_share`` of the columns to avoid relying on any single feature.
    """
    n_positive = np.count_nonzero(labels)
    n_leaves = 1 << depth
    base = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
    shape = (n_trees if 0 < n_positive < len(labels) else 0, n_leaves)
    trees = BoostedTrees(
        base, np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    if not shape[0]:
        return trees
    bin_edges = np.array(
        [_compute_bin_thresholds(column) for column in matrix.T], np.float32
    )
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, matrix.T)],
        np.uint8,
    )
    log_odds = np.full(len(labels), base)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for features, thresholds, leaves in zip(*trees[1:]):
        probability = sigmoid(log_odds)
        gradient, hessian = labels - probability, probability * (1 - probability)
        # Choose splits on an importance sample that favours high-error rows, reweighted to be unbiased.
        weight = np.abs(gradient) + hessian + 1e-12
        sample_prob = np.minimum(
            weight * rows_per_tree / weight.sum() + rows_per_tree / len(labels) / 4, 1
        )
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        sampled_features = rng.permutation(len(bins))[: ceil(feature_share * len(bins))]
        sampled_bins = bins[sampled_features][:, sampled_rows]
        grad_hess = (
            (gradient / sample_prob)[sampled_rows],
            (hessian / sample_prob)[sampled_rows],
        )
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(depth):
            best, split_bin = _find_best_splits(
                sampled_bins, node[sampled_rows], n_nodes, *grad_hess, min_gain
            )
            level = slice(n_nodes, 2 * n_nodes)
            features[level], thresholds[level] = (
                sampled_features[best],
                bin_edges[sampled_features[best], split_bin],
            )
            node = 2 * node + (
                bins[features[level][node], row_indices] > split_bin[node]
            )
        leaf_sums = [
            np.bincount(node, weights, n_leaves) for weights in (gradient, hessian)
        ]
        leaves[:] = rate * leaf_sums[0] / (leaf_sums[1] + _L2_PENALTY)
        log_odds += leaves[node]
    return trees
