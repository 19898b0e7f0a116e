"""Gradient-boosted trees for binary classification, stored as NumPy arrays so tasks can score nodes while parsing."""

from dataclasses import dataclass

import numpy as np

from gatetally.llm.learning import sigmoid

_BINS = 32
_LEARNING_RATE = 0.25
_L2_REGULARIZATION = 2.0
_ROWS_PER_TREE = 8_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` routes values above its threshold to ``2i + 1``, else ``2i``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, num_trees: int = 80, depth: int = 5
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. Each tree samples half the features, and rows by residual size."""
        rng = np.random.default_rng(0)
        edges = np.array([_compute_bin_edges(column) for column in rows.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T)], np.uint8
        ).T
        log_odds, trees = np.zeros(len(rows)), []
        for _ in range(num_trees):
            probs = sigmoid(log_odds)
            residuals = labels - probs
            sample_probs = np.minimum(
                1,
                (np.abs(residuals) + 1e-3)
                * _ROWS_PER_TREE
                / (np.abs(residuals) + 1e-3).sum(),
            )
            row_idx = np.flatnonzero(rng.random(len(rows)) < sample_probs)
            col_idx = rng.permutation(len(edges))[: (len(edges) + 1) // 2]
            grad_hess = (
                np.array([residuals, probs * (1 - probs)])[:, row_idx]
                / sample_probs[row_idx]
            )
            split_features, split_bins, leaves = _grow_tree(
                bins[np.ix_(row_idx, col_idx)], grad_hess, depth
            )
            trees.append(
                (
                    col_idx[split_features],
                    edges[col_idx[split_features], split_bins],
                    _LEARNING_RATE * leaves,
                )
            )
            log_odds += _walk(rows, *trees[-1])
        return cls(*map(np.array, zip(*trees)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            _walk(rows, *tree)
            for tree in zip(self.features, self.thresholds, self.leaves)
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins over the column's distinct values."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _BINS - 1, endpoint=False)),
        np.inf,
    )


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, choosing each node's best split from gradient and Hessian histograms."""
    n_rows, n_cols = bins.shape
    features, split_bins = np.zeros((2, 2**depth), int)
    node_idx = np.ones(n_rows, int)
    for width in (2**level for level in range(depth)):
        hist_idx = (
            ((node_idx[:, None] - width) * n_cols + np.arange(n_cols)) * _BINS + bins
        ).ravel()
        histograms = [
            np.bincount(hist_idx, np.repeat(values, n_cols), width * n_cols * _BINS)
            for values in grad_hess
        ]
        left = np.reshape(histograms, (2, width, n_cols, _BINS)).cumsum(axis=-1)
        gains = sum(
            gradient**2 / (hessian + _L2_REGULARIZATION)
            for gradient, hessian in (left, left[..., -1:] - left)
        )
        features[width : 2 * width], split_bins[width : 2 * width] = divmod(
            gains.reshape(width, -1).argmax(1), _BINS
        )
        node_idx = 2 * node_idx + (
            bins[np.arange(n_rows), features[node_idx]] > split_bins[node_idx]
        )
    gradient, hessian = (
        np.bincount(node_idx - 2**depth, values, 2**depth) for values in grad_hess
    )
    return features, split_bins, gradient / (hessian + _L2_REGULARIZATION)


def _walk(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    row_idx = np.arange(len(rows))
    node_idx = np.ones(len(rows), int)
    for _ in range(len(leaves).bit_length() - 1):
        node_idx = 2 * node_idx + (
            rows[row_idx, features[node_idx]] > thresholds[node_idx]
        )
    return leaves[node_idx - len(leaves)]
