"""Histogram-based gradient-boosted trees for a small number of dense features, stored as flat arrays.

See Friedman, "Greedy function approximation", 2001, and Ke et al., "A highly efficient gradient
boosting decision tree", 2017.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_LEAF_EXAMPLES = 2
# Fraction of features sampled per tree, so that the ensemble uses many features rather than only the strongest.
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class HistogramTrees:
    """An ensemble of complete binary trees, stored one per row.

    Node ``i`` routes values above its threshold to child ``2i + 2``, and all others to ``2i + 1``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 100,
        depth: int = 4,
        learning_rate: float = 0.15,
    ) -> "HistogramTrees":
        """Fit the ensemble by minimizing log loss on 0/1 ``labels``. With no examples, it always predicts 0.5."""
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        n_trees = n_trees if len(labels) else 0
        shape = (n_trees, 2**depth - 1)
        model = cls(
            base_margin,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )
        if not n_trees:
            return model

        edges = np.array([_bin_edges(col) for col in values.T])
        bins = np.array(
            [
                np.searchsorted(bounds, col)
                for bounds, col in zip(edges, values.T, strict=True)
            ],
            np.uint8,
        )
        margins = np.full(len(labels), base_margin)
        row_indices = np.arange(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            probabilities = logistic(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            sampled_features = rng.permutation(len(bins))[
                : int(np.ceil(_FEATURE_FRACTION * len(bins))) + 1
            ]
            nodes = np.zeros(len(labels), np.intp)
            for n_nodes in (2**level for level in range(depth)):
                best_features, split_bins = _best_splits(
                    bins[sampled_features], nodes, n_nodes, gradients, hessians
                )
                features, level = sampled_features[best_features], slice(
                    n_nodes - 1, 2 * n_nodes - 1
                )
                model.features[tree, level], model.thresholds[tree, level] = (
                    features,
                    edges[features, split_bins],
                )
                nodes = 2 * nodes + (
                    bins[features[nodes], row_indices] > split_bins[nodes]
                )
            sums = [
                np.bincount(nodes, weights, 2**depth)
                for weights in (gradients, hessians)
            ]
            model.leaves[tree] = -learning_rate * sums[0] / (sums[1] + _LEAF_PENALTY)
            margins += model.leaves[tree, nodes]
        return model

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        n_trees, n_internal = self.features.shape
        roots = np.arange(n_trees) * n_internal
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features.take(roots + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds.take(roots + nodes))
            )
        return logistic(
            self.base + self.leaves[np.arange(n_trees), nodes - n_internal].sum(axis=1)
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last is infinite."""
    distinct = np.append(np.unique(column), np.inf)
    indices = np.searchsorted(
        distinct,
        np.quantile(column, np.arange(1, _N_BINS + 1) / _N_BINS, method="lower"),
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split as a feature (row index into ``bins``) and the last bin of the left child.

    If no split has positive gain, the final bin is returned, so all examples go left.
    """
    keys = nodes * _N_BINS + bins
    histograms = [
        [np.bincount(row, w, n_nodes * _N_BINS) for row in keys]
        for w in (gradients, hessians, None)
    ]
    left = (
        np.array(histograms)
        .reshape(3, len(bins), n_nodes, _N_BINS)
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)

    is_valid_split = np.minimum(left[2], right[2]) >= _MIN_LEAF_EXAMPLES
    gains = np.where(
        is_valid_split, score(left) + score(right) - score(parent), 0
    ).reshape(n_nodes, -1)
    best_features, split_bins = np.divmod(gains.argmax(axis=1), _N_BINS)
    return best_features, np.where(gains.max(axis=1) > 0, split_bins, _N_BINS - 1)
