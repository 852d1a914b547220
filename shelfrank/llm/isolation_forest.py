"""Isolation forest (Liu, Ting and Zhou, 2008) for anomaly detection: outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np

from shelfrank.operators.arrays import chunk_slices


def _expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    return (
        2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
        if n_rows > 2
        else max(n_rows - 1.0, 0.0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """Array-backed isolation forest with one row per tree, where node ``n`` has children ``2n`` and ``2n + 1``.

    Each node also stores the range of its split feature in the training sample. A row far outside that
    range would probably have been isolated at that node during training, so its path length is the
    expected value over both outcomes. Otherwise no row could score above the most anomalous training row.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    """Path length added by each node: 1 for a split, the expected remaining length for a leaf, and 0 below a leaf."""
    tree_rows: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_trees: int = 100,
        subsample_size: int = 256,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of up to ``subsample_size`` rows."""
        rng = np.random.default_rng(seed)
        subsample_size = min(subsample_size, len(sample))
        shape = n_trees, 2 ** (math.ceil(math.log2(max(subsample_size, 1))) + 1)
        forest = cls(
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros(shape),
            np.ones(shape),
            np.zeros(shape),
            subsample_size,
        )
        for tree in range(n_trees):
            forest._grow(
                tree,
                1,
                sample[rng.choice(len(sample), subsample_size, replace=False)],
                rng,
            )
        return forest

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        nonconstant_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if 2 * node >= self.steps.shape[1] or not len(nonconstant_features):
            self.steps[tree, node] = _expected_path_length(len(rows))
            return
        index = tree, node
        self.feature[index] = nonconstant_features[
            rng.integers(len(nonconstant_features))
        ]
        values = rows[:, self.feature[index]]
        self.low[index], self.high[index], self.steps[index] = (
            values.min(),
            values.max(),
            1,
        )
        self.cut[index] = rng.uniform(self.low[index], self.high[index])
        self._grow(tree, 2 * node, rows[values <= self.cut[index]], rng)
        self._grow(tree, 2 * node + 1, rows[values > self.cut[index]], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Typical rows score about 0.5; shorter mean paths score higher."""
        path_lengths = [
            self._mean_path_lengths(rows[chunk])
            for chunk in chunk_slices(len(rows), len(self.steps), 1 << 14)
        ]
        return 2 ** -(
            np.concatenate(path_lengths) / max(_expected_path_length(self.tree_rows), 1)
        )

    def _mean_path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Compute each row's mean path length with a vectorized traversal of all trees."""
        n_trees, n_nodes = self.steps.shape
        node = np.ones((len(rows), n_trees), int)
        reach_probability = 1.0
        path_lengths = 0.0
        for _ in range(n_nodes.bit_length() - 1):
            flat_index = node + np.arange(n_trees) * n_nodes
            values = np.take_along_axis(rows, self.feature.take(flat_index), axis=1)
            low = self.low.take(flat_index)
            high = self.high.take(flat_index)
            path_lengths += reach_probability * self.steps.take(flat_index)
            reach_probability *= (high - low) / (
                np.maximum(high, values) - np.minimum(low, values)
            )
            node = 2 * node + (values > self.cut.take(flat_index))
        return path_lengths.mean(axis=1)
