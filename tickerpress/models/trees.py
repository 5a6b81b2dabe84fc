"""Histogram-based gradient-boosted trees with logistic loss (Friedman, 2001; Chen and Guestrin, 2016).

Training needs only sums over rows: gradient histograms and error counts. :mod:`tickerpress.models.boosting` decides
whether these are computed in a single task or distributed across the cluster.
"""

import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass

import numpy as np

# A tree is an array of nodes in heap order: the children of node i are 2i + 1 and 2i + 2. A leaf has feature -1.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("value", "f8"),
        ("gain", "f8"),
        ("cover", "f8"),
    ],
    align=True,
)

# Gradients are quantised to multiples of this unit, so their sums are exact and independent of summation order.
_UNIT = 2.0**-20
_MIN_GAIN = 1e-6

# A block of this many rows fits in the CPU cache, which halves the time per pass.
BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``patience`` stops training after that many rounds without a lower validation error."""

    rounds: int
    depth: int
    rate: float = 0.1
    patience: int | None = None
    bins: int = 64
    ridge: float = 1.0
    min_cover: float = 1.0


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def in_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split an array into blocks of up to :data:`BLOCK_ROWS` rows."""
    return np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))


def _traverse_tree(
    tree: np.ndarray, features: np.ndarray, nodes: np.ndarray, levels: int
) -> np.ndarray:
    """Return each row's node index after descending ``levels`` levels from ``nodes``, stopping at leaves."""
    row_offsets = np.arange(0, features.size, features.shape[1])
    for _ in range(levels):
        split_features = tree["feature"].take(nodes)
        values = features.take(row_offsets + split_features)
        go_left = (values <= tree["threshold"].take(nodes)) | (
            np.isnan(values) & tree["missing_left"].take(nodes)
        )
        nodes = nodes + (split_features >= 0) * (nodes + 2 - go_left)
    return nodes


def add_trees(
    margin: np.ndarray, trees: Sequence[np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Return each row's margin after adding its leaf values from ``trees``."""
    roots = np.zeros(len(features), np.intp)
    for tree in trees:
        margin = margin + tree["value"].take(
            _traverse_tree(tree, features, roots, len(tree).bit_length() - 1)
        )
    return margin


def quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return a feature's upper bin edges, taken at ranks ceil(k * n / bins) of its n sorted non-NaN values."""
    num_valid = np.count_nonzero(~np.isnan(values))
    ranks = -(-np.arange(1, bins + 1) * num_valid // bins)
    return np.sort(values)[ranks - 1] if num_valid else np.zeros(bins)


@dataclass
class Block:
    """Up to about :data:`BLOCK_ROWS` training rows, with cached margins and node indices in the current tree."""

    features: np.ndarray
    label: np.ndarray
    is_fit: np.ndarray
    edges: np.ndarray
    cells: np.ndarray
    margin: np.ndarray
    up: np.ndarray
    nodes: np.ndarray
    level: int = 0
    finished_trees: int = 0

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        label: np.ndarray,
        is_fit: np.ndarray,
        edges: np.ndarray,
    ) -> "Block":
        """Build a block of binned rows. Each feature has one bin per edge, plus a final bin for missing values."""
        num_bins = edges.shape[1] + 1
        margin = np.zeros(len(label))
        cells = [
            i * num_bins + np.searchsorted(feature_edges, features[:, i])
            for i, feature_edges in enumerate(edges)
        ]
        roots = np.zeros(len(label), np.uint8)
        cell_dtype = np.min_scalar_type(len(edges) * num_bins)
        return cls(
            features,
            label,
            is_fit,
            edges,
            np.array(cells, cell_dtype),
            margin,
            probability(margin),
            roots,
        )

    def catch_up(self, trees: Sequence[np.ndarray]) -> "Block":
        if len(trees) > self.finished_trees:
            self.margin = add_trees(
                self.margin, trees[self.finished_trees :], self.features
            )
            self.up, self.nodes = probability(self.margin), np.zeros_like(self.nodes)
            self.level, self.finished_trees = 0, len(trees)
        return self

    def histogram(
        self, trees: Sequence[np.ndarray], current_tree: np.ndarray, level: int
    ) -> np.ndarray:
        """Sum the gradients and Hessians of the training rows by node at ``level``, feature and bin."""
        probs = self.catch_up(trees).up
        nodes = _traverse_tree(
            current_tree, self.features, self.nodes.astype(np.intp), level - self.level
        )
        self.nodes, self.level = (
            nodes.astype(np.min_scalar_type(len(current_tree))),
            level,
        )
        node_offsets = nodes - (2**level - 1)
        is_active = self.is_fit & (node_offsets >= 0)
        shape = (2**level, len(self.edges), self.edges.shape[1] + 1)
        cells = (
            self.cells + np.maximum(node_offsets, 0) * (shape[1] * shape[2])
        ).ravel()
        quantized = (
            np.rint(value / _UNIT) * is_active
            for value in (probs - self.label, probs * (1 - probs))
        )
        sums = [
            np.bincount(cells, np.tile(value, shape[1]), math.prod(shape))
            for value in quantized
        ]
        return np.reshape(sums, (2, *shape))

    def mistakes(self, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Return the misclassified and total row counts for the training and validation sets."""
        misclassified = (self.catch_up(trees).up > 0.5) != self.label
        return np.array(
            [
                [np.sum(misclassified & mask), np.sum(mask)]
                for mask in (self.is_fit, ~self.is_fit)
            ]
        )


class LocalRows:
    """Computes histograms and error counts for a group that is small enough for a single task."""

    def __init__(
        self, features: np.ndarray, label: np.ndarray, is_fit: np.ndarray, bins: int
    ):
        self.edges = np.array(
            [quantile_edges(values[is_fit], bins) for values in features.T], np.float64
        )
        self._blocks = [
            Block.of(*arrays, self.edges)
            for arrays in zip(*map(in_blocks, (features, label, is_fit)))
        ]

    def histogram(
        self, trees: Sequence[np.ndarray], current_tree: np.ndarray, level: int
    ) -> np.ndarray:
        return sum(
            block.histogram(trees, current_tree, level) for block in self._blocks
        )

    def mistakes(self, trees: Sequence[np.ndarray]) -> np.ndarray:
        return sum(block.mistakes(trees) for block in self._blocks)


def _split_level(
    tree: np.ndarray,
    level: int,
    hist: np.ndarray,
    edges: np.ndarray,
    settings: BoostingSettings,
) -> bool:
    """Apply each node's best split at ``level``, trying missing values on both sides. Return whether any was split."""
    total = hist[:, :, :1].sum(axis=-1)[..., None, None]
    left = hist[..., :-1].cumsum(axis=-1)[..., None, :]
    if hist[..., -1].any():
        left = np.concatenate([left, left + hist[..., -1, None, None]], axis=-2)
    right = total - left

    def score(grad_stats: np.ndarray) -> np.ndarray:
        return grad_stats[0] ** 2 / (grad_stats[1] + settings.ridge)

    def leaf_value(grad_stats: np.ndarray) -> float:
        return -settings.rate * grad_stats[0] / (grad_stats[1] + settings.ridge)

    gains = np.where(
        np.minimum(left[1], right[1]) >= settings.min_cover,
        score(left) + score(right) - score(total),
        0,
    )
    best_splits = gains.reshape(len(gains), -1).argmax(axis=1)
    if level == 0:
        tree["value"][0] = leaf_value(total.ravel())
    for offset, feature, missing_left, edge in zip(
        range(len(gains)), *np.unravel_index(best_splits, gains.shape[1:])
    ):
        split_index = (..., offset, feature, missing_left, edge)
        node = 2**level - 1 + offset
        if gains[split_index] > _MIN_GAIN:
            threshold = (
                edges[feature, edge]
                if edges[feature, edge] < edges[feature, -1]
                else np.inf
            )
            tree[node] = (
                feature,
                threshold,
                missing_left,
                0.0,
                gains[split_index],
                total[1, offset].item(),
            )
            tree["value"][2 * node + 1 : 2 * node + 3] = leaf_value(
                left[split_index]
            ), leaf_value(right[split_index])
    return bool(gains.max() > _MIN_GAIN)


def grow_trees(
    edges: np.ndarray, settings: BoostingSettings
) -> Generator[tuple, tuple, tuple[list, np.ndarray]]:
    """Train boosted trees, yielding for every pass over the data so that multiple fits can share a pass.

    Yields the arguments for :meth:`Block.histogram` and receives that histogram and the finished trees' error counts.
    Returns the trees up to the best round and, with early stopping, each round's training and validation error.
    """
    trees = []
    errors = np.empty((0, 2))
    early_stopping = settings.patience is not None
    while early_stopping or len(trees) < settings.rounds:
        tree = np.zeros(2 ** (settings.depth + 1) - 1, NODE)
        tree["feature"] = -1
        for level in range(settings.depth):
            histogram, error_counts = yield trees, tree, level
            if early_stopping and trees and level == 0:
                errors = np.vstack(
                    [errors, error_counts[:, 0] / np.maximum(error_counts[:, 1], 1)]
                )
                best_round = int(errors[:, 1].argmin()) + 1
                if len(trees) == min(settings.rounds, best_round + settings.patience):
                    return trees[:best_round], errors
            if not _split_level(tree, level, histogram * _UNIT, edges, settings):
                break
        trees.append(tree)
    return trees, errors
