"""Vectorized isolation tree construction and traversal, run by each task on its own rows."""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Node table columns. The root is node 1, and node n has children 2n and 2n + 1.
NODE_COLUMNS = ("tree_id", "node_no", "depth", "size", "feature_idx", "threshold")
EULER_GAMMA = 0.5772156649

# One array per node column. A leaf has NaN as its feature or threshold.
Nodes = dict[str, np.ndarray]

_NODE_BITS = 32
_NODE_MASK = (1 << _NODE_BITS) - 1
_BLOCK_ROWS = 256
_WORD_BITS = 64
_MIN_ROWS_FOR_INDEX = 5000
_MAX_INDEXED_NODES = 40_000


def expected_depth(size: np.ndarray | int) -> np.ndarray:
    """Return c(n), the average number of additional splits needed to isolate one of ``size`` rows."""
    n = np.maximum(size, 2.0)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n, size - 1.0
    )


def grow_trees(
    pool: np.ndarray, tree_ids: np.ndarray, sample_size: int, rng: np.random.Generator
) -> Nodes:
    """Grow all trees together, level by level, each on its own random subsample of ``pool``."""
    n_samples = min(sample_size, len(pool))
    max_depth = math.ceil(math.log2(n_samples))
    x = pool.take(
        np.concatenate(
            [rng.choice(len(pool), n_samples, replace=False) for _ in tree_ids]
        ),
        axis=0,
    )
    node_keys = np.repeat(tree_ids << _NODE_BITS | 1, n_samples)
    levels = []
    while len(node_keys):
        starts = np.flatnonzero(np.diff(node_keys, prepend=-1))
        sizes = np.diff(starts, append=len(node_keys))
        nodes = node_keys[starts]
        node_idx = np.arange(len(starts))
        feature_min = np.minimum.reduceat(x, starts)
        feature_max = np.maximum.reduceat(x, starts)
        feature = np.where(
            feature_max > feature_min, rng.random(feature_min.shape), -1
        ).argmax(axis=1)
        low = feature_min[node_idx, feature]
        high = feature_max[node_idx, feature]
        threshold = np.minimum(
            low + rng.random(len(node_idx)) * (high - low), np.nextafter(high, low)
        )
        should_split = (high > low) & (len(levels) < max_depth)
        node_fields = (
            nodes >> _NODE_BITS,
            nodes & _NODE_MASK,
            np.full(len(node_idx), len(levels)),
            sizes,
        )
        levels.append(
            (*node_fields, feature, np.where(should_split, threshold, np.nan))
        )

        feature_values = x.take(
            np.arange(0, x.size, x.shape[1]) + feature.repeat(sizes)
        )
        node_keys += (node_keys & _NODE_MASK) + (
            feature_values > threshold.repeat(sizes)
        )
        active_rows = np.flatnonzero(should_split.repeat(sizes))
        active_rows = active_rows[np.argsort(node_keys[active_rows], kind="stable")]
        x = x.take(active_rows, axis=0)
        node_keys = node_keys[active_rows]
    return dict(zip(NODE_COLUMNS, map(np.concatenate, zip(*levels))))


class Forest:
    """Node arrays sorted by tree and node number, linked by index. A leaf points to itself and never branches right."""

    def __init__(self, nodes: Nodes, sample_size: int):
        order = np.lexsort((nodes["node_no"], nodes["tree_id"]))
        self.tree_id, self.node_no, depth, self.size, feature, threshold = (
            nodes[c][order] for c in NODE_COLUMNS
        )
        self.inner = ~(np.isnan(feature) | np.isnan(threshold))
        self.feature = np.where(self.inner, feature, 0).astype(np.intp)
        self.threshold = np.where(self.inner, threshold, np.inf)
        self.path_length = depth + expected_depth(self.size)
        self.roots = np.flatnonzero(self.node_no == 1)
        node_keys = np.cumsum(self.node_no == 1) << _NODE_BITS | self.node_no
        self.left = np.searchsorted(node_keys, node_keys + self.node_no * self.inner)
        self._typical_path = expected_depth(sample_size)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of the reachable internal nodes at each depth, starting from the roots."""
        levels, nodes = [], self.roots
        while len(nodes := nodes[self.inner[nodes]]):
            levels.append(nodes)
            nodes = np.concatenate([self.left[nodes], self.left[nodes] + 1])
        return levels

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index in every tree, in blocks of rows that fit in the CPU cache."""
        for block in _split_into_blocks(x):
            row_starts = np.arange(len(block))[:, None] * x.shape[1]
            nodes = np.broadcast_to(self.roots, (len(block), len(self.roots)))
            for _ in self.levels:
                nodes = self.left.take(nodes) + (
                    block.take(row_starts + self.feature.take(nodes))
                    > self.threshold.take(nodes)
                )
            yield nodes

    def score_of(self, mean_path_length: np.ndarray) -> np.ndarray:
        return -np.exp2(-mean_path_length / self._typical_path)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Return scores in [-1, 0) for scaled rows. Lower is more anomalous."""
        use_index = (
            len(x) >= _MIN_ROWS_FOR_INDEX and len(self.left) <= _MAX_INDEXED_NODES
        )
        path_lengths = (
            self._index.path_lengths(x)
            if use_index
            else map(self.path_length.take, self.leaves(x))
        )
        # Sum in tree order so that index lookup and tree traversal give bit-identical scores.
        total = np.concatenate([block.cumsum(axis=1)[:, -1] for block in path_lengths])
        return self.score_of(total / len(self.roots))

    @cached_property
    def _index(self) -> "_LeafIndex":
        return _LeafIndex(self)


class _LeafIndex:
    """Leaf lookup based on QuickScorer (Lucchese et al., SIGIR 2015), three times as fast as tree traversal.

    Each leaf is an axis-aligned box in feature space. For each feature and each bin between its thresholds, a bitset
    marks the leaves that cover the bin. Intersecting the bitsets for a row's features gives exactly one leaf per tree.
    """

    def __init__(self, forest: Forest):
        n_features = forest.feature.max() + 1
        low, high = np.full((2, len(forest.left), n_features), np.nan)
        low[forest.roots], high[forest.roots] = -np.inf, np.inf
        for nodes in forest.levels:
            left = forest.left[nodes]
            feature = forest.feature[nodes]
            threshold = forest.threshold[nodes]
            low[left] = low[left + 1] = low[nodes]
            high[left] = high[left + 1] = high[nodes]
            high[left, feature] = np.minimum(high[nodes, feature], threshold)
            low[left + 1, feature] = np.maximum(low[nodes, feature], threshold)

        leaves = np.flatnonzero(~forest.inner & (low < high).all(axis=1))
        tree_ids = forest.tree_id[leaves]
        bit_idx = (
            np.arange(len(leaves)) - np.searchsorted(tree_ids, tree_ids)
        ) % _WORD_BITS
        word_idx = np.cumsum(bit_idx == 0) - 1
        self._paths = np.zeros((word_idx[-1] + 1, _WORD_BITS + 1))
        self._paths[word_idx, bit_idx] = forest.path_length[leaves]
        self._cuts = [
            np.unique(forest.threshold[forest.inner & (forest.feature == f)])
            for f in range(n_features)
        ]
        self._sets = []
        for bin_edges, lows, highs in zip(self._cuts, low[leaves].T, high[leaves].T):
            bit_flips = np.zeros((len(bin_edges) + 2, len(self._paths)), np.uint64)
            for bin_idx in (
                np.searchsorted(bin_edges, lows, "right"),
                np.searchsorted(bin_edges, highs) + 1,
            ):
                np.bitwise_xor.at(
                    bit_flips,
                    (bin_idx, word_idx),
                    np.uint64(1) << bit_idx.astype(np.uint64),
                )
            self._sets.append(np.bitwise_xor.accumulate(bit_flips))

    def path_lengths(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the path length per row and bitset word, or 0 where the row's leaf is in another word."""
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, values)
                for bin_edges, values in zip(self._cuts, x.T)
            ]
        )
        word_starts = np.arange(len(self._paths)) * (_WORD_BITS + 1)
        for block in _split_into_blocks(bins):
            intersection = self._sets[0].take(block[:, 0], axis=0)
            for bitsets, bin_idx in zip(self._sets[1:], block.T[1:]):
                intersection &= bitsets.take(bin_idx, axis=0)
            yield self._paths.take(
                word_starts + np.bitwise_count(intersection - np.uint64(1))
            )


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _BLOCK_ROWS + 1)
