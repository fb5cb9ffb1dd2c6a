"""Naive isolation forest used as a reference implementation in tests."""

import math

import numpy as np

Tree = dict[int, tuple[int, int | None, float | None]]


def average_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_tree(
    x: np.ndarray, remaining_depth: int, rng: np.random.Generator, node: int = 1
) -> Tree:
    """Build an isolation tree as a mapping from node number to (size, feature, threshold)."""
    splittable_features = np.flatnonzero(x.min(axis=0) < x.max(axis=0))
    if not remaining_depth or not len(splittable_features):
        return {node: (len(x), None, None)}
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(
        x[:, feature].min(), np.nextafter(x[:, feature].max(), -np.inf)
    )
    left_mask = x[:, feature] <= threshold
    children = grow_tree(x[left_mask], remaining_depth - 1, rng, 2 * node) | grow_tree(
        x[~left_mask], remaining_depth - 1, rng, 2 * node + 1
    )
    return {node: (len(x), feature, threshold)} | children


def path_lengths(tree: Tree, x: np.ndarray, node: int = 1) -> np.ndarray:
    size, feature, threshold = tree[node]
    lengths = np.full(len(x), node.bit_length() - 1 + average_path_length(size), float)
    if feature is not None and threshold is not None:
        left_mask = x[:, feature] <= threshold
        lengths[left_mask] = path_lengths(tree, x[left_mask], 2 * node)
        lengths[~left_mask] = path_lengths(tree, x[~left_mask], 2 * node + 1)
    return lengths


def scores(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    sample_size = trees[0][1][0]
    return -(
        2
        ** (
            -np.mean([path_lengths(tree, x) for tree in trees], axis=0)
            / average_path_length(sample_size)
        )
    )


def compute_reference_scores(
    x_train: np.ndarray, x: np.ndarray | None = None
) -> np.ndarray:
    """Fit an independently seeded forest of 100 trees and score ``x`` (the training data by default)."""
    rng = np.random.default_rng(2024)
    sample_size = min(256, len(x_train))
    trees = [
        grow_tree(
            rng.permutation(x_train)[:sample_size],
            math.ceil(math.log2(sample_size)),
            rng,
        )
        for _ in range(100)
    ]
    return scores(trees, x_train if x is None else x)


def trees_from_node_rows(rows: list[dict]) -> list[Tree]:
    trees: dict[int, Tree] = {}
    for row in rows:
        trees.setdefault(row["tree_id"], {})[row["node_no"]] = (
            row["size"],
            row["feature_idx"],
            row["threshold"],
        )
    return list(trees.values())
