"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004), vectorized across all groups of suffixes.

Multikey quicksort orders the suffixes up to a shallow depth. Suffixes that are still tied share long prefixes, which
would take quicksort many passes, so each tied group is sorted with a blind trie instead.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapewatch.llm.arrays import sliding_uint64, lengths_to_offsets

SHALLOW_BYTES = 16

_PAIR_BATCH_SIZE = 2048
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``length`` bytes. Every suffix must be at least that long.

    Tied suffixes share the lowest rank of their group. Bucket ids must be small, non-negative integers.
    """
    sizes = np.bincount(buckets)
    ranks = lengths_to_offsets(sizes)[buckets]
    # A random order gives random pivots and balanced tries. It does not affect the ranks.
    tied = np.random.default_rng(0).permutation(np.flatnonzero(sizes[buckets] > 1))
    ranks[tied] += _multikey_quicksort(
        data, starts[tied], buckets[tied], min(SHALLOW_BYTES, length // 8 * 8)
    )
    tied = tied[np.bincount(ranks)[ranks[tied]] > 1]
    ranks[tied] += _BlindTries(
        data, starts[tied], _to_dense_labels(ranks[tied]), length
    ).ranks()
    return ranks


def first_difference(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return the first differing bit index for each pair of ``length``-byte substrings, or ``8 * length`` if equal."""
    bits = np.empty(len(left), np.int64)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        windows = sliding_window_view(data, length)
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        byte_offsets = (windows[left[batch]] != windows[right[batch]]).argmax(axis=1)
        diff = data[left[batch] + byte_offsets] ^ data[right[batch] + byte_offsets]
        bits[batch] = np.where(
            diff, 8 * byte_offsets + _LEADING_ZEROS[diff], 8 * length
        )
    return bits


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes within each group by their first ``depth`` bytes, compared as 8-byte keys.

    Each pass does a three-way partition of every group around a pivot. Only the equal partition advances to its next
    key.
    """
    all_keys = sliding_uint64(data, ">")
    ranks = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts) if depth else 0)
    matched_bytes = np.zeros(len(starts), np.int64)
    while len(active):
        keys = all_keys[starts[active] + matched_bytes].astype(np.uint64)
        pivots = np.empty(groups.max() + 1, np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        partitions = 3 * groups + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(partitions)
        offsets = lengths_to_offsets(sizes)
        ranks[active] += offsets[partitions] - offsets[3 * groups]
        matched_bytes += 8 * (keys == pivot)
        pending = np.flatnonzero((sizes[partitions] > 1) & (matched_bytes < depth))
        active = active[pending]
        matched_bytes = matched_bytes[pending]
        groups = _to_dense_labels(partitions[pending])
    return ranks


def _to_dense_labels(labels: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(np.bincount(labels) > 0)[labels]


class _BlindTries:
    """One compressed binary trie per group. Nodes store only the index of their branching bit, not any text.

    Inserting suffix ``n`` creates node ``n``, with its children in slots ``2n`` and ``2n + 1``. The root slots come
    after all child slots. A slot holds a node index or, for a leaf, the bitwise complement of the suffix index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
    ):
        self.data = data
        self.starts = starts
        self.length = length
        self.suffixes = np.arange(len(starts))
        self.roots = 2 * len(starts) + groups
        self.branch_bits = np.zeros(len(starts), np.int64)
        self.slots = np.empty(3 * len(starts), np.int64)
        self.slots[self.roots] = ~self.suffixes
        pending = np.flatnonzero(self.slots[self.roots] != ~self.suffixes)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes to the left of its leaf."""
        ranks, left_counts = np.zeros((2, len(self.suffixes)), np.int64)
        suffixes = self.suffixes
        nodes = self.slots[self.roots]
        while len(suffixes := suffixes[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            sides = self._sides(suffixes, nodes)
            np.add.at(left_counts, nodes, 1 - sides)
            ranks[suffixes] += sides * left_counts[nodes]
            nodes = self.slots[2 * nodes + sides]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert each suffix by descending to a leaf, comparing with only that leaf and branching where they differ.

        A suffix equal to its leaf needs no node. Each slot accepts one new node per call; conflicting suffixes are
        returned for retry.
        """
        n_bits = 8 * self.length
        leaves = ~self.slots[self._descend(suffixes, np.full(len(suffixes), n_bits))]
        diff_bits = first_difference(
            self.data, self.starts[suffixes], self.starts[leaves], self.length
        )
        suffixes = suffixes[diff_bits < n_bits]
        diff_bits = diff_bits[diff_bits < n_bits]
        slots, insert_idx = np.unique(
            self._descend(suffixes, diff_bits), return_index=True
        )
        nodes = suffixes[insert_idx]
        self.branch_bits[nodes] = diff_bits[insert_idx]
        sides = self._sides(nodes, nodes)
        self.slots[2 * nodes + sides] = ~nodes
        self.slots[2 * nodes + 1 - sides] = self.slots[slots]
        self.slots[slots] = nodes
        return np.delete(suffixes, insert_idx)

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the slot each suffix reaches by following the branches before its stop bit."""
        slots = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.slots[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._sides(suffixes[active], nodes)
        return slots

    def _sides(self, suffixes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        bits = self.branch_bits[nodes]
        return (self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))) & 1
