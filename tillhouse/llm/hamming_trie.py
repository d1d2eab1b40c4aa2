"""Hamming distance self-join of 64-bit values using path-compressed binary tries."""

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets

BITS = 64

_PAIRS_PER_BATCH = 1 << 16
_PREFIX_MASKS = np.array(
    [(1 << BITS) - (1 << BITS - n) for n in range(BITS + 1)], np.uint64
)


class Tries:
    """A forest of tries. `values` must be distinct and ascending within each run of `trie_ids`.

    Node i is the leaf for value i. Node `len(values) + i` branches between values i and i + 1.
    """

    def __init__(self, trie_ids: np.ndarray, values: np.ndarray) -> None:
        self.leaves = num_leaves = len(values)
        self.prefix = np.tile(values, 2)
        self.depth = np.full(2 * num_leaves, BITS, np.uint8)
        self.first, self.last = np.tile(np.arange(num_leaves), (2, 2))
        self.zero, self.one = np.zeros((2, 2 * num_leaves), np.int64)

        splits = np.flatnonzero(trie_ids[1:] == trie_ids[:-1])
        self.forks = num_leaves + splits
        diff_bits = values[splits] ^ values[splits + 1]
        self.depth[self.forks] = BITS - np.searchsorted(~_PREFIX_MASKS[::-1], diff_bits)

        # Build bottom-up: each branch node joins the subtries on either side of its split point.
        root_by_end = np.arange(num_leaves)
        root_by_start = np.arange(num_leaves)
        for depth in np.unique(self.depth[self.forks])[::-1]:
            idx = splits[self.depth[self.forks] == depth]
            nodes = num_leaves + idx
            self.zero[nodes], self.one[nodes] = root_by_end[idx], root_by_start[idx + 1]
            self.first[nodes], self.last[nodes] = (
                self.first[root_by_end[idx]],
                self.last[root_by_start[idx + 1]],
            )
            root_by_start[self.first[nodes]] = root_by_end[self.last[nodes]] = nodes

    def components(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the smallest leaf index in its connected component.

        Leaves of the same trie share an edge if their Hamming distance is at most `max_distance`.
        Nodes are traversed in pairs, expanding the shallower one first. A pair is pruned when its
        prefixes differ in more than `max_distance` bits, or when all its leaves are already
        connected. The latter avoids visiting every edge of a dense cluster.
        """
        labels = np.arange(self.leaves)
        node_labels = self._single_leaders(labels)
        stack = [(self.zero[self.forks], self.one[self.forks])]
        edges = []
        num_edges = 0
        while stack:
            upper, lower = stack.pop()
            if len(upper) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(upper, 2), np.array_split(lower, 2))
                continue
            swap = self.depth[upper] > self.depth[lower]
            upper, lower = np.where(swap, lower, upper), np.where(swap, upper, lower)
            prefix_masks = _PREFIX_MASKS[self.depth[upper]]
            distances = np.bitwise_count(
                (self.prefix[upper] ^ self.prefix[lower]) & prefix_masks
            )
            active = (distances <= max_distance) & (
                node_labels[upper] != node_labels[lower]
            )
            matched = active & (upper < self.leaves)
            to_expand = active & (upper >= self.leaves)
            if to_expand.any():
                children = np.concatenate(
                    (self.zero[upper[to_expand]], self.one[upper[to_expand]])
                )
                stack.append((children, np.tile(lower[to_expand], 2)))
            edges.append((upper[matched], lower[matched]))
            num_edges += matched.sum()
            if num_edges > self.leaves or not stack:
                labels = union_components(labels, *map(np.concatenate, zip(*edges)))
                node_labels = self._single_leaders(labels)
                edges = []
                num_edges = 0
        return labels

    def _single_leaders(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by each node's leaves, or the node's own index if they differ."""
        change_counts = counts_to_offsets(labels[1:] != labels[:-1])
        is_uniform = change_counts[self.first] == change_counts[self.last]
        return np.where(is_uniform, labels[self.first], np.arange(2 * self.leaves))


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and label each item with its component's minimum."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels
