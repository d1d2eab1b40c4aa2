"""Array representation of a fitted random forest for pruning, scoring and feature attribution."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class FlattenedForest:
    """All nodes of a forest stored as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    probability: np.ndarray
    active_share: np.ndarray
    tested: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame) -> FlattenedForest:
        # Safe to collect: node count is bounded by tree count and depth, not training set size.
        table = nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        tree_ids = columns.pop("tree")
        roots = np.flatnonzero(columns.pop("node") == 0)
        children = {side: roots[tree_ids] + columns[side] for side in ("left", "right")}
        return cls(roots, **columns | children)

    def cut_to(self, max_depth: int) -> FlattenedForest:
        """Return the forest pruned as if training had stopped at `max_depth`.

        As in any fitted forest, a split is kept only if its descendant leaves predict different
        classes.
        """
        levels, nodes = [], self.roots
        for _ in range(max_depth):
            internal_nodes = nodes[self.left[nodes] != nodes]
            levels.append(internal_nodes)
            nodes = np.concatenate(
                [self.left[internal_nodes], self.right[internal_nodes]]
            )

        predicts_churn = self.probability > self.active_share
        keep_split = np.zeros(len(self.left), bool)
        for internal_nodes in reversed(levels):
            left = self.left[internal_nodes]
            right = self.right[internal_nodes]
            keep_split[internal_nodes] = (
                keep_split[left]
                | keep_split[right]
                | (predicts_churn[left] != predicts_churn[right])
            )
        left, right = np.where(
            keep_split, [self.left, self.right], np.arange(len(keep_split))
        )
        return replace(self, left=left, right=right)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's churn probability, bit-for-bit identical to `ChurnModel.predict`."""
        active, churned = np.zeros((2, len(features)))
        for root in self.roots:
            leaf = root
            for _, child in self._steps(root, features):
                leaf = child
            active += self.active_share[leaf]
            churned += self.probability[leaf]
        return churned / (active + churned)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return, per row, the change in churn probability attributed to each feature's splits."""
        attributions = np.zeros(features.shape)
        row_indices = np.arange(len(features))
        for root in self.roots:
            for node, child in self._steps(root, features):
                attributions[row_indices, self.tested[node]] += (
                    self.probability[child] - self.probability[node]
                )
        return attributions / len(self.roots)

    def _steps(
        self, root: int, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse one tree level by level, yielding the current and next node for every row."""
        node = np.full(len(features), root)
        row_indices = np.arange(len(features))
        while ((left := self.left[node]) != node).any():
            goes_left = features[row_indices, self.tested[node]] <= self.threshold[node]
            child = np.where(goes_left, left, self.right[node])
            yield node, child
            node = child
