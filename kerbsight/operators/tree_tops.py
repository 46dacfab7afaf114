"""Bit-parallel traversal of the top levels of many trees, with 64 rows per machine word.

A forest's nodes share few distinct split conditions. Each is evaluated once per batch into a
bitmap with one bit per row, so a node can partition its rows with two bitwise operations.
"""

from typing import NamedTuple, Self

import numpy as np

# The cost doubles with each level's node count. Past this depth, per-row traversal is cheaper.
TOP_LEVELS = 8


class TreeTopIndex(NamedTuple):
    """Each feature's distinct thresholds, and the split condition index of each (tree, node).

    The root is node 1, and node n has left child 2n and right child 2n + 1.
    """

    thresholds: list[np.ndarray]
    questions: np.ndarray

    @classmethod
    def of(cls, feature: np.ndarray, threshold: np.ndarray) -> Self:
        """Build the index from (tree, node) split arrays that cover complete levels."""
        feature = feature[:, : 1 << TOP_LEVELS]
        threshold = threshold[:, : 1 << TOP_LEVELS]
        thresholds = []
        condition_ids = np.zeros(feature.shape, np.int32)
        for feature_id in range(feature.max() + 1):
            distinct, inverse = np.unique(
                threshold[feature == feature_id], return_inverse=True
            )
            condition_ids[feature == feature_id] = inverse + sum(map(len, thresholds))
            thresholds.append(distinct)
        return cls(thresholds, condition_ids)

    @property
    def levels(self) -> int:
        """The number of tree levels covered by the index."""
        return self.questions.shape[1].bit_length() - 1

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmap per split condition marking the rows that go right. NaNs go right."""
        columns = np.zeros(
            (len(self.thresholds), len(rows) + -len(rows) % 64), rows.dtype
        )
        columns[:, : len(rows)] = rows.T[: len(columns)]
        left_masks = (
            column <= cuts[:, None] for column, cuts in zip(columns, self.thresholds)
        )
        return ~np.concatenate([np.packbits(mask, axis=1) for mask in left_masks]).view(
            np.uint64
        )

    def exits(self, tree: int, bitmaps: np.ndarray) -> np.ndarray:
        """Return the node each row reaches after the indexed levels, numbered from the left.

        The result is padded to a multiple of 64 rows.
        """
        node_bitmaps = np.empty((1 << self.levels, bitmaps.shape[1]), np.uint64)
        node_bitmaps[0] = ~np.uint64(0)
        nodes = np.ones(1, np.intp)
        path = np.zeros(64 * bitmaps.shape[1], np.uint8)
        for _ in range(self.levels):
            left = node_bitmaps[: len(nodes)]
            right = node_bitmaps[len(nodes) : 2 * len(nodes)]
            take(bitmaps, self.questions[tree][nodes], out=right)
            right &= left
            left ^= right
            path += path + np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        return path


def take(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather along axis 0. Indices must be in range, as the faster "wrap" mode skips bounds errors."""
    return values.take(indices, axis=0, out=out, mode="wrap")
