"""An R-tree over count vectors that finds candidate pairs of sets whose Jaccard similarity may meet a threshold.

Two sets share at most ``min(a[g], b[g])`` elements of group ``g``, so their overlap is at most the sum of those
minima. Applied to the upper corners of two bounding boxes, the same sum bounds every pair of points inside them.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
_NODE_PAIR_BATCH_SIZE = 256


class _BoundingBoxes(NamedTuple):
    """One level of the tree: each node's lower and upper corners and its minimum and maximum set size."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class RTree:
    """A bulk-loaded R-tree. The children of node ``i`` start at ``FANOUT * i``; ``levels`` run from points to root."""

    def __init__(self, points: np.ndarray):
        self.order = _bulk_load_order(points, np.arange(len(points)))
        ordered = points[self.order]
        sizes = ordered.sum(axis=1, dtype=np.int64)
        self.levels = [_BoundingBoxes(ordered, ordered, sizes, sizes)]
        while len(self.levels[-1].low) > 1:
            child_starts = np.arange(0, len(self.levels[-1].low), FANOUT)
            reducers = (np.minimum, np.maximum, np.minimum, np.maximum)
            self.levels.append(
                _BoundingBoxes(
                    *(
                        op.reduceat(values, child_starts)
                        for op, values in zip(reducers, self.levels[-1])
                    )
                )
            )

    def join(
        self, other: "RTree", percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate point pairs not pruned by the bound. A self-join yields each pair once."""
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, len(other.levels) - 1, root)]
        while stack:
            level, nodes, other_level, other_nodes = stack.pop()
            is_candidate = _may_meet_threshold(
                self.levels[level],
                nodes,
                other.levels[other_level],
                other_nodes,
                percent,
            )
            nodes = nodes[is_candidate]
            other_nodes = other_nodes[is_candidate]
            if level == other_level == 0:
                distinct = nodes != other_nodes if other is self else slice(None)
                yield self.order[nodes[distinct]], other.order[other_nodes[distinct]]
                continue
            child_level = max(level - 1, 0)
            other_child_level = max(other_level - 1, 0)
            for start in range(0, len(nodes), _NODE_PAIR_BATCH_SIZE):
                batch = slice(start, start + _NODE_PAIR_BATCH_SIZE)
                left, right = np.broadcast_arrays(
                    _child_indices(nodes[batch], level)[:, :, None],
                    _child_indices(other_nodes[batch], other_level)[:, None, :],
                )
                is_valid = (left < len(self.levels[child_level].low)) & (
                    right < len(other.levels[other_child_level].low)
                )
                if other is self:
                    is_valid &= left <= right
                stack.append(
                    (child_level, left[is_valid], other_child_level, right[is_valid])
                )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively bisect the points along their widest dimension, at subtree boundaries, until they fit one node."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = math.ceil(len(indices) / subtree_size) // 2 * subtree_size
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )


def _child_indices(nodes: np.ndarray, level: int) -> np.ndarray:
    """Return one row of child indices per node. At level 0, each point maps to itself."""
    return nodes[:, None] * FANOUT + np.arange(FANOUT) if level else nodes[:, None]


def _may_meet_threshold(
    boxes: _BoundingBoxes,
    nodes: np.ndarray,
    other_boxes: _BoundingBoxes,
    other_nodes: np.ndarray,
    percent: int,
) -> np.ndarray:
    max_overlap = np.minimum(boxes.high[nodes], other_boxes.high[other_nodes]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        max_overlap, np.minimum(boxes.largest[nodes], other_boxes.largest[other_nodes])
    )
    min_union = np.maximum(boxes.low[nodes], other_boxes.low[other_nodes]).sum(
        axis=1, dtype=np.int64
    )
    min_union = np.maximum(
        min_union,
        boxes.smallest[nodes] + other_boxes.smallest[other_nodes] - max_overlap,
    )
    return 100 * max_overlap >= percent * min_union
