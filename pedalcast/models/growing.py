"""Level-wise growth of multiple trees on the same gradients, with one pass over the data per level.

After each level, a tree is pruned to ``max_leaves`` and only the remaining leaves are expanded. Deeper splits can
displace an existing split but never restore a pruned one, so the result is the same as pruning a fully grown tree.

Histograms are only built for the smaller child of each split. The sibling's histogram is derived by subtraction from
the parent's, which is exact because histograms hold integers.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise
from threading import Lock

import numpy as np

from pedalcast.models.blocks import BATCH_NODES, NodeBatch
from pedalcast.models.matrix import ROOT_BATCH, TrainingMatrix
from pedalcast.models.trees import ROOT_NODE_ID, Shape

# Fraction of features sampled for each split when multiple trees are grown together.
FEATURE_SUBSAMPLE_RATE = 0.5
# Number of node histograms searched per batch, chosen so that they fit in the CPU cache.
SPLIT_SEARCH_BATCH_SIZE = 32

# Concurrent split searches contend for the GIL on every NumPy call, which doubles their runtime.
_split_search_lock = Lock()


@dataclass
class GrownTree:
    """Per-node splits as (feature index, last bin of the left child), training row counts and gradient sums."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)
    sums: dict[int, int] = field(default_factory=dict)

    def can_split(self, node: int, min_leaf_rows: int) -> bool:
        return self.rows[node] >= 2 * min_leaf_rows

    def sides(self, node: int) -> list[int]:
        """Return the children of ``node`` in ascending order of row count."""
        return sorted((2 * node, 2 * node + 1), key=self.rows.get)


def grow_trees(
    matrix: TrainingMatrix,
    count: int,
    seed: int,
    *,
    loss: str,
    max_depth: int,
    max_leaves: int,
    min_leaf_rows: int
) -> list[GrownTree]:
    """Grow ``count`` trees on the current gradients. Feature subsampling is disabled for a single tree."""
    trees = [GrownTree() for _ in range(count)]
    feature_count = len(matrix.starts) - 1
    feature_mask = np.arange(feature_count) < math.ceil(
        feature_count * (FEATURE_SUBSAMPLE_RATE if count > 1 else 1)
    )
    rng = np.random.default_rng(seed % 2**64)
    (root_hist,) = matrix.histograms([ROOT_BATCH], loss)
    level_hists = [{ROOT_NODE_ID: root_hist}] * count
    # Run at least once, because a tree with no splits still needs its root totals.
    for depth in range(max(max_depth, 1)):
        parent_hists = []
        with _split_search_lock:
            for tree, hists in zip(trees, level_hists):
                frontier = [
                    node
                    for node in sorted(hists)
                    if node == ROOT_NODE_ID or tree.can_split(node, min_leaf_rows)
                ]
                for nodes in batched(frontier, SPLIT_SEARCH_BATCH_SIZE):
                    features = rng.permuted(
                        np.tile(feature_mask, (len(nodes), 1)), axis=1
                    )
                    best_splits = _best_splits(
                        [hists[node] for node in nodes],
                        features,
                        matrix.starts,
                        min_leaf_rows,
                    )
                    for node, (split, totals) in zip(nodes, best_splits):
                        for node_id, (row_count, gradient_sum) in zip(
                            (node, 2 * node, 2 * node + 1), totals
                        ):
                            tree.rows[node_id], tree.sums[node_id] = (
                                row_count,
                                gradient_sum,
                            )
                        if split and depth < max_depth:
                            tree.splits[node] = split
                if len(tree.splits) >= max_leaves:
                    tree.splits = (
                        Shape.of(tree.splits)
                        .pruned(tree.rows, tree.sums, max_leaves)
                        .splits
                    )
                larger_children = [
                    tree.sides(node)[1] for node in frontier if node in tree.splits
                ]
                nodes_to_expand = [
                    child // 2
                    for child in larger_children
                    if tree.can_split(child, min_leaf_rows)
                ]
                parent_hists.append({node: hists[node] for node in nodes_to_expand})
        if depth + 1 >= max_depth or not any(parent_hists):
            break
        level_hists = _compute_child_histograms(matrix, trees, parent_hists, loss)
    return trees


def _compute_child_histograms(
    matrix: TrainingMatrix,
    trees: Sequence[GrownTree],
    parent_hists: Sequence[Mapping[int, np.ndarray]],
    loss: str,
) -> Iterator[dict[int, np.ndarray]]:
    """Return each tree's histograms for both children of every split, using one pass and histogram subtraction."""
    smaller_children = [
        [tree.sides(node)[0] for node in parents]
        for tree, parents in zip(trees, parent_hists)
    ]
    batches = [
        NodeBatch(tree.splits, batch)
        for tree, nodes in zip(trees, smaller_children)
        for batch in batched(nodes, BATCH_NODES)
    ]
    return _add_sibling_histograms(
        matrix.histograms(batches, loss), smaller_children, parent_hists
    )


def _add_sibling_histograms(
    histograms: Iterator[np.ndarray],
    smaller_children: Sequence[Sequence[int]],
    parent_hists: Sequence[Mapping[int, np.ndarray]],
) -> Iterator[dict[int, np.ndarray]]:
    for nodes, parents in zip(smaller_children, parent_hists):
        child_hists = {node: next(histograms).copy() for node in nodes}
        yield child_hists | {
            node ^ 1: parents[node // 2] - hist for node, hist in child_hists.items()
        }


def _best_splits(
    histograms: Sequence[np.ndarray],
    features: np.ndarray,
    starts: Sequence[int],
    min_leaf_rows: int,
) -> Iterator[tuple]:
    """Yield each node's best split, or None, with the (row count, gradient sum) of the node and any children.

    The best split is the one that reduces squared error the most. Every non-empty bin of the node's sampled
    ``features`` is evaluated as the first bin of the right child. Ties go to the lowest feature index, then bin.
    """
    bin_counts = [*np.diff(starts), 1]
    cell_masks = np.repeat(
        np.column_stack([features, np.ones(len(features), bool)]), bin_counts, axis=1
    )
    node_cells = [
        np.logical_and(mask, hist[0]).nonzero()[0]
        for mask, hist in zip(cell_masks, histograms)
    ]
    stats = np.concatenate(
        [hist.take(cells, axis=1) for hist, cells in zip(histograms, node_cells)],
        axis=1,
    )
    cells = np.concatenate(node_cells)
    lengths = [len(indices) for indices in node_cells]
    feature_ids = np.repeat(np.arange(len(bin_counts)), bin_counts).take(cells)
    node_ends = np.cumsum(lengths) - 1
    is_feature_end = np.append(feature_ids[1:] != feature_ids[:-1], True)
    is_feature_end[node_ends] = True
    feature_ends = np.flatnonzero(is_feature_end)

    cum_stats = np.cumsum(stats, axis=1)
    right = (
        np.repeat(cum_stats[:, feature_ends], np.diff(feature_ends, prepend=-1), axis=1)
        - cum_stats
        + stats
    )
    left = np.repeat(stats[:, node_ends], lengths, axis=1) - right
    (left_rows, left_sums), (right_rows, right_sums) = left.astype(
        np.float64
    ), right.astype(np.float64)
    gain = (
        np.square(left_sums / left_rows.clip(1, np.inf) - right_sums / right_rows)
        * left_rows
        * right_rows
    )
    gain *= np.minimum(left_rows, right_rows) >= min_leaf_rows

    node_offsets = [0, *(node_ends + 1).tolist()]
    best_idx = np.array(
        [start + gain[start:end].argmax() for start, end in pairwise(node_offsets)]
    )
    best_features = feature_ids[best_idx]
    prev_cells = np.where(best_idx > node_offsets[:-1], cells[best_idx - 1], 0)
    splits = zip(
        best_features.tolist(),
        np.maximum(prev_cells - np.take(starts, best_features), 0).tolist(),
    )
    totals = zip(
        stats[:, node_ends].T.tolist(),
        left[:, best_idx].T.tolist(),
        right[:, best_idx].T.tolist(),
    )
    for has_gain, split, node_totals in zip(gain[best_idx] > 0, splits, totals):
        yield (split, node_totals) if has_gain else (None, node_totals[:1])
