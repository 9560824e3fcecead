"""Bitmask-based scoring of all trees at once, including perturbed rows that differ in only a few features.

Each feature value excludes some leaves of every tree, independently of the other features. With one bit per leaf, the
bitwise AND of the per-feature masks gives the leaves a row reaches, so perturbed rows can reuse the masks of their
unchanged features.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter, iand
from typing import NamedTuple, Self

import numpy as np

from pedalcast.models.blocks import BATCH_NODES
from pedalcast.models.trees import Node, path_to

# Number of 64-bit mask words per scoring batch. This bounds memory use regardless of the number of trees.
SCORING_BATCH_WORDS = 1 << 14
_ALL_LEAVES_MASK = (1 << BATCH_NODES) - 1


class LeafMasks(NamedTuple):
    """A tree ensemble encoded as 64-bit words with one bit per leaf.

    Attributes:
        thresholds: Per feature, the split thresholds of all trees in ascending order.
        masks: Per feature, the bitmasks of reachable leaves, indexed by the number of thresholds a value exceeds.
        values: Scalar or vector leaf values, indexed by word and bit. A trailing 0 is used for words with no bit set.
    """

    thresholds: Sequence[np.ndarray]
    masks: Sequence[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, nodes: Iterable[Node], columns: Sequence[str]) -> Self:
        by_round = attrgetter("boost_round")
        values = []
        branch_bits = {name: defaultdict(int) for name in columns}
        for _, tree_nodes in groupby(
            sorted(map(Node._make, nodes), key=by_round), by_round
        ):
            tree = {node.node_id: node for node in tree_nodes}
            for leaves in batched(
                (node for _, node in sorted(tree.items()) if node.feature is None),
                BATCH_NODES,
            ):
                for bit, leaf in enumerate(leaves):
                    for child in path_to(leaf.node_id)[1:]:
                        split = tree[child // 2]
                        branch_bits[split.feature][
                            split.threshold, child % 2, len(values)
                        ] |= (1 << bit)
                values.append(
                    np.zeros((BATCH_NODES + 1, *np.shape(leaves[0].leaf_value)))
                )
                values[-1][: len(leaves)] = [leaf.leaf_value for leaf in leaves]

        thresholds = [
            np.unique([threshold for threshold, _, _ in branches])
            for branches in branch_bits.values()
        ]
        masks = [
            np.full((len(cut_points) + 1, len(values)), _ALL_LEAVES_MASK, np.uint64)
            for cut_points in thresholds
        ]
        for branches, cut_points, mask in zip(branch_bits.values(), thresholds, masks):
            for (threshold, is_right, word), bits in branches.items():
                first_right_bin = cut_points.searchsorted(threshold) + 1
                mask[
                    (
                        slice(first_right_bin)
                        if is_right
                        else slice(first_right_bin, None)
                    ),
                    word,
                ] &= (
                    _ALL_LEAVES_MASK ^ bits
                )
        return cls(thresholds, masks, np.array(values))

    def parts(self, row_count: int) -> list[slice]:
        """Return slices that split ``row_count`` rows into scoring batches."""
        batch_size = math.ceil(SCORING_BATCH_WORDS / len(self.values))
        return [
            slice(start, start + batch_size)
            for start in range(0, row_count, batch_size)
        ]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of tree predictions for each feature row, scoring in batches."""
        sums = np.empty((len(rows), *self.values.shape[2:]))
        for batch in self.parts(len(rows)):
            feature_masks = (
                self._words(feature, rows[batch]) for feature in range(len(self.masks))
            )
            sums[batch] = self._summed(reduce(iand, feature_masks))
        return sums

    def mixed_scores(
        self,
        rows: np.ndarray,
        replacements: np.ndarray,
        spans: Iterable[tuple[int, int]],
    ) -> Iterator:
        """For each (first feature, count) span, score ``rows`` with those features taken from ``replacements``."""
        num_features = len(self.masks)
        prefix_masks, suffix_masks = np.empty(
            (2, num_features + 1, len(rows), len(self.values)), np.uint64
        )
        prefix_masks[0] = suffix_masks[num_features] = _ALL_LEAVES_MASK
        for feature in range(num_features):
            suffix_masks[feature] = self._words(feature, rows)
            np.bitwise_and(
                prefix_masks[feature],
                suffix_masks[feature],
                out=prefix_masks[feature + 1],
            )
        for feature in reversed(range(num_features)):
            suffix_masks[feature] &= suffix_masks[feature + 1]
        for start, count in spans:
            leaf_mask = prefix_masks[start] & suffix_masks[start + count]
            for feature in range(start, start + count):
                leaf_mask &= self._words(feature, replacements)
            yield self._summed(leaf_mask)

    def _summed(self, leaf_mask: np.ndarray) -> np.ndarray:
        num_words, values_per_word, *value_shape = self.values.shape
        leaf_indices = (
            np.bitwise_count(~leaf_mask & (leaf_mask - 1))
            + np.arange(num_words) * values_per_word
        )
        return (
            self.values.reshape(-1, *value_shape)
            .take(leaf_indices, axis=0, mode="wrap")
            .sum(axis=1)
        )

    def _words(self, feature: int, rows: np.ndarray) -> np.ndarray:
        return self.masks[feature].take(
            self.thresholds[feature].searchsorted(rows[:, feature]), axis=0
        )
