"""Batch scoring of station-hours, evaluating each tree once per station and city-hour instead of once per row."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from pedalcast.models.binning import Thresholds
from pedalcast.models.blocks import RowBlock, NodeRoutes, picked
from pedalcast.models.matrix import iter_row_blocks, compute_cell_offsets
from pedalcast.models.trees import Node, Shape

# Spark buffers a block's input rows until the UDF returns their scores.
SCORING_BATCH_ROWS = 1 << 17


class CompiledTrees(NamedTuple):
    """Leaf ``routes`` and ``values`` for each tree, over bins defined by the split ``thresholds`` of all trees."""

    thresholds: Thresholds
    routes: Sequence[Sequence[NodeRoutes]]
    values: Sequence[np.ndarray]

    @classmethod
    def of(cls, nodes: Iterable[Node], columns: Sequence[str]) -> Self:
        nodes = sorted(nodes)
        used_thresholds = {name: set() for name in columns}
        for node in filter(attrgetter("feature"), nodes):
            used_thresholds[node.feature].add(node.threshold)
        thresholds = {
            name: sorted(cut_points) for name, cut_points in used_thresholds.items()
        }
        bin_splits = {
            (name, threshold): (feature, last_bin)
            for feature, (name, cut_points) in enumerate(thresholds.items())
            for last_bin, threshold in enumerate(cut_points)
        }
        cell_offsets = compute_cell_offsets(thresholds)
        routes = []
        values = []
        for _, tree_nodes in groupby(nodes, attrgetter("boost_round")):
            tree = {node.node_id: node for node in tree_nodes}
            structure = Shape.of(
                {
                    n: bin_splits[node.feature, node.threshold]
                    for n, node in tree.items()
                    if node.feature
                }
            )
            routes.append(NodeRoutes.to_leaves(structure, cell_offsets))
            values.append(
                np.array([tree[leaf].leaf_value for leaf in structure.leaves])
            )
        return cls(thresholds, routes, values)

    def scores(self, block: RowBlock) -> np.ndarray:
        score = block.score.copy()
        for leaves, values in zip(block.routed(self.routes), self.values):
            score += picked(values, leaves)
        return score


def sum_tree_predictions(trees_bc: Broadcast, columns: Sequence[str]) -> Column:
    """Return a column with the sum of each row's leaf values across the broadcast ``CompiledTrees``."""

    @arrow_udf("double")
    def sum_leaf_values(features: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_row_blocks(
            map(_add_placeholder_labels, features),
            trees_bc.value.thresholds,
            0.0,
            SCORING_BATCH_ROWS,
        ):
            yield pa.array(trees_bc.value.scores(block))

    return sum_leaf_values(struct(*columns))


def _add_placeholder_labels(features: pa.StructArray) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_struct_array(features)
    return batch.append_column("demand", pa.repeat(0, len(batch))).append_column(
        "held", pa.repeat(False, len(batch))
    )
