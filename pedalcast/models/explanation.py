"""Decompose predictions into additive contributions per feature group.

A node's expected value is its tree's mean output over the training rows that reach it. Each split on a row's decision
path attributes the change in expected value to its feature's group, so the contributions depend only on the leaf.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from pedalcast.models.boosting import Booster, feature_array
from pedalcast.models.leaf_masks import LeafMasks
from pedalcast.models.trees import (
    ROOT_NODE_ID,
    Node,
    sort_leaves_left_to_right,
    path_to,
)
from pedalcast.shipping import ship_package


def with_contributions(
    booster: Booster,
    features_df: DataFrame,
    feature_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add ``prediction``, ``base_value`` and a ``<group>_part`` per group. Base value and parts sum to the unclipped prediction."""
    base_value, contribution_nodes = _compute_node_contributions(
        booster, feature_groups
    )
    ship_package(features_df.sparkSession)
    broadcast_trees = features_df.sparkSession.sparkContext.broadcast(
        LeafMasks.of(contribution_nodes, booster.columns)
    )

    @arrow_udf("array<double>")
    def sum_contributions(feature_values: pa.Array) -> pa.Array:
        sums = broadcast_trees.value.scores(
            feature_values.flatten()
            .to_numpy()
            .reshape(-1, len(broadcast_trees.value.masks))
        )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(sums.ravel()), sums.shape[1]
        ).cast(pa.list_(pa.float64()))

    scored_df = booster.predict(
        features_df.withColumn(
            "_parts", sum_contributions(feature_array(booster.columns))
        )
    )
    contribution_columns = {
        f"{group}_part": col("_parts")[i] for i, group in enumerate(feature_groups)
    }
    return scored_df.withColumns(
        {"base_value": lit(base_value), **contribution_columns}
    ).drop("_parts")


def _compute_node_contributions(
    booster: Booster, feature_groups: Mapping[str, Sequence[str]]
) -> tuple[float, list[Node]]:
    """Return the sum of the roots' expected values, and all nodes with leaf values replaced by per-group contributions."""
    group_index_by_feature = {
        name: i for i, names in enumerate(feature_groups.values()) for name in names
    }
    base_value, contribution_nodes = 0.0, []
    for _, tree_rows in groupby(
        sorted(booster.nodes.collect(), key=lambda node: node[:2]),
        lambda node: node.boost_round,
    ):
        nodes = {node.node_id: node for node in map(Node._make, tree_rows)}
        leaves = sort_leaves_left_to_right(
            node_id for node_id, node in nodes.items() if node.feature is None
        )
        expected_values = defaultdict(float)
        for leaf in leaves:
            for node_id in path_to(leaf):
                expected_values[node_id] += (
                    nodes[leaf].leaf_value
                    * nodes[leaf].node_rows
                    / nodes[node_id].node_rows
                )
        base_value += expected_values[ROOT_NODE_ID]
        for leaf in leaves:
            contributions = np.zeros(len(feature_groups))
            for parent, child in pairwise(path_to(leaf)):
                contributions[group_index_by_feature[nodes[parent].feature]] += (
                    expected_values[child] - expected_values[parent]
                )
            nodes[leaf] = nodes[leaf]._replace(leaf_value=contributions)
        contribution_nodes += nodes.values()
    return base_value, contribution_nodes
