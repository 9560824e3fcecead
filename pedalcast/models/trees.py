"""Regression trees stored as numbered nodes, with pruning to a maximum leaf count and export to MLlib for scoring.

The root is node 1. Node n sends the rows whose feature is at most its threshold to node 2n, the others to 2n + 1.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    struct,
    when,
)

from pedalcast.runtime import run_concurrently, new_scratch_folder
from pedalcast.sources.files import HadoopFolder

ROOT_NODE_ID = 1
NODE_SCHEMA = """boost_round int, node_id int, feature string, threshold double, leaf_value double,
    node_rows bigint"""


class Node(NamedTuple):
    """A row of ``NODE_SCHEMA``. A leaf has no feature or threshold, and only a leaf has a value."""

    boost_round: int
    node_id: int
    feature: str | None
    threshold: float | None
    leaf_value: float | None
    node_rows: int


@dataclass(frozen=True)
class Shape:
    """A tree's splits, as (feature index, threshold) by node ID, and the node ID that each unpruned leaf maps to."""

    splits: Mapping[int, tuple[int, float]]
    leaves: Sequence[int]

    @classmethod
    def of(cls, splits: Mapping[int, tuple[int, float]]) -> Self:
        nodes = [
            ROOT_NODE_ID,
            *(2 * node + side for node in sorted(splits) for side in (0, 1)),
        ]
        return cls(splits, [node for node in nodes if node not in splits])

    def node_totals(self, leaf_totals: Mapping[int, float]) -> dict[int, float]:
        """Roll up totals keyed by index in ``leaves`` into totals for every node."""
        totals = defaultdict(int)
        for leaf_index, leaf_total in leaf_totals.items():
            for node in path_to(self.leaves[leaf_index]):
                totals[node] += leaf_total
        return totals

    def pruned(
        self,
        row_counts: Mapping[int, float],
        sums: Mapping[int, float],
        max_leaves: int,
    ) -> Self:
        """Prune to at most ``max_leaves``, keeping splits best-first from the root by squared-error reduction."""

        def gain(node: int) -> float:
            left, right, parent = (
                sums[node_id] ** 2 / row_counts[node_id]
                for node_id in (2 * node, 2 * node + 1, node)
            )
            return left + right - parent

        retained_splits = {}
        frontier = [(0.0, ROOT_NODE_ID)] if self.splits else []
        while frontier and len(retained_splits) + 1 < max_leaves:
            _, node = heapq.heappop(frontier)
            retained_splits[node] = self.splits[node]
            for child in filter(self.splits.__contains__, (2 * node, 2 * node + 1)):
                heapq.heappush(frontier, (-gain(child), child))
        return type(self)(
            retained_splits,
            [
                next(node for node in path_to(leaf) if node not in retained_splits)
                for leaf in self.leaves
            ],
        )


def path_to(node: int) -> list[int]:
    """Return the node IDs on the path from the root to ``node``."""
    return [node >> levels for levels in reversed(range(node.bit_length()))]


def sort_leaves_left_to_right(nodes: Iterable[int]) -> list[int]:
    """Sort leaves to match MLlib's leaf index order."""
    return sorted(nodes, key=path_to)


def matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build a constant 2D array of doubles. One JSON string is much faster to plan than a literal per element."""
    return from_json(lit(json.dumps(rows)), "array<array<double>>")


def to_mllib_model(
    nodes: DataFrame, columns: Sequence[str], rounds: int
) -> GBTRegressionModel:
    """Convert a node table to a model that sums its trees in the JVM. MLlib only accepts prebuilt trees from disk."""
    folder = new_scratch_folder(nodes.sparkSession, "trees")
    write_mllib_model(nodes, columns, rounds, folder)
    return GBTRegressionModel.load(folder)


def write_mllib_model(
    nodes: DataFrame, columns: Sequence[str], rounds: int, folder: str
) -> None:
    """Write a node table to a new ``folder`` in the format that ``GBTRegressionModel.load`` reads."""
    spark = nodes.sparkSession
    is_split = col("feature").isNotNull()
    feature_index = array_position(lit(list(columns)), col("feature")) - 1
    split = struct(
        coalesce(feature_index, lit(-1)).cast("int").alias("featureIndex"),
        array_compact(array("threshold")).alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        (col("place") - 1).alias("id"),
        expr("coalesce(leaf_value, 0D) AS prediction"),
        lit(0.0).alias("impurity"),
        expr("array(double(node_rows), 0D, 0D) AS impurityStats"),
        col("node_rows").alias("rawCount"),
        lit(0.0).alias("gain"),
        when(is_split, 2 * col("splits") - 1).otherwise(-1).alias("leftChild"),
        when(is_split, 2 * col("splits")).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    # With breadth-first numbering, the children of the k-th split are nodes 2k - 1 and 2k.
    level_order_window = "OVER (PARTITION BY boost_round ORDER BY node_id)"
    numbered_nodes = nodes.coalesce(1).selectExpr(
        "*",
        "boost_round - 1 AS treeID",
        f"row_number() {level_order_window} AS place",
        f"int(count(feature) {level_order_window}) AS splits",
    )

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        parameters = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps({**base_fields, **parameters, "timestamp": 0, **extra_fields})

    trees_metadata = spark.range(rounds, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTreeRegressionModel")).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    run_concurrently(
        spark,
        lambda: numbered_nodes.select(
            "treeID", node_data.alias("nodeData")
        ).write.parquet(f"{folder}/data"),
        lambda: trees_metadata.write.parquet(f"{folder}/treesMetadata"),
    )
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(columns), numTrees=rounds
    )
    HadoopFolder(spark, f"{folder}/metadata").publish_text("model.json", model_metadata)
