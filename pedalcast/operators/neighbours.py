"""Exact k-nearest-neighbour search for stations across cities.

Candidates are recursively partitioned into a tree of cells, until each leaf holds only a few stations.
Each query station then traverses the tree twice, with one equi-join per level. The first pass is a beam search over
the nearest cells, which gives an upper bound on the neighbour distance. The second prunes cells beyond that bound.
The fraction of pairs compared falls as stations are added, but only slowly with many independent dimensions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    struct,
)

from pedalcast.functions.ranges import sql_double
from pedalcast.operators.ordering import SortOrder
from pedalcast.runtime import run_concurrently, materialize, partitions_for, union_all
from pedalcast.schema import STATION_KEYS

NEIGHBOURS = 5
LEAF_SIZE = 4
CELLS_PER_NEIGHBOUR = 4
DISTANCE_DECIMALS = 9

# A cell id is its path from the root, one hexadecimal digit per level.
ROOT_CELL = ""
MAX_SPLITS_PER_LEVEL = 4

# Broadcast the top levels, where the join key is heavily skewed. They have at most 16, 256 and 4096 bounding boxes.
BROADCAST_LEVELS = 3


def scale_station_points(stations_df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep stations with finite ``columns`` and scale each column to unit variance; constant columns become 0."""
    finite_df = stations_df.filter(
        " AND ".join(f"abs({name}) < double('inf')" for name in columns)
    )
    stddevs = finite_df.selectExpr(
        *(f"if(min({c}) < max({c}), stddev_pop({c}), NULL)" for c in columns)
    ).first()
    scaled_exprs = (
        f"{c} / {sql_double(stddev)} AS {c}" if stddev else f"0D AS {c}"
        for c, stddev in zip(columns, stddevs)
    )
    return finite_df.selectExpr(*STATION_KEYS, *scaled_exprs)


def find_cross_city_neighbours(
    points_df: DataFrame,
    axes: list[str],
    k: int = NEIGHBOURS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return (station keys, place, neighbour_city, neighbour_id) for the ``k`` nearest stations in other cities.

    Distances are Euclidean over ``axes`` and rounded to nine decimals; ties are broken by city and station id.
    """
    candidates_df = compute_candidate_distances(points_df, axes, k, leaf_size).filter(
        "distance <= radius"
    )
    order_by = [
        F.round("distance", DISTANCE_DECIMALS),
        "neighbour_city",
        "neighbour_id",
    ]
    return _first(candidates_df, STATION_KEYS, order_by, k).select(
        *STATION_KEYS, "place", "neighbour_city", "neighbour_id"
    )


def compute_candidate_distances(
    points_df: DataFrame,
    axes: list[str],
    k: int = NEIGHBOURS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Compute each station's ``distance`` to the cross-city candidates whose bounding box is within its ``radius``."""
    points_df = materialize(
        points_df.select(*STATION_KEYS, *axes, lit(ROOT_CELL).alias("cell"))
    )
    tree = _CellTree.build(_prune_duplicate_points(points_df, axes, k), axes, leaf_size)
    boxes_per_level = CELLS_PER_NEIGHBOUR * k * 2**MAX_SPLITS_PER_LEVEL
    num_partitions = partitions_for(
        points_df.sparkSession, points_df.count() * boxes_per_level
    )
    queries_df = points_df.repartition(num_partitions, *STATION_KEYS).withColumn(
        "gap", lit(0.0)
    )
    radii_df = tree.search_radii(queries_df.withColumn("radius", lit(float("inf"))), k)
    return tree.foreign_members(
        tree.leaves_in_reach(queries_df.join(radii_df.hint("merge"), STATION_KEYS))
    )


@dataclass(frozen=True)
class _CellTree:
    """Spatial index with one (cell, children) table per level, root first, and the candidates with their leaf ``cell``."""

    axes: list[str]
    levels: list[DataFrame]
    members: DataFrame

    @classmethod
    def build(cls, points_df: DataFrame, axes: list[str], leaf_size: int) -> Self:
        cell_stats_dfs, leaf_point_dfs = [], []
        while True:
            points_df = materialize(points_df)
            cell_stats_dfs.append(materialize(_compute_cell_stats(points_df, axes)))
            oversized_cells_df = cell_stats_dfs[-1].filter(
                f"size > {leaf_size} AND low <> high"
            )
            leaf_point_dfs.append(
                points_df.join(oversized_cells_df, "cell", "left_anti")
            )
            if oversized_cells_df.isEmpty():
                break
            points_df = _split_cells(
                points_df.join(oversized_cells_df, "cell"), axes, leaf_size
            )
        index_dfs = [
            union_all(leaf_point_dfs),
            *map(_group_by_parent, cell_stats_dfs[1:]),
        ]
        members, *levels = run_concurrently(
            points_df.sparkSession, *(partial(materialize, df) for df in index_dfs)
        )
        return cls(axes, levels, members)

    def search_radii(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Compute a search ``radius`` for each query station that covers its ``k`` nearest neighbours, including ties."""
        for depth in range(len(self.levels)):
            queries_df = _first(
                self._descend(queries_df, depth),
                STATION_KEYS,
                ["gap", "cell"],
                CELLS_PER_NEIGHBOUR * k,
            )
        nearest_df = _first(
            self.foreign_members(queries_df), STATION_KEYS, ["distance"], k
        )
        radius_expr = f"if(count(*) < {k}, double('inf'), max(distance) + 2e-{DISTANCE_DECIMALS}) AS radius"
        return materialize(nearest_df.groupBy(*STATION_KEYS).agg(expr(radius_expr)))

    def leaves_in_reach(self, queries_df: DataFrame) -> DataFrame:
        """Return one row per query station and leaf that may contain another city's station within ``radius``."""
        for depth in range(len(self.levels)):
            queries_df = self._descend(queries_df, depth).filter("gap <= radius")
        return queries_df

    def foreign_members(self, queries_df: DataFrame) -> DataFrame:
        """Join each query row to the stations from other cities in its leaf and compute their ``distance``."""
        candidates_df = self.members.selectExpr(
            "cell",
            "city AS neighbour_city",
            "start_station_id AS neighbour_id",
            *(f"{a} AS _{a}" for a in self.axes),
        )
        distance_expr = f"{_euclidean_norm_expr(f'{axis} - _{axis}' for axis in self.axes)} AS distance"
        pairs_df = queries_df.join(candidates_df, "cell").filter(
            "neighbour_city <> city"
        )
        return pairs_df.selectExpr(
            *STATION_KEYS, "radius", "neighbour_city", "neighbour_id", distance_expr
        )

    def _descend(self, queries_df: DataFrame, depth: int) -> DataFrame:
        """Expand each query row to the child cells containing another city's station; ``gap`` is the bounding box distance."""
        level_df = (
            broadcast(self.levels[depth])
            if depth < BROADCAST_LEVELS
            else self.levels[depth]
        )
        box_distance_expr = _euclidean_norm_expr(
            f"greatest(child.low.{a} - {a}, {a} - child.high.{a}, 0D)"
            for a in self.axes
        )
        child_exprs = [
            "coalesce(child.cell, cell) AS cell",
            f"if(child IS NULL, gap, {box_distance_expr}) AS gap",
        ]
        return (
            queries_df.join(level_df, "cell", "left")
            .withColumn("child", explode_outer("children"))
            .filter("child.only_city IS DISTINCT FROM city")
            .selectExpr(*STATION_KEYS, *self.axes, "radius", *child_exprs)
        )


def _euclidean_norm_expr(offsets: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({offset}, 2)' for offset in offsets)})"


def _first(df: DataFrame, keys: list[str], order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _prune_duplicate_points(points_df: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Among stations with identical coordinates, keep enough to resolve the top ``k`` for a query from any city."""
    top_per_city_df = _first(points_df, [*axes, "city"], ["start_station_id"], k)
    return _first(top_per_city_df, axes, STATION_KEYS, 2 * k).drop("place")


def _compute_cell_stats(points_df: DataFrame, axes: list[str]) -> DataFrame:
    """Compute each cell's size, bounding box, city (if it has only one), centroid and axes by descending variance."""

    def agg_per_axis(agg_func: str) -> str:
        return f"struct({', '.join(f'{agg_func}({axis}) AS {axis}' for axis in axes)})"

    stddev_structs = ", ".join(
        f"struct(max({a}) > min({a}), stddev_pop({a}), {i} AS axis)"
        for i, a in enumerate(axes)
    )
    return points_df.groupBy("cell").agg(
        expr("count(*) AS size"),
        expr("if(min(city) = max(city), min(city), NULL) AS only_city"),
        expr(f"{agg_per_axis('min')} AS low"),
        expr(f"{agg_per_axis('max')} AS high"),
        expr(f"{agg_per_axis('avg')} AS mean"),
        expr(f"sort_array(array({stddev_structs}), false).axis AS widest_first"),
    )


def _split_cells(points_df: DataFrame, axes: list[str], leaf_size: int) -> DataFrame:
    """Split each cell at the mean of its highest-variance axes, targeting half-full leaves. Requires joined cell stats."""
    # Always separate the min from the max, even if rounding makes the mean equal to one of them.
    upper_half_flags = ", ".join(
        f"{a} > low.{a} AND ({a} > mean.{a} OR {a} = high.{a})" for a in axes
    )
    split_axes_expr = f"slice(widest_first, 1, least(int(ceil(log2(2 * size / {leaf_size}))), {MAX_SPLITS_PER_LEVEL}))"
    child_index_expr = f"hex(aggregate({split_axes_expr}, 0, (bits, axis) -> 2 * bits + int(array({upper_half_flags})[axis])))"
    return points_df.selectExpr(
        *STATION_KEYS, *axes, f"cell || {child_index_expr} AS cell"
    )


def _group_by_parent(cells: DataFrame) -> DataFrame:
    child = struct("cell", "low", "high", "only_city")
    return cells.groupBy(expr("left(cell, length(cell) - 1) AS cell")).agg(
        collect_list(child).alias("children")
    )
