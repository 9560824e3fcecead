"""Pairwise feature correlations, and feature selection that drops highly correlated features."""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pedalcast.operators.demand import count_active_stations, window_hours
from pedalcast.operators.features import FeatureState
from pedalcast.operators.medians import unpivot_values
from pedalcast.operators.panel import Panel
from pedalcast.runtime import run_concurrently, materialize
from pedalcast.schema import CITY_HOUR_KEYS, BASE_FEATURES, STATION_KEYS, present

MAX_CORRELATION = 0.9

Correlations = Mapping[frozenset[str], float | None]


def correlations(state: FeatureState, panel: Panel) -> Correlations:
    """Compute pairwise Pearson correlations among the base features and demand over all panel rows.

    A correlation is None if either column is constant or contains an infinite value. The dense panel is
    never materialized: a feature is constant within a station or a city-hour, so its sum of products with
    another column needs only that column's total over those rows.
    """
    spark = panel.stations.sparkSession
    (stations, station_columns), (city_hours, city_hour_columns) = run_concurrently(
        spark,
        lambda: _standardize_features(
            state.station_features(panel).withColumn("panel_rows", window_hours())
        ),
        lambda: _standardize_features(state.city_hour_features(panel)),
    )
    station_demand = panel.demand.groupBy(*STATION_KEYS).agg(
        F.sum("demand").alias("total_demand")
    )
    station_sums, city_hour_sums, demand_sum_of_squares = run_concurrently(
        spark,
        lambda: _sum_cross_products(
            stations.join(station_demand, STATION_KEYS, "left"), station_columns, []
        ),
        lambda: _sum_cross_products(
            city_hours.join(
                count_active_stations(stations, station_columns).drop("panel_rows"),
                CITY_HOUR_KEYS,
            ),
            city_hour_columns,
            station_columns,
        ),
        lambda: _demand_sum_of_squares(panel),
    )
    sums = {
        **station_sums,
        **city_hour_sums,
        frozenset(["demand"]): demand_sum_of_squares,
    }

    def correlation(a: str, b: str) -> float | None:
        denominator = math.sqrt(
            sums.get(frozenset([a]), 0) * sums.get(frozenset([b]), 0)
        )
        return (
            max(-1.0, min(1.0, sums[frozenset((a, b))] / denominator))
            if denominator
            else None
        )

    return {
        frozenset(pair): correlation(*pair)
        for pair in combinations([*BASE_FEATURES, "demand"], 2)
    }


def find_redundant_features(
    features: list[str],
    correlation_matrix: Correlations,
    threshold: float = MAX_CORRELATION,
) -> dict[str, str | None]:
    """Map each feature to the first already selected feature it is highly correlated with, or None if it is selected."""
    replaced_by: dict[str, str | None] = {}
    for feature in features:
        selected = (
            candidate
            for candidate, replacement in replaced_by.items()
            if replacement is None
        )
        correlated = (
            candidate
            for candidate in selected
            if abs(correlation_matrix[frozenset((candidate, feature))] or 0) > threshold
        )
        replaced_by[feature] = next(correlated, None)
    return replaced_by


def _standardize_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Centre and scale the finite, non-constant features for numerical stability; return the result and their names."""
    df = materialize(df)
    stats_template = "struct(min({0}), max({0}), sum(double({0}) * panel_rows) / sum(panel_rows)) AS {0}"
    stats = df.selectExpr(
        "count(*)", *map(stats_template.format, present(BASE_FEATURES, df.columns))
    ).first()
    scaled_columns = {
        name: expr(f"({name} - {mean!r}D) / {float(high - low)!r}D")
        for name, (low, high, mean) in list(stats.asDict().items())[1:]
        if low != high and math.isfinite(high - low) and math.isfinite(mean)
    }
    return df.withColumns(scaled_columns), list(scaled_columns)


def _sum_cross_products(
    df: DataFrame, features: list[str], summed_columns: list[str]
) -> dict[frozenset[str], float]:
    """Sum, over all panel rows, each feature's product with all ``features``, the ``summed_columns`` and demand."""
    total_exprs = {
        **{name: f"{name} * panel_rows" for name in features},
        **{n: n for n in summed_columns},
        "demand": "total_demand",
    }
    with_totals = df.selectExpr(
        *features, f"array({', '.join(total_exprs.values())}) AS totals"
    )
    products = (
        expr(f"sum(value * totals[{index}])") for index in range(len(total_exprs))
    )
    sums = (
        unpivot_values(with_totals, ["totals"], features)
        .groupBy("feature")
        .agg(*products)
        .collect()
    )
    return {
        frozenset((feature, other)): value
        for feature, *values in sums
        for other, value in zip(total_exprs, values)
    }


def _demand_sum_of_squares(panel: Panel) -> float:
    total, sum_of_squares = panel.demand.selectExpr(
        "sum(demand)", "sum(cast(demand AS decimal(19)) * demand)"
    ).first()
    row_count = panel.row_count()
    return (
        (int(sum_of_squares) * row_count - total * total) / row_count if total else 0.0
    )
