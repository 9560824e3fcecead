"""Error metrics and reports for scored DataFrames with ``demand``, ``baseline`` and ``prediction`` columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from pedalcast.functions.metrics import correlation, mae, rmse
from pedalcast.operators.ordering import with_rank
from pedalcast.operators.rides import get_valid_rows
from pedalcast.runtime import run_concurrently, materialize, create_report_df
from pedalcast.schema import STATION_KEYS, STATION_HOUR_KEYS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErrorMetrics:
    """Error metrics for a model and its baseline. For empty input, all fields except ``test_rows`` are None."""

    test_rows: int
    total_demand: int | None
    baseline_mae: float | None
    baseline_rmse: float | None
    mae: float | None
    rmse: float | None
    correlation: float | None


def error_aggregates() -> list[Column]:
    """Return an aggregate expression for each field of ``ErrorMetrics``."""
    return [
        count("*").alias("test_rows"),
        F.sum("demand").alias("total_demand"),
        mae("baseline").alias("baseline_mae"),
        rmse("baseline").alias("baseline_rmse"),
        mae("prediction").alias("mae"),
        rmse("prediction").alias("rmse"),
        correlation("prediction").alias("correlation"),
    ]


def compute_error_metrics(scored_df: DataFrame) -> ErrorMetrics:
    return ErrorMetrics(**scored_df.agg(*error_aggregates()).first().asDict())


def materialize_and_log_mae(scored_df: DataFrame, label: str) -> DataFrame:
    """Materialize the scored rows so they are computed only once, log their MAE under ``label`` and return them."""
    materialized_df = materialize(scored_df)
    metrics = compute_error_metrics(materialized_df)
    log.info(
        "%s MAE: %s over %d rows (baseline: %s)",
        label,
        metrics.mae,
        metrics.test_rows,
        metrics.baseline_mae,
    )
    return materialized_df


def aggregate_by_city_and_overall(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Aggregate per city (scope 'city') and overall (scope 'all', city '') in a single pass.

    The overall row is present even for empty input, with 0 in its ``*_rows`` counts.
    """
    rollup_df = df.rollup("city").agg(
        expr("if(grouping(city) = 1, 'all', 'city') AS scope"), *aggregates
    )
    overall_df = create_report_df(
        df.sparkSession, [("all", "")], "scope string, city string"
    )
    count_columns = [name for name in rollup_df.columns if name.endswith("_rows")]
    return (
        rollup_df.fillna({"city": ""})
        .join(overall_df, overall_df.columns, "full")
        .fillna(0, count_columns)
    )


def errors_by_station(
    scored_df: DataFrame, training_stations_df: DataFrame
) -> DataFrame:
    """Compute error metrics per station, ranked within each city by descending MAE."""
    metrics_df = scored_df.groupBy(*STATION_KEYS).agg(
        count("*").alias("test_rows"),
        avg("demand").alias("mean_demand"),
        mae("baseline").alias("baseline_mae"),
        avg("prediction").alias("mean_prediction"),
        mae("prediction").alias("mae"),
    )
    flagged_df = metrics_df.join(
        training_stations_df.selectExpr(*STATION_KEYS, "true AS seen"),
        STATION_KEYS,
        "left",
    )
    return with_rank(
        flagged_df, ["city"], [desc("mae"), "start_station_id"], "error_rank"
    ).selectExpr(
        *STATION_KEYS,
        "coalesce(seen, false) AS seen_in_training",
        *metrics_df.columns[len(STATION_KEYS) :],
        "int(error_rank) AS error_rank",
    )


def errors_by_novelty(
    forecasts_df: DataFrame,
    actual_demand_df: DataFrame,
    training_stations_df: DataFrame,
) -> DataFrame:
    """Compare forecasts with actual hourly demand, segmented by whether the station and city were seen in training.

    The segments are 'known_station', 'new_station', 'new_city' and 'all'. Requests without valid join keys
    have no actual demand and are excluded.
    """
    known_stations_df, actuals_df = run_concurrently(
        forecasts_df.sparkSession,
        lambda: materialize(
            training_stations_df.selectExpr(*STATION_KEYS, "true AS known_station")
        ),
        lambda: materialize(actual_demand_df),
    )
    known_cities_df = materialize(
        known_stations_df.selectExpr("city", "true AS known_city").distinct()
    )
    segment_expr = "CASE WHEN known_station THEN 'known_station' WHEN known_city THEN 'new_station' ELSE 'new_city' END"
    segmented_df = (
        get_valid_rows(forecasts_df, "target_hour_start")
        .join(actuals_df, STATION_HOUR_KEYS, "left")
        .join(known_stations_df, STATION_KEYS, "left")
        .join(known_cities_df, "city", "left")
        .selectExpr(
            f"{segment_expr} AS segment",
            "coalesce(demand, 0) AS demand",
            "baseline",
            "prediction",
        )
    )
    return (
        segmented_df.rollup("segment")
        .agg(*error_aggregates())
        .fillna({"segment": "all"})
    )
