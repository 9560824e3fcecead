"""Baseline forecasts that require no model training, used as benchmarks for the trained models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    hour,
    lead,
    lit,
    min_by,
    struct,
)

from pedalcast.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    WEEK,
    timestamp_at_hour,
    start_of_day,
    week_start_column,
)
from pedalcast.functions.metrics import mae, clip_to_non_negative, rmse
from pedalcast.models.evaluation import aggregate_by_city_and_overall
from pedalcast.operators.demand import (
    BUFFER_HOURS,
    count_rows_by_hour_of_day,
    zero_fill,
)
from pedalcast.operators.extra_features import with_lagged_counts
from pedalcast.operators.features import FeatureState
from pedalcast.operators.medians import compute_small_group_medians
from pedalcast.operators.neighbours import (
    find_cross_city_neighbours,
    scale_station_points,
)
from pedalcast.operators.panel import Panel
from pedalcast.operators.splits import TrainTestSplit
from pedalcast.operators.summaries import build_demand_histogram
from pedalcast.runtime import run_concurrently, materialize, union_all
from pedalcast.schema import POI_COLUMNS, STATION_KEYS, present

BACKTEST_METHODS = {
    "zero": "0",
    "city_hour_mean": "coalesce(city_mean, overall_mean, 0)",
    "station_hour_median": "median_value",
    "last_week": "last_week",
}

# A forecast counts as clipped only if it is negative by more than floating-point error.
ROUNDING_TOLERANCE = 1e-9


def additive_baseline_errors(split: TrainTestSplit) -> DataFrame:
    """Return per-city and overall test errors for the baseline: hourly mean + weekday mean - grand mean."""
    state = FeatureState.fit(split.train)
    (grand_mean,) = split.train.stored_city_hours.selectExpr(
        "coalesce(sum(total_demand) / sum(panel_rows), 0)"
    ).first()
    raw_forecast = col("city_hour_mean") + col("city_weekday_mean") - grand_mean
    scored = state.transform_panel(split.test).withColumns(
        {"raw": raw_forecast, "forecast": clip_to_non_negative(raw_forecast)}
    )
    metrics = [
        count("*").alias("test_rows"),
        count_if(col("raw") < -ROUNDING_TOLERANCE).alias("clipped_rows"),
        mae("forecast").alias("mae"),
        rmse("forecast").alias("rmse"),
        mae("0").alias("zero_mae"),
    ]
    return aggregate_by_city_and_overall(scored, metrics)


def unseen_city_errors(panel: Panel) -> DataFrame:
    """Return each city's forecast error using its own hourly means and using leave-one-city-out hourly means.

    Leave-one-city-out totals are the overall totals minus the city's own, which avoids refitting per city.
    """
    histogram = materialize(build_demand_histogram(panel))

    def aggregate_totals(keys: list[str], prefix: str) -> DataFrame:
        return histogram.groupBy(*keys).agg(
            F.expr(f"sum(panel_rows) AS {prefix}_rows"),
            F.expr(f"sum(demand * panel_rows) AS {prefix}_demand"),
        )

    forecasts = (
        histogram.join(aggregate_totals(["city", "hour"], "own"), ["city", "hour"])
        # Safe to broadcast: one row per hour of day, so at most 24 rows.
        .join(broadcast(aggregate_totals(["hour"], "all")), "hour").selectExpr(
            "*",
            "own_demand / own_rows AS seen",
            "coalesce(try_divide(all_demand - own_demand, all_rows - own_rows), 0) AS unseen",
        )
    )
    metric_exprs = {
        "mean_demand": "demand",
        "seen_mae": "abs(seen - demand)",
        "unseen_mae": "abs(unseen - demand)",
        "unseen_mean": "unseen",
    }
    return forecasts.groupBy("city").agg(
        F.sum("panel_rows").alias("panel_rows"),
        *(
            F.expr(f"sum({expr} * panel_rows) / sum(panel_rows) AS {name}")
            for name, expr in metric_exprs.items()
        ),
    )


def weekly_backtest(panel: Panel) -> DataFrame:
    """Run an expanding-window weekly backtest and return (cutoff, method, test_rows, mae, rmse).

    Every Monday with at least a week of history is a cutoff, and its week is forecast using only earlier data.
    All cutoffs are evaluated in a single query plan.
    """
    first_hour, last_hour = panel.ride_span() or (datetime.min, datetime.min)
    first_cutoff = _week_start(first_hour + 2 * WEEK - HOUR)
    last_cutoff = _week_start(last_hour)
    training_counts = materialize(
        _training_demand_counts(panel.demand, first_cutoff, last_cutoff)
    )
    time_keys = ["cutoff", "hour"]

    def compute_weighted_mean(keys: list[str], name: str) -> DataFrame:
        return materialize(
            training_counts.groupBy(*keys).agg(
                F.expr(f"sum(value * weight) / sum(weight) AS {name}")
            )
        )

    city_means, overall_means = run_concurrently(
        training_counts.sparkSession,
        lambda: compute_weighted_mean(["city", *time_keys], "city_mean"),
        lambda: compute_weighted_mean(time_keys, "overall_mean"),
    )
    # Both station-level forecasts are mostly 0, so zero-fill them along with the demand instead of joining them.
    median_forecasts = (
        compute_small_group_medians(
            training_counts.withColumn("feature", lit("demand")),
            [*STATION_KEYS, *time_keys],
        )
        .filter("median_value > 0")
        .selectExpr(
            *STATION_KEYS,
            "hour",
            "explode(sequence(cutoff, cutoff + 6)) AS day",
            "median_value",
        )
        .select(
            *STATION_KEYS,
            timestamp_at_hour(col("day"), col("hour")).alias("hour_ts"),
            "median_value",
        )
    )
    sparse_rows = union_all(
        [
            with_lagged_counts(panel.demand, {"last_week": HOURS_PER_WEEK}),
            median_forecasts,
        ]
    )
    forecasts = (
        zero_fill(
            panel.since(start_of_day(first_cutoff)).before(last_hour + HOUR).stations,
            sparse_rows,
        )
        .withColumns({"cutoff": week_start_column("hour_ts"), "hour": hour("hour_ts")})
        .join(city_means, ["city", *time_keys], "left")
        .join(overall_means, time_keys, "left")
    )
    errors = (
        struct(lit(method), mae(forecast), rmse(forecast))
        for method, forecast in BACKTEST_METHODS.items()
    )
    weekly_errors = forecasts.groupBy("cutoff").agg(
        count("*").alias("test_rows"), array(*errors).alias("errors")
    )
    by_method = weekly_errors.selectExpr(
        "cutoff", "test_rows", "inline(errors) AS (method, mae, rmse)"
    )
    return by_method.selectExpr(
        "cast(cutoff AS timestamp_ntz) AS cutoff", "method", "test_rows", "mae", "rmse"
    )


def similar_station_profiles(panel: Panel, state: FeatureState) -> DataFrame:
    """Return each station's mean demand by hour of day alongside that of its nearest neighbours in other cities."""
    stations = materialize(state.station_features(panel))
    poi_columns = present(POI_COLUMNS, stations.columns)
    neighbours, profiles = run_concurrently(
        stations.sparkSession,
        lambda: find_cross_city_neighbours(
            scale_station_points(stations, poi_columns), poi_columns
        ),
        lambda: materialize(_hourly_profiles(panel)),
    )
    neighbour_profiles = profiles.selectExpr(
        "city AS neighbour_city",
        "start_station_id AS neighbour_id",
        "hour",
        "own_mean AS lent",
    )
    neighbour_means = (
        neighbours.join(neighbour_profiles, ["neighbour_city", "neighbour_id"])
        .groupBy(*STATION_KEYS, "hour")
        .agg(
            avg("lent").alias("borrowed_mean"),
            min_by("neighbour_city", "place").alias("nearest_city"),
            min_by("neighbour_id", "place").alias("nearest_station_id"),
        )
    )
    return profiles.join(neighbour_means, [*STATION_KEYS, "hour"])


def _hourly_profiles(panel: Panel) -> DataFrame:
    rides = panel.demand.groupBy(*STATION_KEYS, hour("hour_ts").alias("hour")).agg(
        F.sum("demand").alias("rides")
    )
    hourly_counts = count_rows_by_hour_of_day(panel.stations).join(
        rides, [*STATION_KEYS, "hour"], "left"
    )
    return hourly_counts.selectExpr(
        *STATION_KEYS, "hour", "coalesce(rides, 0) / panel_rows AS own_mean"
    )


def _week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())


def ride_counts_by_cutoff(
    demand: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Count the hours before each cutoff by station, hour of day and positive ``demand`` value.

    ``count`` is a running total over weeks, so the number of rows per cutoff does not grow with the history length.
    """
    weekly = demand.groupBy(
        *STATION_KEYS,
        week_start_column("hour_ts").alias("week"),
        hour("hour_ts").alias("hour"),
        "demand",
    )
    history_window = Window.partitionBy(*STATION_KEYS, "hour", "demand").orderBy("week")
    window_columns = {
        "count": F.sum("count").over(history_window),
        "next_week": lead("week").over(history_window),
    }
    return _forward_fill_to_cutoffs(
        weekly.count().withColumns(window_columns), first_cutoff, last_cutoff
    )


def _forward_fill_to_cutoffs(
    weekly_df: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Explode each row into one row per ``cutoff`` after its ``week``, up to and including its ``next_week``."""
    start_expr = f"greatest(week + 7, DATE '{first_cutoff}')"
    end_expr = f"coalesce(next_week, DATE '{last_cutoff}')"
    cutoff_expr = (
        f"explode(sequence({start_expr}, {end_expr}, INTERVAL 7 DAYS)) AS cutoff"
    )
    return weekly_df.filter(f"{start_expr} <= {end_expr}").selectExpr("*", cutoff_expr)


def _training_demand_counts(
    demand: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Return a histogram of demand in each cutoff's training data as (station, cutoff, hour, value, weight)."""
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("week")
    active_weeks = (
        demand.groupBy(*STATION_KEYS, week_start_column("hour_ts").alias("week"))
        .agg(F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"))
        .withColumns(
            {
                "first_hour": F.min("first_hour").over(station_window),
                "next_week": lead("week").over(station_window),
            }
        )
    )
    buffer_interval = f"INTERVAL {BUFFER_HOURS} HOURS"
    training_windows = _forward_fill_to_cutoffs(
        active_weeks, first_cutoff, last_cutoff
    ).selectExpr(
        *STATION_KEYS,
        "cutoff",
        f"first_hour - {buffer_interval} AS window_start",
        f"least(last_hour + {buffer_interval}, cast(cutoff AS timestamp_ntz) - INTERVAL 1 HOUR) AS window_end",
    )
    keys = [*STATION_KEYS, "cutoff", "hour"]
    initial_zero_counts = count_rows_by_hour_of_day(training_windows).selectExpr(
        *keys, "0D AS value", "panel_rows AS weight"
    )
    corrections = ride_counts_by_cutoff(demand, first_cutoff, last_cutoff).selectExpr(
        *keys, "stack(2, double(demand), count, 0D, -count) AS (value, weight)"
    )
    counts = (
        initial_zero_counts.unionByName(corrections)
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    return counts.filter("weight > 0")
