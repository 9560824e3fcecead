"""Additional features: cyclical hour encoding, a weather interaction term and lagged demand."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, unix_date

from pedalcast.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, date_column
from pedalcast.operators.demand import explode_day_hours, explode_station_days
from pedalcast.operators.panel import Panel
from pedalcast.schema import CITY_HOUR_KEYS, STATION_KEYS, STATION_HOUR_KEYS

LAG_HOURS = {"demand_day_before": HOURS_PER_DAY, "demand_week_before": HOURS_PER_WEEK}


def cyclical_and_interaction_columns() -> dict[str, Column]:
    """Return the sine/cosine hour encoding, which makes 23:00 adjacent to 00:00, and a temperature-rain interaction."""
    angle = f"2 * pi() * hour / {HOURS_PER_DAY}"
    return {
        "hour_sin": expr(f"round(sin({angle}), 9)"),
        "hour_cos": expr(f"round(cos({angle}), 9)"),
        "temperature_x_rain": expr("temperature_2m * rain"),
    }


def with_lagged_counts(
    demand: DataFrame, lags: Mapping[str, int] = LAG_HOURS
) -> DataFrame:
    """Add a time-shifted copy of each sparse ``demand`` row per lag, in that lag's column, ready for zero-filling."""
    shifts = {"demand": 0, **lags}
    exploded = demand.withColumn("shift", explode(lit(list(shifts.values()))))
    return exploded.selectExpr(
        *STATION_KEYS,
        "hour_ts + make_dt_interval(0, shift) AS hour_ts",
        *(
            f"if(shift = {hours}, demand, NULL) AS {name}"
            for name, hours in shifts.items()
        ),
    )


def build_lag_features(panel: Panel) -> DataFrame:
    """Return each panel row with its station's one-day and one-week demand lags and the previous day's total.

    A value is null if it would come from before the start of the station's window.
    """
    days = explode_station_days(panel.stations, with_lagged_counts(panel.demand))
    previous_day_total_sql = "coalesce(aggregate(map_values(demand_day_before), 0L, (total, rides) -> total + rides), 0)"
    days = days.withColumn(
        "previous_day_total",
        expr(f"if(day > date(window_start), {previous_day_total_sql}, NULL)"),
    )
    lag_exprs = (
        f"if(hour_ts - INTERVAL {hours} HOURS >= window_start, {name}, NULL) AS {name}"
        for name, hours in LAG_HOURS.items()
    )
    return explode_day_hours(days, ["demand", *LAG_HOURS]).selectExpr(
        *STATION_HOUR_KEYS, "demand", *lag_exprs, "previous_day_total"
    )


def compute_expanding_averages(city_hours: DataFrame) -> DataFrame:
    """Compute expanding demand means for each city-hour from earlier dates only, to avoid target leakage.

    A city with no matching history falls back to the mean across all cities, and then to 0.
    """
    with_day = city_hours.withColumn("day", unix_date(date_column("hour_ts")))
    global_totals = with_day.groupBy("hour_ts", "day", "hour", "weekday").agg(
        F.sum("panel_rows").alias("panel_rows"),
        F.sum("total_demand").alias("total_demand"),
    )
    global_means = _with_expanding_means(global_totals, []).selectExpr(
        "hour_ts",
        "hour_mean AS overall_hour_mean",
        "weekday_mean AS overall_weekday_mean",
    )
    return (
        _with_expanding_means(with_day, ["city"])
        .join(global_means, "hour_ts")
        .selectExpr(
            *CITY_HOUR_KEYS,
            "hour_rows",
            "coalesce(hour_mean, overall_hour_mean, 0) AS city_hour_mean",
            "weekday_rows",
            "coalesce(weekday_mean, overall_weekday_mean, 0) AS city_weekday_mean",
        )
    )


def _with_expanding_means(hourly_totals: DataFrame, keys: list[str]) -> DataFrame:
    columns = {}
    for time_key in ("hour", "weekday"):
        prior_days_window = (
            Window.partitionBy(*keys, time_key)
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        row_count = F.sum("panel_rows").over(prior_days_window)
        columns[f"{time_key}_rows"] = coalesce(row_count, lit(0))
        columns[f"{time_key}_mean"] = (
            F.sum("total_demand").over(prior_days_window) / row_count
        )
    return hourly_totals.withColumns(columns)
