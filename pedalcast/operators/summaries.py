"""Summary statistics for the panel and its demand drivers, computed without materializing the dense panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from pedalcast.functions.clock import date_column, week_start_column
from pedalcast.functions.ranges import in_range_sql
from pedalcast.operators import statistics
from pedalcast.operators.context import CITY_DATE, get_current_calendar
from pedalcast.operators.demand import window_hours
from pedalcast.operators.features import feature_names
from pedalcast.operators.medians import medians
from pedalcast.operators.ordering import (
    with_small_group_running_totals,
    with_running_totals,
)
from pedalcast.operators.panel import Panel
from pedalcast.runtime import union_all
from pedalcast.schema import (
    POI_COLUMNS,
    NUMERIC_RIDE_ATTRIBUTES,
    WEATHER_COLUMNS,
    present,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TEMPERATURE_BAND_WIDTH = 5

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
SKETCH_PRECISION = 14


def summarize_ride_log(rides: DataFrame) -> DataFrame:
    """Return the ``summarize_training_panel`` result for valid ``rides`` without computing any medians."""
    panel = Panel.from_rides(rides.drop(*NUMERIC_RIDE_ATTRIBUTES))
    labels = statistics.holiday_labels(panel.stored_city_hours)
    return summarize_training_panel(
        panel,
        feature_names(labels, present([*WEATHER_COLUMNS, *POI_COLUMNS], rides.columns)),
    )


def summarize_training_panel(panel: Panel, feature_columns: list[str]) -> DataFrame:
    """Return one row with the panel size, zero-demand share, mean demand, number of averages to fit and feature names."""
    city_hours = panel.stored_city_hours
    count_dfs = [
        panel.stations.select(
            window_hours().alias("panel_rows"), lit(1).alias("stations")
        ),
        panel.demand.selectExpr("1 AS positive_rows", "demand AS valid_rides"),
        city_hours.select("city", "hour").distinct().selectExpr("1 AS city_hour_pairs"),
        city_hours.select("city", "weekday")
        .distinct()
        .selectExpr("1 AS city_weekday_pairs"),
    ]
    counts = union_all(count_dfs)
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return totals.withColumns(
        {
            "zero_rows": expr("panel_rows - positive_rows"),
            "zero_share": expr("try_divide(panel_rows - positive_rows, panel_rows)"),
            "mean_demand": expr("try_divide(valid_rides, panel_rows)"),
            "feature_count": lit(len(feature_columns)),
            "feature_names": lit("|".join(feature_columns)),
        }
    )


def count_rows_by_city(active_windows: DataFrame) -> DataFrame:
    """Return each city's count and share of panel rows, ranked by descending count."""
    city_counts = active_windows.groupBy("city").agg(
        F.sum(window_hours()).alias("panel_rows"), lit(1).alias("cities")
    )
    return with_running_totals(
        city_counts, [], [desc("panel_rows"), "city"], ["panel_rows", "cities"]
    ).selectExpr(
        "city",
        "panel_rows",
        "panel_rows / panel_rows_total AS row_share",
        "int(cities_so_far) AS size_rank",
    )


def compute_weekly_totals(panel_df: DataFrame) -> DataFrame:
    """Compute control totals of the stored panel rows per city and week."""
    return panel_df.groupBy(
        "city", week_start_column("hour_ts").alias("week_start")
    ).agg(
        expr("count(*) AS panel_rows"),
        expr("count(DISTINCT start_station_id) AS stations"),
        expr("count_if(demand = 0) AS zero_rows"),
        expr("sum(demand) AS total_demand"),
        expr("count_if(temperature_2m IS NULL) AS no_temperature_rows"),
    )


def build_demand_histogram(panel: Panel) -> DataFrame:
    """Count panel rows per city, hour of day and demand value, as (city, hour, demand, panel_rows)."""
    zero_baseline = panel.city_hours().selectExpr(
        "city", "hour", "0L AS demand", "panel_rows"
    )
    corrections = panel.demand.selectExpr(
        "city",
        "hour(hour_ts) AS hour",
        "stack(2, demand, 1L, 0L, -1L) AS (demand, panel_rows)",
    )
    grouped = zero_baseline.unionByName(corrections).groupBy("city", "hour", "demand")
    return grouped.agg(F.sum("panel_rows").alias("panel_rows")).filter("panel_rows > 0")


def compute_demand_quantiles(panel: Panel) -> DataFrame:
    """Compute the quantiles and maximum of station demand per city and hour of day.

    Demand has so few distinct values that its histogram is both exact and smaller than a quantile sketch.
    """
    cumulative_counts = with_small_group_running_totals(
        build_demand_histogram(panel), ["city", "hour"], ["demand"], ["panel_rows"]
    )
    quantile_template = (
        "min(demand) FILTER (WHERE panel_rows_so_far >= {} * panel_rows_total) AS {}"
    )
    return cumulative_counts.groupBy("city", "hour").agg(
        F.sum("panel_rows").alias("panel_rows"),
        F.max("demand").alias("max_demand"),
        *(
            expr(quantile_template.format(probability, name))
            for name, probability in QUANTILES.items()
        ),
    )


def compute_in_range_medians_by_city(panel: Panel) -> DataFrame:
    """Compute the median valid value of each range-checked column, per city (scope 'city') and overall ('all').

    A weighted median over the few distinct values is cheaper than a quantile sketch over the dense panel.
    """
    counts = statistics.count_in_range_values(
        panel.stations, panel.city_hours(), ["city"]
    )
    scoped_counts = counts.selectExpr(
        statistics.SCOPE_STACK_EXPR, "feature", "value", "weight"
    )
    merged_counts = scoped_counts.groupBy("scope", "city", "feature", "value").agg(
        F.sum("weight").alias("weight")
    )
    return medians(merged_counts, ["scope", "city"]).withColumnRenamed(
        "value_rows", "valid_rows"
    )


def active_stations(rides: DataFrame) -> DataFrame:
    """Count rides and estimate distinct active stations per city at daily, weekly and overall grain.

    One HyperLogLog sketch is built per city and day, then merged for the coarser grains.
    """
    daily_sketches = rides.groupBy("city", date_column("hour_ts").alias("day")).agg(
        count("*").alias("ride_count"),
        hll_sketch_agg(xxhash64("start_station_id"), SKETCH_PRECISION).alias(
            "stations"
        ),
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, start)",
    )
    estimates = period_sketches.groupBy("city", "grain", "start").agg(
        expr("coalesce(start, min(day)) AS period_start"),
        F.sum("ride_count").alias("ride_count"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("active_stations"),
    )
    return estimates.drop("start")


def summarize_demand_by_weather(panel: Panel) -> DataFrame:
    """Compare mean demand per city, temperature band and wet/dry flag with the city's hour-of-day baseline."""
    city_hour_window = Window.partitionBy("city", "hour")
    baseline_total = (
        F.sum("total_demand").over(city_hour_window)
        / F.sum("panel_rows").over(city_hour_window)
        * col("panel_rows")
    )
    valid_weather_df = (
        panel.city_hours()
        .withColumn("usual_total", baseline_total)
        .filter(f"{in_range_sql('temperature_2m')} AND {in_range_sql('precipitation')}")
    )
    band_expr = f"int(floor(round(temperature_2m, 6) / {TEMPERATURE_BAND_WIDTH}) * {TEMPERATURE_BAND_WIDTH}) AS temperature_band"
    demand_by_band = valid_weather_df.groupBy(
        "city", expr(band_expr), expr("precipitation > 0 AS wet")
    ).agg(
        expr("sum(panel_rows) AS panel_rows"),
        expr("sum(total_demand) / sum(panel_rows) AS mean_demand"),
        expr("sum(usual_total) / sum(panel_rows) AS usual_demand"),
    )
    return _with_demand_ratio(demand_by_band)


def compute_holiday_effect(panel: Panel, calendar: DataFrame) -> DataFrame:
    """Compare mean demand in each holiday hour with non-holidays for the same city, weekday and hour."""
    city_hours = panel.city_hours().selectExpr(
        "city",
        "date(hour_ts) AS calendar_date",
        "hour",
        "weekday",
        "panel_rows",
        "total_demand",
    )
    non_holiday_sum_template = "sum(if(holiday_name IS NULL, {}, NULL)) OVER (PARTITION BY city, weekday, hour)"
    comparison_df = city_hours.join(
        get_current_calendar(calendar), CITY_DATE, "left"
    ).selectExpr(
        *CITY_DATE,
        "hour",
        "holiday_name",
        "panel_rows",
        "total_demand / panel_rows AS mean_demand",
        f"{non_holiday_sum_template.format('total_demand')} / {non_holiday_sum_template.format('panel_rows')} AS usual_demand",
    )
    return _with_demand_ratio(comparison_df.filter("holiday_name IS NOT NULL"))


def _with_demand_ratio(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "try_divide(mean_demand, usual_demand) AS demand_ratio")
