"""Weather and calendar values for hours with no ride data: zero-demand hours and the forecast day."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from pedalcast.functions.clock import (
    HOUR,
    timestamp_at_hour,
    date_column,
    start_of_day,
    wall_clock,
)
from pedalcast.functions.parsing import parse_numeric_columns
from pedalcast.functions.ranges import in_range_sql, sql_double
from pedalcast.operators import statistics
from pedalcast.operators.panel import Panel
from pedalcast.runtime import materialize
from pedalcast.schema import (
    CITY_HOUR_KEYS,
    NO_HOLIDAY,
    POI_COLUMNS,
    STATION_KEYS,
    WEATHER_COLUMNS,
    present,
)

CITY_DATE = ["city", "calendar_date"]


def get_latest_rows(
    df: DataFrame, keys: list[str], order_by: list[str], columns: list[str]
) -> DataFrame:
    """Deduplicate on ``keys``, returning the ``columns`` of the row that sorts last by ``order_by``."""
    latest = df.groupBy(*keys).agg(
        max_by(struct(*columns), struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def get_current_calendar(calendar: DataFrame) -> DataFrame:
    """Return the latest entry for each city and date, since later entries correct earlier ones."""
    entries = parse_numeric_columns(calendar, ["working_day"])
    return get_latest_rows(
        entries, CITY_DATE, ["entry_id"], ["holiday_name", "working_day"]
    )


def fill_missing_context(panel: Panel, calendar: DataFrame) -> DataFrame:
    """Return weather and calendar values for every city-hour of ``panel``, including those without rides.

    Imputing one constant for all hours without rides would leak their zero demand to the model. Instead
    the last valid weather is forward-filled, and holidays and working days come from the ``calendar``.
    """
    city_hours = panel.stored_city_hours
    medians = statistics.collect_medians_by_feature(
        statistics.range_medians(panel.stations, city_hours)
    )
    weather_columns = present(WEATHER_COLUMNS, city_hours.columns)
    forward_filled = city_hours.selectExpr(
        *CITY_HOUR_KEYS,
        "date(hour_ts) AS calendar_date",
        "total_demand AS ride_count",
        *(
            f"coalesce({_forward_fill_expr(name)}, {sql_double(medians[name])}) AS {name}"
            for name in weather_columns
        ),
    )
    return forward_filled.join(
        get_current_calendar(calendar), CITY_DATE, "left"
    ).selectExpr(
        *CITY_HOUR_KEYS,
        "ride_count",
        *weather_columns,
        f"coalesce(holiday_name, '{NO_HOLIDAY}') AS holiday_name",
        f"if({in_range_sql('working_day')}, working_day, double(weekday(hour_ts) < 5)) AS working_day",
    )


def remove_leakage(panel: Panel, calendar: DataFrame) -> Panel:
    """Remove two artifacts from ``panel`` that a model would learn but that never occur at inference time.

    Hours without rides get their context from ``fill_missing_context``, and unobserved buffer hours
    outside the log's time range are dropped instead of being counted as zero demand.
    """
    span = panel.ride_span()
    observed = panel if span is None else panel.since(span[0]).before(span[1] + HOUR)
    return replace(
        observed, context=materialize(fill_missing_context(observed, calendar))
    )


def build_day_targets(
    stations: DataFrame, day: date | None, outlook: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build 24 hourly scoring rows per station for ``day``, using the latest weather forecast issued before it."""
    day_start = wall_clock(day and start_of_day(day))
    target_date = day_start.cast("date")
    available_forecasts = outlook.filter(
        (col("issued_at") < day_start) & (date_column("valid_hour") == target_date)
    )
    weather = get_latest_rows(
        available_forecasts,
        ["city", "valid_hour"],
        ["issued_at", "outlook_id"],
        WEATHER_COLUMNS,
    )
    weather = parse_numeric_columns(weather, WEATHER_COLUMNS).withColumnRenamed(
        "valid_hour", "target_hour_start"
    )
    holidays = get_current_calendar(
        calendar.filter(col("calendar_date") == target_date)
    )
    return (
        stations.join(materialize(holidays), "city", "left")
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumn("target_hour_start", timestamp_at_hour(target_date, col("hour")))
        .join(materialize(weather), ["city", "target_hour_start"], "left")
        .select(
            *STATION_KEYS,
            "target_hour_start",
            *WEATHER_COLUMNS,
            *present(POI_COLUMNS, stations.columns),
            "holiday_name",
            "working_day",
        )
    )


def _forward_fill_expr(name: str) -> str:
    window_spec = "PARTITION BY city ORDER BY hour_ts ROWS UNBOUNDED PRECEDING"
    return f"last(if({in_range_sql(name)}, {name}, NULL)) IGNORE NULLS OVER ({window_spec})"
