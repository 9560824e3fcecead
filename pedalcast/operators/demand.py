"""Hourly demand per station, and the dense time series that zero-fills hours without rides."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    hour,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    timestamp_at_hour,
    date_column,
    hours,
    hours_between,
)
from pedalcast.runtime import materialize, partitions_for
from pedalcast.schema import CITY_HOUR_KEYS, STATION_KEYS, STATION_HOUR_KEYS

# A station is considered active from this many hours before its first ride until this many after its last.
BUFFER_HOURS = 24


def aggregate_hourly_demand(rides: DataFrame) -> DataFrame:
    """Count valid ``rides`` per station and hour. Hours without rides are omitted."""
    return rides.groupBy(*STATION_HOUR_KEYS).agg(count("*").alias("demand"))


def aggregate_city_demand(demand: DataFrame) -> DataFrame:
    """Sum hourly ``demand`` over each city's stations, as ``ride_count``."""
    return demand.groupBy(*CITY_HOUR_KEYS).agg(F.sum("demand").alias("ride_count"))


def get_active_periods(station_hours: DataFrame) -> DataFrame:
    """Return the first and last hour of each station."""
    return station_hours.groupBy(*STATION_KEYS).agg(
        F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour")
    )


def with_window_bounds(stations: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end``, the inclusive bounds of the active period plus its buffers."""
    buffer = hours(BUFFER_HOURS)
    return stations.withColumns(
        {
            "window_start": col("first_hour") - buffer,
            "window_end": col("last_hour") + buffer,
        }
    )


def window_hours() -> Column:
    return hours_between(col("window_start"), col("window_end")) + 1


def count_window_hours(windows: DataFrame) -> int:
    return windows.agg(F.sum(window_hours())).first()[0] or 0


def count_rows_by_hour_of_day(windows: DataFrame) -> DataFrame:
    """Explode each window to one row per ``hour`` of day, counting that hour's occurrences as ``panel_rows``."""
    remaining_hours = window_hours() - expr("pmod(hour - hour(window_start), 24)")
    exploded = windows.withColumn("hour", expr("explode(sequence(0, 23))"))
    return exploded.withColumn("panel_rows", ceil(remaining_hours / HOURS_PER_DAY))


def compute_window_extensions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the time windows that the ``incoming`` active periods add to the ``existing`` ones.

    An existing station's window can be extended at either end, including any gap. A new station adds its whole window.
    """
    existing_bounds = with_window_bounds(existing).selectExpr(
        *STATION_KEYS, "window_start AS old_start", "window_end AS old_end"
    )
    extensions_sql = """stack(2,
        window_start, coalesce(old_start - INTERVAL 1 HOUR, window_end), old_end + INTERVAL 1 HOUR, window_end
    ) AS (window_start, window_end)"""
    extensions = (
        with_window_bounds(incoming)
        .join(existing_bounds, STATION_KEYS, "left")
        .selectExpr(*STATION_KEYS, extensions_sql)
    )
    return extensions.filter("window_start <= window_end")


def zero_fill(
    windows: DataFrame, demand: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Return one row per hour of each station's window, with its columns and the zero-filled counts of ``demand``.

    If given, ``context`` is left-joined by city and hour. The joins run at station-day grain and the hours are
    exploded afterwards, so the hourly grid is never shuffled, and a very long window caused by a mistyped year
    is spread over all partitions.
    """
    return fill_days(
        explode_station_days(windows, demand), get_count_columns(demand), context
    )


def fill_days(
    days: DataFrame,
    counts: list[str],
    context: DataFrame | None,
    arrange: Callable[[DataFrame], DataFrame] = lambda days: days,
) -> DataFrame:
    """Zero-fill the output of ``explode_station_days``. ``arrange`` can repartition it just before the hourly explode."""
    context_columns = (
        []
        if context is None
        else [name for name in context.columns if name not in CITY_HOUR_KEYS]
    )
    if not context_columns:
        return explode_day_hours(arrange(days), counts)
    context_by_hour = map_from_entries(
        collect_list(struct(hour("hour_ts"), struct(*context_columns)))
    ).alias("_context")
    daily_context = materialize(
        context.groupBy("city", date_column("hour_ts").alias("day")).agg(
            context_by_hour
        )
    )
    hourly = explode_day_hours(
        arrange(days.join(daily_context, ["city", "day"], "left")), counts
    )
    with_context = hourly.withColumn(
        "_context", try_element_at("_context", hour("hour_ts"))
    )
    return with_context.selectExpr("* EXCEPT (_context)", "_context.*")


def explode_station_days(windows: DataFrame, demand: DataFrame) -> DataFrame:
    """Explode each window to one row per calendar ``day``, with that day's counts as maps keyed by hour of day."""
    join_keys = [*STATION_KEYS, "day"]
    # Adaptive query execution would size partitions by their small byte size, not by the exploded hourly row count.
    num_partitions = partitions_for(windows.sparkSession, count_window_hours(windows))
    days = windows.withColumn(
        "day", explode(sequence(date_column("window_start"), date_column("window_end")))
    )
    hour_map_template = "map_from_entries(collect_list(struct(hour(hour_ts), {0})) FILTER (WHERE {0} > 0)) AS {0}"
    counts = (
        demand.withColumn("day", date_column("hour_ts"))
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(
            *(
                expr(hour_map_template.format(name))
                for name in get_count_columns(demand)
            )
        )
    )
    return days.repartition(num_partitions, *join_keys).join(
        counts.hint("merge"), join_keys, "left"
    )


def explode_day_hours(days: DataFrame, counts: list[str]) -> DataFrame:
    """Explode station-days to the hours inside the window, looking up ``counts`` in their maps with a default of 0."""
    hours_of_day = expr(
        "sequence(if(day = date(window_start), hour(window_start), 0),"
        " if(day = date(window_end), hour(window_end), 23))"
    )
    count_exprs = {
        name: expr(f"coalesce(try_element_at({name}, hour), 0)") for name in counts
    }
    hourly = days.withColumn("hour", explode(hours_of_day))
    return hourly.withColumns(
        {"hour_ts": timestamp_at_hour(col("day"), col("hour")), **count_exprs}
    ).drop("day", "hour")


def count_active_stations(
    windows: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the ``windows`` that cover each city and hour as ``panel_rows``, and sum their ``sum_columns``.

    Uses running totals over window start and end events (a sweep line) instead of exploding each window.
    """
    total_columns = ["panel_rows", *sum_columns]
    events_sql = "stack(2, window_start, 1, window_end + INTERVAL 1 HOUR, -1) AS (hour_ts, direction)"
    over_clause = "OVER (PARTITION BY city ORDER BY hour_ts)"
    return (
        windows.selectExpr("city", events_sql, "1 AS panel_rows", *sum_columns)
        .groupBy(*CITY_HOUR_KEYS)
        .agg(*(expr(f"sum(direction * {name}) AS {name}") for name in total_columns))
        .selectExpr(
            *CITY_HOUR_KEYS,
            f"lead(hour_ts) {over_clause} AS until",
            *(f"sum({n}) {over_clause} AS {n}" for n in total_columns),
        )
        .filter("panel_rows > 0")
        .selectExpr(
            "city",
            "explode(sequence(hour_ts, until - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_ts",
            *total_columns,
        )
    )


def get_count_columns(demand: DataFrame) -> list[str]:
    return [name for name in demand.columns if name not in STATION_HOUR_KEYS]
