"""Cleaning and validation of the city, station and hour keys of rides and forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from pedalcast.functions.parsing import (
    normalise_station_id,
    parse_hour_column,
    parse_numeric_columns,
)
from pedalcast.runtime import materialize
from pedalcast.schema import NUMERIC_RIDE_ATTRIBUTES, STATION_KEYS

RAW_KEYS = ["raw_station_id", "raw_time"]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The table lacks required columns: {', '.join(missing_columns)}"
        )


def clean_keys(df: DataFrame, time_col: str = "hour_ts") -> DataFrame:
    """Normalise the station id and truncate ``time_col`` to the hour as ``hour_ts`` (null if unparseable), keeping all rows."""
    require_columns(df, [*STATION_KEYS, time_col])
    # The generator blocks predicate pushdown, so the timestamp is parsed once rather than once per reference.
    parsed_df = df.withColumn(
        "hour_ts", explode(array(parse_hour_column(df, time_col)))
    )
    station_id = normalise_station_id(expr("string(start_station_id)"))
    return parsed_df.withColumns(
        {"city": expr("string(city)"), "start_station_id": station_id}
    )


def validate_keys(df: DataFrame, time_col: str = "hour_ts") -> DataFrame:
    """Apply ``clean_keys`` and add a validation ``status``: 'no_city', 'no_station', 'bad_time' or 'ok'.

    Rejected rows retain their original values in ``raw_station_id`` and ``raw_time``.
    """
    require_columns(df, [*STATION_KEYS, time_col])
    raw_df = df.selectExpr(
        "*",
        "string(start_station_id) AS raw_station_id",
        f"string({time_col}) AS raw_time",
    )
    status_expr = """CASE WHEN city IS NULL THEN 'no_city' WHEN start_station_id IS NULL THEN 'no_station'
        WHEN hour_ts IS NULL THEN 'bad_time' ELSE 'ok' END"""
    validated_df = clean_keys(raw_df, time_col).withColumn("status", expr(status_expr))
    return validated_df.withColumns(
        {name: expr(f"if(status = 'ok', NULL, {name})") for name in RAW_KEYS}
    )


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status = 'ok'").drop("status", *RAW_KEYS)


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status <> 'ok'")


def get_valid_rows(df: DataFrame, time_col: str = "hour_ts") -> DataFrame:
    """Return rows that have a city, a station id and a parseable timestamp, with their keys cleaned."""
    require_columns(df, [*STATION_KEYS, time_col])
    non_null_keys_df = df.filter("city IS NOT NULL AND start_station_id IS NOT NULL")
    return clean_keys(non_null_keys_df, time_col).filter("hour_ts IS NOT NULL")


def valid_rides(rides_df: DataFrame) -> DataFrame:
    """Return the valid rides from a raw log with their numeric attributes parsed. Does not deduplicate."""
    return parse_numeric_columns(get_valid_rows(rides_df), NUMERIC_RIDE_ATTRIBUTES)


def feed_rides(feed_df: DataFrame) -> DataFrame:
    """Return the valid rides from an at-least-once feed, deduplicated by ``ride_seq``."""
    return valid_rides(feed_df).dropDuplicates(["ride_seq"])


def combined_log(log_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Union the valid rides in the raw ``log_df`` with the ``feed_rides`` whose ``ride_seq`` is not already in it.

    The log side of the anti-join is restricted to the feed's ``ride_seq`` range.
    """
    min_seq, max_seq = feed_df.agg(F.min("ride_seq"), F.max("ride_seq")).first()
    existing_keys_df = log_df.select("ride_seq").filter(
        col("ride_seq").between(lit(min_seq), lit(max_seq))
    )
    new_rides_df = feed_rides(feed_df).join(existing_keys_df, "ride_seq", "left_anti")
    return valid_rides(log_df).unionByName(
        materialize(new_rides_df.select(*log_df.columns))
    )
