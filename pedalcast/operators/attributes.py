"""Aggregate the denormalized attributes on rides into one record per station and one per city-hour.

Rides are first pre-aggregated into *variants*: the distinct combinations of values seen for a station or
city-hour, each with its ride count. This shrinks even the busiest station before the shuffle. Variants from
separate batches can be unioned, so a stored record can be updated incrementally without rereading old rides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pedalcast.operators.medians import compute_column_medians
from pedalcast.runtime import materialize
from pedalcast.schema import (
    CITY_HOUR_KEYS,
    CONTEXT_ATTRIBUTES,
    NUMERIC_CONTEXT_ATTRIBUTES,
    STATION_KEYS,
    STATION_ATTRIBUTES,
    present,
)


def build_station_profile(rides: DataFrame) -> DataFrame:
    """Aggregate valid ``rides`` per station: ride count, first and last hour, and median location and POI values."""
    return build_profile_from_variants(materialize(station_variants(rides)))


def build_city_hour_context(rides: DataFrame) -> DataFrame:
    """Aggregate valid ``rides`` per city and hour: ride count, median weather and flags, and holiday name."""
    return build_context_from_variants(materialize(context_variants(rides)))


def station_variants(rides: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the variants of each station, also grouped by any ``extra_keys``."""
    return rides.groupBy(
        *STATION_KEYS, *extra_keys, *present(STATION_ATTRIBUTES, rides.columns)
    ).agg(
        count("*").alias("ride_count"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
    )


def context_variants(rides: DataFrame) -> DataFrame:
    ride_seq = col("ride_seq") if "ride_seq" in rides.columns else lit(0)
    return rides.groupBy(
        *CITY_HOUR_KEYS, *present(CONTEXT_ATTRIBUTES, rides.columns)
    ).agg(count("*").alias("ride_count"), F.min(ride_seq).alias("first_seq"))


def build_profile_from_variants(variants: DataFrame) -> DataFrame:
    stations = variants.groupBy(*STATION_KEYS).agg(
        F.sum("ride_count").alias("ride_count"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
    )
    return _join_medians(stations, variants, STATION_KEYS, STATION_ATTRIBUTES)


def build_context_from_variants(variants: DataFrame) -> DataFrame:
    """Aggregate per city-hour, using the first logged holiday name, or the minimum if the log has no ``ride_seq``."""
    agg_exprs = [F.sum("ride_count").alias("ride_count")]
    if "holiday_name" in variants.columns:
        first_holiday = expr(
            "min(struct(first_seq, holiday_name)) FILTER (WHERE holiday_name IS NOT NULL)"
        )
        agg_exprs.append(first_holiday["holiday_name"].alias("holiday_name"))
    context = _join_medians(
        variants.groupBy(*CITY_HOUR_KEYS).agg(*agg_exprs),
        variants,
        CITY_HOUR_KEYS,
        NUMERIC_CONTEXT_ATTRIBUTES,
    )
    return context.select(
        *CITY_HOUR_KEYS, "ride_count", *present(CONTEXT_ATTRIBUTES, variants.columns)
    )


def _join_medians(
    groups: DataFrame, variants: DataFrame, keys: list[str], attributes: list[str]
) -> DataFrame:
    columns = present(attributes, variants.columns)
    if not columns:
        return groups
    return groups.join(
        compute_column_medians(variants, keys, columns, "ride_count"), keys, "left"
    )
