"""The dense station-hour panel used for model training."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from pedalcast.functions.clock import (
    HOUR,
    WEEK,
    calendar_fields,
    start_of_day,
    wall_clock,
)
from pedalcast.operators.attributes import (
    build_city_hour_context,
    build_station_profile,
)
from pedalcast.operators.demand import (
    get_active_periods,
    aggregate_city_demand,
    aggregate_hourly_demand,
    count_active_stations,
    count_window_hours,
    with_window_bounds,
    zero_fill,
)
from pedalcast.runtime import run_concurrently, materialize
from pedalcast.schema import (
    CITY_HOUR_KEYS,
    NO_HOLIDAY,
    RIDE_ATTRIBUTES,
    STATION_HOUR_KEYS,
    present,
)


@dataclass(frozen=True)
class Panel:
    """One row per station and hour in its active window, stored as three much smaller normalised tables.

    Filtering and fitting operate on these tables; only ``rows`` builds the full dense table.

    Attributes:
        stations: one row per station, with ``window_start``, ``window_end``, location and POI attributes.
        context: one row per city-hour with rides, with ``ride_count``, weather and calendar attributes.
        demand: one row per station-hour with rides, with ``demand``.
    """

    stations: DataFrame
    context: DataFrame
    demand: DataFrame

    @classmethod
    def from_rides(cls, rides_df: DataFrame, *, store_demand: bool = True) -> Self:
        """Build a panel from validated rides, using whichever attribute columns are present.

        Fitting statistics never reads the hourly demand; pass ``store_demand=False`` to skip materializing it.
        """
        stations_df, context_df, demand_df = run_concurrently(
            rides_df.sparkSession,
            lambda: build_station_table(rides_df),
            lambda: materialize(build_city_hour_context(rides_df)),
            lambda: (
                materialize(aggregate_hourly_demand(rides_df))
                if store_demand
                else aggregate_hourly_demand(rides_df)
            ),
        )
        return cls(stations_df, context_df, demand_df)

    @classmethod
    def from_demand(cls, demand_df: DataFrame) -> Self:
        """Build a panel without attributes, for jobs that need only the demand counts."""
        demand_df = materialize(demand_df)
        return cls(
            materialize(with_window_bounds(get_active_periods(demand_df))),
            aggregate_city_demand(demand_df),
            demand_df,
        )

    @property
    def attributes(self) -> list[str]:
        return present(RIDE_ATTRIBUTES, [*self.stations.columns, *self.context.columns])

    def series(self) -> DataFrame:
        """Return the dense table without the city-hour context columns."""
        return zero_fill(self.stations, self.demand)

    def rows(self, *extra_columns: str) -> DataFrame:
        """Return the dense table: keys, demand, attributes, calendar fields and any ``extra_columns`` of the source tables."""
        joined_df = _fill_missing_holiday_names(
            zero_fill(self.stations, self.demand, self.context.drop("ride_count"))
        )
        calendar_exprs = (
            field.alias(name) for name, field in calendar_fields("hour_ts").items()
        )
        return joined_df.select(
            *STATION_HOUR_KEYS,
            "demand",
            *self.attributes,
            *calendar_exprs,
            *extra_columns
        )

    def city_hours(self) -> DataFrame:
        """Return the panel aggregated by city-hour, with ``panel_rows``, ``total_demand`` and the context columns."""
        joined_df = _fill_missing_holiday_names(
            count_active_stations(self.stations).join(
                self.context, CITY_HOUR_KEYS, "left"
            )
        )
        return joined_df.selectExpr(
            "* EXCEPT (ride_count)",
            "coalesce(ride_count, 0) AS total_demand",
            "hour(hour_ts) AS hour",
            "weekday(hour_ts) AS weekday",
        )

    @cached_property
    def stored_city_hours(self) -> DataFrame:
        """The result of ``city_hours``, materialized once for reuse."""
        return materialize(self.city_hours())

    def row_count(self) -> int:
        return count_window_hours(self.stations)

    def ride_span(self) -> tuple[datetime, datetime] | None:
        """Return the first and last hour with a ride, or None if there are no rides."""
        first_hour, last_hour = (
            self.context.filter("ride_count > 0")
            .agg(F.min("hour_ts"), F.max("hour_ts"))
            .first()
        )
        return None if first_hour is None else (first_hour, last_hour)

    def since(self, start: datetime) -> Self:
        """Filter to rows at or after ``start``."""
        return self._clip(
            "window_start",
            greatest("window_start", wall_clock(start)),
            ~is_before(start),
        )

    def before(self, end: datetime) -> Self:
        """Filter to rows strictly before ``end``."""
        return self._clip(
            "window_end", least("window_end", wall_clock(end - HOUR)), is_before(end)
        )

    def of_weeks(self, first_monday: date, last_monday: date) -> Self:
        """Filter to the weeks starting on ``first_monday`` through ``last_monday``, inclusive."""
        return self.since(start_of_day(first_monday)).before(
            start_of_day(last_monday) + WEEK
        )

    def of_cities(self, condition: Column) -> Self:
        """Filter to rows whose ``city`` satisfies ``condition``."""
        return type(self)(
            self.stations.filter(condition),
            self.context.filter(condition),
            self.demand.filter(condition),
        )

    def union(self, other: Self) -> Self:
        """Union this panel with one that covers a disjoint set of cities."""
        return type(self)(
            self.stations.unionByName(other.stations),
            self.context.unionByName(other.context),
            self.demand.unionByName(other.demand),
        )

    def as_known_before(self, cutoff: datetime, rides_df: DataFrame) -> Self:
        """Return a point-in-time view of this panel as of ``cutoff``, given its source ``rides_df``.

        Unlike with ``before``, later rides do not leak into station windows or station medians.
        """
        return replace(
            self, stations=build_station_table(rides_df.filter(is_before(cutoff)))
        ).before(cutoff)

    def _clip(self, bound_col: str, clipped_bound: Column, time_filter: Column) -> Self:
        stations_df = self.stations.withColumn(bound_col, clipped_bound).filter(
            "window_start <= window_end"
        )
        return type(self)(
            stations_df,
            self.context.filter(time_filter),
            self.demand.filter(time_filter),
        )


def build_station_table(rides_df: DataFrame) -> DataFrame:
    return materialize(with_window_bounds(build_station_profile(rides_df)))


def is_before(cutoff: datetime) -> Column:
    return col("hour_ts") < wall_clock(cutoff)


def _fill_missing_holiday_names(df: DataFrame) -> DataFrame:
    return (
        df.fillna({"holiday_name": NO_HOLIDAY}) if "holiday_name" in df.columns else df
    )
