"""Incremental demand tables: hourly counts, the zero-filled time series and the averages used as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pedalcast.incremental.base import RideAggregate, Tally, among
from pedalcast.operators.demand import (
    get_active_periods,
    aggregate_hourly_demand,
    count_active_stations,
    compute_window_extensions,
    with_window_bounds,
    zero_fill,
)
from pedalcast.operators.panel import Panel
from pedalcast.operators.statistics import (
    AVERAGE_KEYS,
    compute_averages_from_totals,
    compute_demand_averages,
    expand_demand_totals,
)
from pedalcast.runtime import materialize, union_all
from pedalcast.schema import CITY_HOUR_KEYS, STATION_KEYS, STATION_HOUR_KEYS
from pedalcast.sources.store import Commit

_DEMAND = Tally(
    "demand",
    STATION_HOUR_KEYS,
    {"demand": "sum", "added_rides": "sum", "last_received_at": "max"},
    "hour_ts",
)
_SERIES = Tally("series", STATION_HOUR_KEYS, {"demand": "sum"}, "hour_ts")
_PERIODS = Tally("periods", STATION_KEYS, {"first_hour": "min", "last_hour": "max"})


class DemandTable(RideAggregate):
    """Ride counts per station-hour.

    ``added_rides`` and ``last_received_at`` cover only rides from the feed, i.e. those with a ``received_at``.
    """

    attributes = ["received_at"]

    def read(self) -> DataFrame:
        return _DEMAND.read(self.store.snapshot())

    def _start(self, commit: Commit, rides: DataFrame) -> None:
        self._merge(commit, rides)

    def _merge(self, commit: Commit, rides: DataFrame) -> None:
        _DEMAND.add(commit, self._count(rides))

    @staticmethod
    def _count(rides: DataFrame) -> DataFrame:
        received_at = (
            col("received_at")
            if "received_at" in rides.columns
            else lit(None).cast("timestamp_ntz")
        )
        return rides.groupBy(*STATION_HOUR_KEYS).agg(
            count("*").alias("demand"),
            count(received_at).alias("added_rides"),
            F.max(received_at).alias("last_received_at"),
        )


class SeriesTable(RideAggregate):
    """Hourly demand over each station's active window, zero-filled so that no batch leaves gaps."""

    def read(self) -> DataFrame:
        return _SERIES.read(self.store.snapshot())

    def _start(self, commit: Commit, rides: DataFrame) -> None:
        demand = materialize(aggregate_hourly_demand(rides))
        periods = get_active_periods(demand)
        _PERIODS.add(commit, periods)
        _SERIES.add(commit, zero_fill(with_window_bounds(periods), demand))

    def _merge(self, commit: Commit, rides: DataFrame) -> None:
        demand = aggregate_hourly_demand(rides)
        _SERIES.add(
            commit,
            union_all(
                [
                    zero_fill(
                        _extend_active_windows(commit, rides), demand.filter("false")
                    ),
                    demand,
                ]
            ),
        )


class AveragesTable(RideAggregate):
    """Demand averages and their running totals. ``previous_mean`` is each group's mean before the last update.

    New rides increase the demand total, and any hours they add to a station's window increase the row count.
    """

    def read(self) -> DataFrame:
        return self.store.read("averages")

    def _start(self, commit: Commit, rides: DataFrame) -> None:
        panel = Panel.from_demand(aggregate_hourly_demand(rides))
        _PERIODS.add(commit, get_active_periods(panel.demand))
        commit.replace(
            "averages",
            compute_demand_averages(panel.city_hours()).selectExpr(
                "*", "mean_demand AS previous_mean"
            ),
        )

    def _merge(self, commit: Commit, rides: DataFrame) -> None:
        stored = commit.base.read("averages")
        row_count_delta = count_active_stations(
            _extend_active_windows(commit, rides)
        ).selectExpr("*", "0L AS total_demand")
        demand_delta = rides.groupBy(*CITY_HOUR_KEYS).agg(
            count("*").alias("total_demand")
        )
        updated = compute_averages_from_totals(
            union_all(
                [
                    stored,
                    expand_demand_totals(union_all([row_count_delta, demand_delta])),
                ]
            )
        )
        previous_means = stored.selectExpr(
            *AVERAGE_KEYS, "mean_demand AS previous_mean"
        )
        commit.replace("averages", updated.join(previous_means, AVERAGE_KEYS, "left"))


def _extend_active_windows(commit: Commit, rides: DataFrame) -> DataFrame:
    """Extend the stored active periods to cover ``rides`` and return the newly added time windows."""
    batch_periods = get_active_periods(rides)
    _PERIODS.add(commit, batch_periods)
    return materialize(
        compute_window_extensions(
            _PERIODS.combined(among(commit.base.read("periods"), rides, STATION_KEYS)),
            batch_periods,
        )
    )
