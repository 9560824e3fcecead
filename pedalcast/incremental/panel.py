"""Incremental tables for the city-hour context and the training panel.

Exact medians cannot be updated from previous medians, so the underlying attribute variants are stored as
well. Only the stations and city-hours affected by a batch are recomputed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from pedalcast.functions.clock import HOURS_PER_DAY, timestamp_at_hour, date_column
from pedalcast.incremental.base import (
    Revisions,
    RideAggregate,
    Tally,
    among,
    weeks_in,
    weeks_of,
)
from pedalcast.operators.attributes import (
    build_context_from_variants,
    context_variants,
    build_profile_from_variants,
    station_variants,
)
from pedalcast.operators.demand import (
    aggregate_hourly_demand,
    compute_window_extensions,
    with_window_bounds,
)
from pedalcast.operators.panel import Panel
from pedalcast.runtime import run_concurrently, materialize, union_all
from pedalcast.schema import (
    CITY_HOUR_KEYS,
    CONTEXT_ATTRIBUTES,
    NO_HOLIDAY,
    RIDE_ATTRIBUTES,
    NUMERIC_RIDE_ATTRIBUTES,
    STATION_KEYS,
    STATION_HOUR_KEYS,
    present,
)
from pedalcast.sources.store import Commit, TableStore

# Absolute tolerance for change detection: smaller numeric differences count as unchanged.
TOLERANCE = 1e-9

_STATIONS = Revisions("stations", STATION_KEYS)
_CONTEXT = Revisions("context", CITY_HOUR_KEYS, "hour_ts")
_DEMAND = Tally("demand", STATION_HOUR_KEYS, {"demand": "sum"}, "hour_ts")
_PANEL = Revisions("panel", STATION_HOUR_KEYS, "hour_ts")


class ContextTable(RideAggregate):
    """Weather and calendar attributes for each city-hour with at least one ride."""

    attributes = CONTEXT_ATTRIBUTES

    def read(self) -> DataFrame:
        return _CONTEXT.read(self.store.snapshot())

    def _start(self, commit: Commit, rides: DataFrame) -> None:
        _upsert_context(commit, rides, [])

    def _merge(self, commit: Commit, rides: DataFrame) -> None:
        _upsert_context(commit, rides, weeks_of(rides))


class PanelTable(RideAggregate):
    """The dense panel. Each batch recomputes the station-days it may affect and writes only new or changed rows."""

    attributes = RIDE_ATTRIBUTES

    def read(self) -> DataFrame:
        """Return the panel with a ``row_state`` of 'inserted', 'updated' or 'unchanged' for the last batch of new rides."""
        snapshot = self.store.snapshot()
        row_state = expr(f"if(written_in = {snapshot.version}, row_state, 'unchanged')")
        return (
            _PANEL.latest(snapshot.read("panel"))
            .withColumn("row_state", row_state)
            .drop("written_in")
        )

    def _start(self, commit: Commit, rides: DataFrame) -> None:
        stations, context, demand = run_concurrently(
            self.store.spark,
            lambda: _upsert_stations(commit, rides),
            lambda: _upsert_context(commit, rides, []),
            lambda: materialize(aggregate_hourly_demand(rides)),
        )
        _DEMAND.add(commit, demand)
        _PANEL.add(
            commit,
            Panel(stations, context, demand)
            .rows()
            .withColumn("row_state", lit("unchanged")),
        )

    def _merge(self, commit: Commit, rides: DataFrame) -> None:
        base = commit.base
        ride_weeks = weeks_of(rides)
        demand_delta = aggregate_hourly_demand(rides)
        old_stations = _STATIONS.read(base)
        old_context = _CONTEXT.read(base, ride_weeks)
        stations, context = run_concurrently(
            self.store.spark,
            lambda: materialize(
                _detect_changes(
                    _upsert_stations(commit, rides),
                    old_stations,
                    STATION_KEYS,
                    "station",
                )
            ),
            lambda: materialize(
                _detect_changes(
                    _upsert_context(commit, rides, ride_weeks),
                    old_context,
                    CITY_HOUR_KEYS,
                    "hour",
                )
            ),
        )
        _DEMAND.add(commit, demand_delta)

        all_stations = union_all(
            [old_stations.join(stations, STATION_KEYS, "left_anti"), stations]
        )
        affected_windows = union_all(
            [
                compute_window_extensions(old_stations, stations),
                stations.filter("station_changed"),
            ]
        )
        station_days = materialize(
            _get_days_to_rebuild(
                all_stations, affected_windows, context.filter("hour_changed"), rides
            )
        )
        weeks = weeks_in(station_days)
        demand = union_all(
            [
                among(base.read("demand", weeks), station_days, STATION_KEYS),
                demand_delta.selectExpr("*", "demand AS added"),
            ]
        )
        stored_context = among(_CONTEXT.read(base, weeks), station_days, ["city"])
        panel = Panel(
            station_days,
            union_all(
                [stored_context.join(context, CITY_HOUR_KEYS, "left_anti"), context]
            ),
            demand.groupBy(*STATION_HOUR_KEYS).agg(
                F.sum("demand").alias("demand"), F.sum("added").alias("added")
            ),
        )
        change_cols = ["old_station", "station_changed", "hour_changed", "added"]
        row_state_sql = """CASE
            WHEN station_changed IS NOT NULL
                AND (hour_ts BETWEEN old_station.window_start AND old_station.window_end) IS NOT TRUE THEN 'inserted'
            WHEN station_changed OR hour_changed OR added > 0 THEN 'updated' END"""
        rebuilt_df = panel.rows(*change_cols).withColumn(
            "row_state", expr(row_state_sql)
        )
        _PANEL.add(
            commit, rebuilt_df.filter("row_state IS NOT NULL").drop(*change_cols)
        )


class PanelBackfill:
    """Backfills a panel by calendar week, so that an interrupted run resumes after the last completed week.

    A week is complete once its commit is published. Partial output from an interrupted run is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def run(
        self,
        build_panel: Callable[[], Panel],
        max_weeks: int | None = None,
        weeks_per_commit: int = 4,
    ) -> None:
        """Write up to ``max_weeks`` pending weeks in chronological order.

        Only the first run calls ``build_panel``. It persists the panel's component tables, so all weeks use
        the same windows and medians and a restart does not rescan the ride log.
        """
        if self.store.snapshot().version == 0:
            self._plan(build_panel())
        snapshot = self.store.snapshot()
        panel = Panel(
            snapshot.read("stations"), snapshot.read("context"), snapshot.read("demand")
        )
        weeks = self.pending_weeks()[:max_weeks]
        for start in range(0, len(weeks), weeks_per_commit):
            batch = weeks[start : start + weeks_per_commit]
            with self.store.commit() as commit:
                commit.replace_weeks(
                    "panel", panel.of_weeks(batch[0], batch[-1]).rows()
                )

    def complete_weeks(self) -> list[date]:
        return [
            date.fromisoformat(week) for week in self.store.snapshot().parts("panel")
        ]

    def pending_weeks(self) -> list[date]:
        planned_weeks = map(
            date.fromisoformat, self.store.snapshot().notes.get("weeks", [])
        )
        return sorted(set(planned_weeks) - set(self.complete_weeks()))

    def read(self) -> DataFrame:
        return self.store.read("panel")

    def _plan(self, panel: Panel) -> None:
        with self.store.commit() as commit:
            commit.notes["weeks"] = [str(week) for week in weeks_in(panel.stations)]
            commit.replace("stations", panel.stations)
            commit.replace("context", panel.context)
            commit.replace_weeks("demand", panel.demand)
            commit.replace_weeks("panel", panel.rows().filter("false"))


def _get_days_to_rebuild(
    stations: DataFrame, windows: DataFrame, city_hours: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return one row per station and day affected by ``windows``, ``city_hours`` or ``rides``.

    Each row is the station's record with its window clipped to that day.
    """
    day = date_column("hour_ts").alias("day")
    affected_days = [
        windows.selectExpr(
            *STATION_KEYS,
            "explode(sequence(date(window_start), date(window_end))) AS day",
        ),
        stations.select(*STATION_KEYS).join(
            city_hours.select("city", day).distinct(), "city"
        ),
        rides.select(*STATION_KEYS, day),
    ]
    clipped_bounds = {
        "window_start": greatest("window_start", timestamp_at_hour(col("day"), 0)),
        "window_end": least(
            "window_end", timestamp_at_hour(col("day"), HOURS_PER_DAY - 1)
        ),
    }
    station_days = stations.join(union_all(affected_days).distinct(), STATION_KEYS)
    return (
        station_days.withColumns(clipped_bounds)
        .filter("window_start <= window_end")
        .drop("day")
    )


def _upsert_stations(commit: Commit, rides: DataFrame) -> DataFrame:
    """Append the station variants of ``rides``, then upsert and return the recomputed station records."""
    variants = materialize(station_variants(rides))
    commit.append("station_variants", variants)
    if "station_variants" in commit.base.tables:
        variants = _union_stored_variants(
            variants, commit.base.read("station_variants"), STATION_KEYS
        )
    stations = materialize(with_window_bounds(build_profile_from_variants(variants)))
    _STATIONS.add(commit, stations)
    return stations


def _upsert_context(
    commit: Commit, rides: DataFrame, stored_weeks: list[date]
) -> DataFrame:
    """Append the context variants of ``rides``, then upsert and return the recomputed city-hour records."""
    variants = materialize(context_variants(rides))
    commit.append("context_variants", variants, "hour_ts")
    if stored_weeks:
        variants = _union_stored_variants(
            variants, commit.base.read("context_variants", stored_weeks), CITY_HOUR_KEYS
        )
    context = materialize(build_context_from_variants(variants))
    _CONTEXT.add(commit, context)
    return context


def _union_stored_variants(
    variants: DataFrame, stored_variants: DataFrame, join_keys: list[str]
) -> DataFrame:
    return materialize(
        among(stored_variants, variants, join_keys).unionByName(variants)
    )


def _detect_changes(
    new_df: DataFrame, old_df: DataFrame, join_keys: list[str], entity: str
) -> DataFrame:
    """Add the previous record as an ``old_<entity>`` struct and an ``<entity>_changed`` flag for any changed value."""
    old_struct = f"old_{entity}"
    equality_conditions = [
        f"({column} <=> {old_struct}.{column} OR abs({column} - {old_struct}.{column}) < {TOLERANCE})"
        for column in present(NUMERIC_RIDE_ATTRIBUTES, new_df.columns)
    ]
    if "holiday_name" in new_df.columns:
        equality_conditions.append(
            f"coalesce(holiday_name, '{NO_HOLIDAY}') = coalesce({old_struct}.holiday_name, '{NO_HOLIDAY}')"
        )
    joined_df = new_df.join(
        old_df.select(*join_keys, struct("*").alias(old_struct)), join_keys, "left"
    )
    return joined_df.selectExpr(
        "*",
        f"({' AND '.join(['true', *equality_conditions])}) IS NOT TRUE AS {entity}_changed",
    )
