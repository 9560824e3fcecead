"""Training examples for the tree models, with feature binning and partitioning across tasks."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from pedalcast.models.binning import Thresholds, binned
from pedalcast.models.blocks import BLOCK_ROWS
from pedalcast.operators.demand import (
    get_count_columns,
    explode_day_hours,
    fill_days,
    explode_station_days,
    count_window_hours,
    window_hours,
)
from pedalcast.operators.extra_features import LAG_HOURS
from pedalcast.operators.features import PanelFeatures
from pedalcast.operators.medians import value_counts
from pedalcast.runtime import run_concurrently, materialize, partitions_for, union_all
from pedalcast.schema import CITY_HOUR_KEYS, STATION_KEYS, STATION_HOUR_KEYS, present

# Each task returns histograms, so it needs enough rows to amortize that overhead.
MIN_TASK_ROWS = 2 * BLOCK_ROWS

Features = DataFrame | PanelFeatures


class TableExamples:
    """Training examples from any DataFrame of station-hours with demand and feature columns."""

    def __init__(self, features_df: DataFrame):
        self.rows = materialize(features_df)

    def value_counts(self, columns: list[str]) -> DataFrame:
        return value_counts(self.rows, [], columns)

    def binned(self, thresholds: Thresholds, task_rows: int) -> DataFrame:
        binned_df = materialize(
            binned(self.rows, [*STATION_HOUR_KEYS, "demand"], thresholds)
        )
        return _partition_by_station_range(
            binned_df.count(), task_rows, "hour_ts", binned_df
        )


class PanelExamples:
    """Training examples from a full panel. Features are counted and binned per station or city-hour; only bins are joined.

    ``rows`` holds the keys and counts of the dense panel, without the other features.
    """

    def __init__(self, features: PanelFeatures):
        windows_df = features.stations.select(
            *STATION_KEYS, "window_start", "window_end"
        )
        self._stations, self._city_hours, self._days, self._row_count = (
            run_concurrently(
                windows_df.sparkSession,
                lambda: materialize(
                    features.stations.withColumn("panel_rows", window_hours())
                ),
                lambda: materialize(features.city_hours),
                lambda: materialize(explode_station_days(windows_df, features.demand)),
                lambda: count_window_hours(windows_df),
            )
        )
        self._counts = get_count_columns(features.demand)
        self.rows = explode_day_hours(self._days, self._counts)

    def value_counts(self, columns: list[str]) -> DataFrame:
        """Count the dense panel rows for each feature value."""
        weighted_sources = (
            (self._stations, "panel_rows"),
            (self._city_hours, "panel_rows"),
            (self.rows, "1"),
        )
        return union_all(
            value_counts(df, [], present(columns, df.columns), weight)
            for df, weight in weighted_sources
        )

    def binned(self, thresholds: Thresholds, task_rows: int) -> DataFrame:
        station_days_df = self._days.join(
            materialize(binned(self._stations, STATION_KEYS, thresholds)), STATION_KEYS
        )
        city_hour_bins_df = binned(self._city_hours, CITY_HOUR_KEYS, thresholds)
        return fill_days(
            station_days_df,
            self._counts,
            city_hour_bins_df,
            partial(_partition_by_station_range, self._row_count, task_rows, "day"),
        )


def make_examples(features: Features) -> TableExamples | PanelExamples:
    return (
        PanelExamples(features)
        if isinstance(features, PanelFeatures)
        else TableExamples(features)
    )


def get_min_task_rows(concurrent_fits: int, columns: Iterable[str] = ()) -> int:
    """Return the minimum rows per task. It grows sublinearly, as concurrent fits share cores but finish at different times.

    If ``columns`` includes demand lags, the rows do not form a grid and each costs more than twice as much to process.
    """
    return round(
        MIN_TASK_ROWS
        * math.sqrt(concurrent_fits)
        / (1 if LAG_HOURS.keys().isdisjoint(columns) else 2)
    )


def _partition_by_station_range(
    row_count: int, task_rows: int, time: str, rows: DataFrame
) -> DataFrame:
    """Range-partition by station and sort by city and time, so that each block spans few stations and few city-hours."""
    num_partitions = partitions_for(rows.sparkSession, row_count, min_rows=task_rows)
    return rows.repartitionByRange(
        num_partitions, *STATION_KEYS, time
    ).sortWithinPartitions("city", time)
