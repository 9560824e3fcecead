"""Train/test splits for validation. Random splits are not provided because they would leak future data."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pedalcast.functions.clock import HOUR
from pedalcast.operators.attributes import (
    build_context_from_variants,
    context_variants,
    build_profile_from_variants,
    station_variants,
)
from pedalcast.operators.demand import aggregate_hourly_demand, with_window_bounds
from pedalcast.operators.panel import Panel, is_before
from pedalcast.runtime import run_concurrently, materialize

TRAIN_FRACTION = 0.8
RECENT_HOURS = 72


@dataclass(frozen=True)
class TrainTestSplit:
    """Training and test panels. For time-based splits, ``cutoff`` is the first test hour."""

    train: Panel
    test: Panel
    cutoff: datetime | None = None


def compute_cutoff_hour(
    first_hour: datetime, last_hour: datetime, fraction: float
) -> datetime:
    """Return the cutoff that follows the first ``fraction`` of the hours from ``first_hour`` to ``last_hour``, rounded down."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The training fraction must lie between 0 and 1, not {fraction}."
        )
    hour_count = (last_hour - first_hour) // HOUR + 1
    return first_hour + math.floor(Fraction(str(fraction)) * hour_count) * HOUR


def split_by_time(
    rides_df: DataFrame, fraction: float = TRAIN_FRACTION
) -> TrainTestSplit:
    """Split validated rides, using the first ``fraction`` of their time range for training and the rest for testing."""
    return _split_at_cutoff(
        rides_df,
        lambda first_hour, last_hour: compute_cutoff_hour(
            first_hour, last_hour, fraction
        ),
    )


def split_by_latest_hours(
    rides_df: DataFrame, test_hours: int = RECENT_HOURS
) -> TrainTestSplit:
    """Use the ``test_hours`` hours ending with the latest ride hour for testing and all earlier hours for training."""
    return _split_at_cutoff(
        rides_df, lambda first_hour, last_hour: last_hour - (test_hours - 1) * HOUR
    )


def split_by_city(panel: Panel, held_out_city: str) -> TrainTestSplit:
    """Hold out one city for testing and train on the rest."""
    is_held_out = col("city") == held_out_city
    return TrainTestSplit(panel.of_cities(~is_held_out), panel.of_cities(is_held_out))


def _split_at_cutoff(
    rides_df: DataFrame, choose_cutoff: Callable[[datetime, datetime], datetime]
) -> TrainTestSplit:
    """Split at the chosen cutoff without leakage. The test set ends at the last ride, as the buffer after it is unobserved.

    The cutoff is computed before station attributes are read, so a single scan serves both the training and test sets.
    """
    spark = rides_df.sparkSession
    demand_df, context_variants_df = run_concurrently(
        spark,
        lambda: materialize(aggregate_hourly_demand(rides_df)),
        lambda: materialize(context_variants(rides_df)),
    )
    first_hour, last_hour = context_variants_df.agg(
        F.min("hour_ts"), F.max("hour_ts")
    ).first()
    cutoff = first_hour and choose_cutoff(first_hour, last_hour)
    station_variants_df = materialize(
        station_variants(rides_df, is_before(cutoff).alias("early"))
    )
    context_df, all_stations_df, train_stations_df = run_concurrently(
        spark,
        lambda: materialize(build_context_from_variants(context_variants_df)),
        lambda: materialize(
            with_window_bounds(build_profile_from_variants(station_variants_df))
        ),
        lambda: materialize(
            with_window_bounds(
                build_profile_from_variants(station_variants_df.filter("early"))
            )
        ),
    )
    train = Panel(train_stations_df, context_df, demand_df)
    test = Panel(all_stations_df, context_df, demand_df)
    if cutoff is None:
        return TrainTestSplit(train, test)
    return TrainTestSplit(
        train.before(cutoff), test.since(cutoff).before(last_hour + HOUR), cutoff
    )
