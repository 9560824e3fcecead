"""Jobs that build the station-hour panel from the ride log, in individual stages or end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalcast.functions.clock import wall_clock
from pedalcast.operators import attributes, context, demand, summaries
from pedalcast.operators.panel import Panel
from pedalcast.operators.splits import TRAIN_FRACTION, split_by_time
from pedalcast.runtime import (
    run_concurrently,
    resolve_output_folder,
    union_all,
    write_table,
)
from pedalcast.schema import CITY_HOUR_KEYS, STATION_HOUR_KEYS, WEATHER_COLUMNS
from pedalcast.sources.tables import (
    read_count_panel,
    read_panel,
    read_summary_panel,
    read_table,
    read_valid_rides,
)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per start station and hour."""
    return demand.aggregate_hourly_demand(read_valid_rides(spark, data_dir))


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's median coordinates and POI features across its rides."""
    return attributes.build_station_profile(read_valid_rides(spark, data_dir)).drop(
        "first_hour", "last_hour"
    )


def city_hour_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median weather and calendar flags, and the first logged holiday name, per city-hour with rides."""
    return attributes.build_city_hour_context(read_valid_rides(spark, data_dir))


def zero_filled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's zero-filled hourly series, from a day before its first ride to a day after its last."""
    return (
        read_count_panel(spark, data_dir).series().select(*STATION_HOUR_KEYS, "demand")
    )


def build_demand_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table: one row per station-hour with demand, POI, weather and calendar columns."""
    return write_table(
        read_panel(spark, data_dir).rows(),
        resolve_output_folder(spark, output_dir, "panel"),
    )


def time_split_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Write the ``train`` and ``test`` tables, split by time so that test rides cannot leak into training rows."""
    split = split_by_time(read_valid_rides(spark, data_dir), train_fraction)
    output_path = resolve_output_folder(spark, output_dir, "time-split")

    def write_split(split_name: str, panel: Panel) -> DataFrame:
        split_df = panel.rows().withColumns(
            {"side": lit(split_name), "cutoff": wall_clock(split.cutoff)}
        )
        return write_table(split_df, f"{output_path}/{split_name}")

    return union_all(
        run_concurrently(
            spark,
            lambda: write_split("train", split.train),
            lambda: write_split("test", split.test),
        )
    )


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training table before fitting: row counts, zero-demand share, mean demand and feature names."""
    return summaries.summarize_ride_log(read_valid_rides(spark, data_dir)).select(
        "panel_rows",
        "stations",
        "zero_rows",
        "positive_rows",
        "zero_share",
        "mean_demand",
        "city_hour_pairs",
        "city_weekday_pairs",
        "feature_count",
        "feature_names",
    )


def city_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by training row count to show which ones dominate the training data."""
    return summaries.count_rows_by_city(
        demand.with_window_bounds(
            demand.get_active_periods(read_valid_rides(spark, data_dir))
        )
    )


def fill_context_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill weather for city-hours without rides, and look up holidays and working days in the calendar."""
    calendar_df = read_table(spark, data_dir, "city_calendar")
    filled_df = context.fill_missing_context(
        read_summary_panel(spark, data_dir, WEATHER_COLUMNS), calendar_df
    )
    return filled_df.selectExpr(
        *CITY_HOUR_KEYS,
        "ride_count > 0 AS has_rides",
        "* EXCEPT (city, hour_ts, ride_count)",
    )
