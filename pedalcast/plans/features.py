"""Jobs that fit preprocessing statistics and build feature tables.

Output tables combine the holiday indicators into one string column, ``holiday_flags``, so their schema
does not depend on the data. Models use the numeric indicators in ``FeatureState.feature_columns``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import extra_features, statistics
from pedalcast.operators.encoding import holiday_flags
from pedalcast.operators.features import FeatureState, build_features_without_fit
from pedalcast.operators.panel import build_station_table
from pedalcast.operators.splits import split_by_time
from pedalcast.runtime import resolve_output_folder
from pedalcast.schema import (
    AVERAGE_FEATURES,
    POI_COLUMNS,
    RANGE_CHECKED_COLUMNS,
    RIDE_ATTRIBUTES,
    STATION_HOUR_KEYS,
    TIME_FEATURES,
    WEATHER_COLUMNS,
    present,
)
from pedalcast.sources.tables import (
    read_count_panel,
    read_panel,
    read_summary_panel,
    read_requests,
    read_valid_rides,
)


def fit_feature_state(
    spark: SparkSession, data_dir: str, attributes: list[str] = RIDE_ATTRIBUTES
) -> FeatureState:
    """Fit a ``FeatureState`` on the full ride log."""
    return FeatureState.fit(read_summary_panel(spark, data_dir, attributes))


def select_feature_columns(
    features_df: DataFrame, key_columns: list[str], holiday_labels: Sequence[str]
) -> DataFrame:
    """Select ``key_columns`` followed by the feature columns in model order."""
    flagged_df = features_df.withColumn("holiday_flags", holiday_flags(holiday_labels))
    other_columns = present(
        [*AVERAGE_FEATURES, *WEATHER_COLUMNS, *POI_COLUMNS], features_df.columns
    )
    return flagged_df.selectExpr(
        *key_columns, *TIME_FEATURES, "holiday_flags", *other_columns
    )


def fit_poi_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-city and global medians used to impute missing station POI features."""
    return statistics.compute_imputation_medians(
        build_station_table(read_valid_rides(spark, data_dir, POI_COLUMNS))
    )


def fit_range_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the medians used to impute missing and out-of-range values."""
    panel = read_summary_panel(spark, data_dir, RANGE_CHECKED_COLUMNS)
    return statistics.range_medians(
        panel.stations, panel.city_hours()
    ).withColumnRenamed("value_rows", "valid_rows")


def fit_demand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean demand by hour of day and by weekday, per city and as a global fallback."""
    return statistics.compute_demand_averages(
        read_summary_panel(spark, data_dir, []).city_hours()
    )


def save_and_load_fitted_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save all statistics and the feature order, then reload them and return the state's entries."""
    state_dir = resolve_output_folder(spark, output_dir, "fitted-state")
    fit_feature_state(spark, data_dir).save(state_dir)
    return FeatureState.load(spark, state_dir).entries()


def build_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training matrix and save the fitted state and feature order that scoring must reuse."""
    panel = read_panel(spark, data_dir)
    state = FeatureState.fit(panel)
    state.save(resolve_output_folder(spark, output_dir, "fitted-state"))
    return select_feature_columns(
        state.transform_panel(panel),
        [*STATION_HOUR_KEYS, "demand"],
        state.holiday_labels,
    )


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training transformations to forecast requests, handling unseen, missing and invalid values."""
    state = fit_feature_state(spark, data_dir)
    features_df = state.transform(read_requests(spark, data_dir))
    return select_feature_columns(features_df, ["target_id"], state.holiday_labels)


def features_without_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode forecast requests using the batch's own medians when no fitted state is available."""
    features_df, holiday_labels = build_features_without_fit(
        read_requests(spark, data_dir)
    )
    return select_feature_columns(features_df, ["target_id"], holiday_labels)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test-period features using statistics fitted only on the training period."""
    split = split_by_time(read_valid_rides(spark, data_dir))
    state = FeatureState.fit(split.train)
    return select_feature_columns(
        state.transform_panel(split.test),
        [*STATION_HOUR_KEYS, "demand"],
        state.holiday_labels,
    )


def cyclical_and_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sine/cosine hour encoding and the imputed temperature-rain interaction for each training row."""
    panel = read_panel(spark, data_dir, ["temperature_2m", "rain"])
    extra_columns = extra_features.cyclical_and_interaction_columns()
    return (
        FeatureState.fit(panel)
        .transform_panel(panel, extra_columns)
        .select(*STATION_HOUR_KEYS, "demand", *extra_columns)
    )


def lagged_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's one-day and one-week demand lags and previous-day total to each panel row."""
    return extra_features.build_lag_features(read_count_panel(spark, data_dir))


def past_only_demand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city-hour's expanding demand averages from prior days only, to avoid target leakage."""
    return extra_features.compute_expanding_averages(
        read_summary_panel(spark, data_dir, []).stored_city_hours
    )
