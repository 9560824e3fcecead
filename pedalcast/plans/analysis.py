"""Jobs for exploratory analysis of features and demand drivers."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import summaries
from pedalcast.operators.correlation import (
    MAX_CORRELATION,
    Correlations,
    correlations,
    find_redundant_features,
)
from pedalcast.operators.features import FeatureState
from pedalcast.runtime import create_report_df
from pedalcast.schema import BASE_FEATURES, RANGE_CHECKED_COLUMNS
from pedalcast.sources.tables import (
    read_count_panel,
    read_panel,
    read_summary_panel,
    read_table,
    read_valid_rides,
)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and demand to identify redundant pairs."""
    columns = sorted([*BASE_FEATURES, "demand"])
    corr_by_pair = _compute_training_correlations(spark, data_dir)
    rows = [(*pair, corr_by_pair[frozenset(pair)]) for pair in combinations(columns, 2)]
    return create_report_df(
        spark, rows, "feature_a string, feature_b string, correlation double"
    )


def prune_correlated_features(
    spark: SparkSession, data_dir: str, threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Select features greedily, dropping any whose absolute correlation with a retained one exceeds ``threshold``."""
    corr_by_pair = _compute_training_correlations(spark, data_dir)
    rows = [
        (
            feature,
            position,
            replaced_by is None,
            replaced_by,
            corr_by_pair.get(frozenset((feature, replaced_by))),
        )
        for position, (feature, replaced_by) in enumerate(
            find_redundant_features(BASE_FEATURES, corr_by_pair, threshold).items(),
            start=1,
        )
    ]
    schema = "feature string, feature_position int, kept boolean, replaced_by string, correlation double"
    return create_report_df(spark, rows, schema)


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by temperature band for dry and wet hours, controlling for hour of day."""
    return summaries.summarize_demand_by_weather(
        read_summary_panel(spark, data_dir, ["temperature_2m", "precipitation"])
    )


def holiday_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's hourly demand with non-holidays to decide which ones need an indicator feature."""
    calendar = read_table(spark, data_dir, "city_calendar")
    return summaries.compute_holiday_effect(
        read_summary_panel(spark, data_dir, []), calendar
    )


def approx_fitted_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the in-range medians per city and overall without the cost of sorting the panel."""
    return summaries.compute_in_range_medians_by_city(
        read_summary_panel(spark, data_dir, RANGE_CHECKED_COLUMNS)
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station demand quantiles per city and hour of day, showing peaks that the mean hides."""
    return summaries.compute_demand_quantiles(read_count_panel(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations per city by day, by week and overall."""
    return summaries.active_stations(read_valid_rides(spark, data_dir))


def _compute_training_correlations(spark: SparkSession, data_dir: str) -> Correlations:
    panel = read_panel(spark, data_dir)
    return correlations(FeatureState.fit(panel, holidays=False), panel)
