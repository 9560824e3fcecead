"""Data quality jobs for the ride log, the ride feed and forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import audits, monitoring
from pedalcast.operators.features import FeatureState
from pedalcast.operators.rides import feed_rides
from pedalcast.plans.features import fit_feature_state
from pedalcast.sources.tables import (
    read_count_panel,
    read_summary_panel,
    read_requests,
    read_table,
    read_valid_rides,
)


def station_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings that map to each normalised station ID."""
    return audits.audit_station_id_spellings(read_table(spark, data_dir, "rides"))


def ride_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values in the ride log per city and column."""
    return audits.audit_value_ranges(read_valid_rides(spark, data_dir))


def station_active_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's active window and panel size to catch outlier dates before the panel is densified."""
    return audits.audit_active_windows(read_count_panel(spark, data_dir))


def station_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose POI attributes differ between rides, which the per-station median would hide."""
    return audits.find_attribute_conflicts(read_valid_rides(spark, data_dir))


def repeated_ride_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the station-hours whose demand is inflated by duplicate ride records."""
    return audits.find_duplicate_rides(read_table(spark, data_dir, "rides"))


def station_idle_spells(
    spark: SparkSession, data_dir: str, min_hours: int = audits.MIN_IDLE_HOURS
) -> DataFrame:
    """Find long idle periods. They are probably station closures, but training treats them as true zero demand."""
    return audits.find_idle_periods(read_count_panel(spark, data_dir), min_hours)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay distribution of feed rides to decide when an hour's demand is complete."""
    return audits.compute_feed_lateness(
        feed_rides(read_table(spark, data_dir, "ride_feed"))
    )


def scoring_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often scoring uses a request's own value and how often it falls back to a fitted one."""
    return monitoring.audit_fallbacks(
        fit_feature_state(spark, data_dir), read_requests(spark, data_dir)
    )


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the forecast requests and the training data."""
    panel = read_summary_panel(spark, data_dir)
    return monitoring.compute_feature_drift(
        FeatureState.fit(panel, holidays=False), panel, read_requests(spark, data_dir)
    )
