"""Jobs that generate forecasts from the model or registry saved in ``model_dir`` by a training job."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.incremental.forecasts import DailyForecasts, LatestForecasts
from pedalcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from pedalcast.models.diagnostics import feature_groups
from pedalcast.models.evaluation import errors_by_novelty
from pedalcast.models.explanation import with_contributions
from pedalcast.models.forecaster import Forecaster
from pedalcast.models.registry import load_model
from pedalcast.operators.context import build_day_targets, remove_leakage
from pedalcast.operators.demand import aggregate_hourly_demand
from pedalcast.operators.panel import build_station_table
from pedalcast.operators.rides import feed_rides
from pedalcast.runtime import resolve_output_folder, write_table
from pedalcast.schema import FORECAST_COLUMNS, POI_COLUMNS, STATION_KEYS
from pedalcast.sources.tables import (
    read_panel,
    read_requests,
    read_table,
    read_valid_rides,
)
from pedalcast.streaming.inbox import split_into_deliveries


def predict_demand(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict a non-negative ride count for every forecast request, including those with missing fields."""
    forecasts_df = load_model(spark, model_dir).predict(
        read_requests(spark, data_dir), in_blocks=True
    )
    return forecasts_df.select(*FORECAST_COLUMNS)


def explain_forecasts(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Decompose each forecast into contributions from time, holiday, demand average, weather and POI features."""
    forecaster = load_model(spark, model_dir)
    groups = feature_groups(forecaster.state)
    features_df = forecaster.state.transform(read_requests(spark, data_dir))
    return with_contributions(forecaster.booster, features_df, groups).selectExpr(
        "target_id",
        "city_hour_mean AS baseline",
        "prediction",
        "base_value",
        *(f"{group}_part" for group in groups),
    )


def build_next_day_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next day's scoring table from the stations, the latest weather outlook and the calendar."""
    _, targets_df = _prepare_next_day_targets(spark, data_dir)
    return write_table(
        targets_df, resolve_output_folder(spark, output_dir, "next-day-targets")
    )


def forecast_next_day(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the next day's hourly forecasts for every station, replacing any earlier run for that date."""
    forecaster = load_model(spark, model_dir)
    forecast_date, targets_df = _prepare_next_day_targets(spark, data_dir)
    day_total = (
        F.sum("prediction")
        .over(Window.partitionBy(*STATION_KEYS))
        .alias("station_day_total")
    )
    scored_df = forecaster.predict(targets_df, in_blocks=True)
    forecasts_df = scored_df.select(
        *STATION_KEYS, "target_hour_start", "baseline", "prediction", day_total
    )
    table = DailyForecasts(
        spark, resolve_output_folder(spark, output_dir, "daily-forecasts")
    )
    table.publish(forecast_date, forecasts_df)
    return table.read(forecast_date)


def upsert_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert one forecast per station-hour, keeping the latest request since it has the most recent weather."""
    table_dir = resolve_output_folder(spark, output_dir, "latest-forecasts")
    table = LatestForecasts(spark, table_dir, load_model(spark, model_dir))
    for batch_df in split_into_deliveries(
        read_table(spark, data_dir, "forecast_targets"), "requested_at", num_batches
    ):
        table.apply(batch_df)
    return table.read()


def evaluate_forecasts_on_feed(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Evaluate forecasts against actual demand in the feed, segmented by known station, new station and new city."""
    metrics_df = errors_by_novelty(
        predict_demand(spark, data_dir, model_dir),
        aggregate_hourly_demand(feed_rides(read_table(spark, data_dir, "ride_feed"))),
        read_valid_rides(spark, data_dir).select(*STATION_KEYS).distinct(),
    )
    return metrics_df.selectExpr(
        "segment",
        "test_rows AS target_rows",
        "total_demand AS actual_total",
        "baseline_mae",
        "mae",
        "rmse",
        "correlation",
    )


def evaluate_gap_filled_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model with gap-filled weather for hours without rides, and evaluate it on the feed.

    When many city-hours have no rides, the standard model learns that median-imputed weather implies zero
    demand, so it overpredicts on real weather. Compare the result with ``evaluate_forecasts_on_feed``;
    if this model performs better, use ``output_dir`` as the ``model_dir`` of the other jobs.
    """
    model_dir = resolve_output_folder(spark, output_dir, "model")
    panel = remove_leakage(
        read_panel(spark, data_dir), read_table(spark, data_dir, "city_calendar")
    )
    Forecaster.train(panel, settings).save(model_dir)
    return evaluate_forecasts_on_feed(spark, data_dir, model_dir)


def _prepare_next_day_targets(
    spark: SparkSession, data_dir: str
) -> tuple[date | None, DataFrame]:
    """Return the date following the latest ride and the scoring rows for that date."""
    stations_df = build_station_table(read_valid_rides(spark, data_dir, POI_COLUMNS))
    (last_hour,) = stations_df.agg(F.max("last_hour")).first()
    forecast_date = last_hour and last_hour.date() + timedelta(days=1)
    outlook_df = read_table(spark, data_dir, "weather_outlook")
    calendar_df = read_table(spark, data_dir, "city_calendar")
    return forecast_date, build_day_targets(
        stations_df, forecast_date, outlook_df, calendar_df
    )
