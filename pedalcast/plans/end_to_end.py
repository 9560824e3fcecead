"""End-to-end jobs from ride log to forecasts. Each trains and saves a model, then runs a serving job with it.

They are intended for initial exploration of new data. With a saved model, use ``serving`` or ``streams`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from pedalcast.models.forecaster import Forecaster
from pedalcast.plans import serving, streams
from pedalcast.runtime import new_scratch_folder
from pedalcast.sources.tables import read_panel


def train_and_predict(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run predict_demand."""
    return serving.predict_demand(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def train_and_explain(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run explain_forecasts."""
    return serving.explain_forecasts(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def train_and_publish(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run forecast_next_day."""
    return serving.forecast_next_day(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def train_and_upsert(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run upsert_latest_forecasts."""
    return serving.upsert_latest_forecasts(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run evaluate_forecasts_on_feed."""
    return serving.evaluate_forecasts_on_feed(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def train_and_stream(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, then run stream_predict_demand."""
    return streams.stream_predict_demand(
        spark, data_dir, _train_temp_model(spark, data_dir, settings)
    )


def _train_temp_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> str:
    model_dir = new_scratch_folder(spark, "model")
    Forecaster.train(read_panel(spark, data_dir), settings).save(model_dir)
    return model_dir
