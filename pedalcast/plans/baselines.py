"""Jobs that evaluate baseline forecasts to benchmark the model against."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models import baselines
from pedalcast.operators.features import FeatureState
from pedalcast.operators.splits import split_by_time
from pedalcast.schema import POI_COLUMNS
from pedalcast.sources.tables import read_count_panel, read_panel, read_valid_rides


def baseline_mae_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an additive hour-plus-weekday baseline on the test period, per city and overall."""
    return baselines.additive_baseline_errors(
        split_by_time(read_valid_rides(spark, data_dir, []))
    )


def rolling_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling weekly backtest of four baselines to check the stability of the validation error."""
    return baselines.weekly_backtest(read_count_panel(spark, data_dir))


def leave_one_city_out_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the global hourly means on each city when that city is held out of training."""
    return baselines.unseen_city_errors(read_count_panel(spark, data_dir))


def similar_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily profile from its five nearest neighbours in other cities, by POI features."""
    panel = read_panel(spark, data_dir, POI_COLUMNS)
    return baselines.similar_station_profiles(
        panel, FeatureState.fit(panel, holidays=False)
    )
