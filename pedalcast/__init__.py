"""Hourly demand forecasting for bike-share stations from raw ride logs, built on Spark."""

from pedalcast.models.boosting import BoostingSettings
from pedalcast.models.forecaster import Forecaster
from pedalcast.models.registry import ModelRegistry
from pedalcast.operators.features import FeatureState
from pedalcast.operators.panel import Panel
from pedalcast.operators.rides import valid_rides
from pedalcast.operators.splits import split_by_city, split_by_time

__all__ = [
    "BoostingSettings",
    "FeatureState",
    "Forecaster",
    "ModelRegistry",
    "Panel",
    "split_by_city",
    "split_by_time",
    "valid_rides",
]
