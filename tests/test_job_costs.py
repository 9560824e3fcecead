"""Model jobs run independent steps concurrently and avoid redundant computation."""

from threading import Barrier

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pedalcast.models import evaluation
from pedalcast.plans import serving
from pedalcast.schema import FORECAST_COLUMNS
from pedalcast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.samples import FAST_BOOSTING_SETTINGS
from tests.test_query_plans import get_query_plan


def expect_concurrent_calls(monkeypatch, *targets: tuple[object, str]) -> None:
    """Patch the target functions to wait on a shared barrier, which times out unless they run concurrently."""
    barrier = Barrier(len(targets), timeout=60)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for owner, name in targets:
        monkeypatch.setattr(owner, name, with_barrier(getattr(owner, name)))


@pytest.fixture
def walked(spark, forecaster, odd_dir, monkeypatch):
    """Return reference forecasts from row-wise tree traversal, then disable that scoring path."""
    forecasts = forecaster.predict(
        read_table(spark, odd_dir, "forecast_targets")
    ).select(*FORECAST_COLUMNS)
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    return forecasts


def test_requests_are_scored_in_blocks_without_hash_shuffle(
    spark, odd_dir, model_dir, walked, capsys
):
    forecasts = serving.predict_demand(spark, odd_dir, model_dir)
    assert "Exchange hashpartitioning" not in get_query_plan(forecasts, capsys)
    assert_same_rows(forecasts, walked)
    assert (
        get_query_plan(
            serving.evaluate_forecasts_on_feed(spark, odd_dir, model_dir), capsys
        ).count("ArrowEvalPython")
        == 1
    )


def test_next_day_targets_are_scored_in_blocks(
    spark, odd_dir, model_dir, forecaster, monkeypatch
):
    expected = forecaster.predict(serving.build_next_day_targets(spark, odd_dir))
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    actual = serving.forecast_next_day(spark, odd_dir, model_dir).drop(
        "station_day_total"
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_evaluation_reads_log_and_feed_concurrently(spark, small_dir, monkeypatch):
    original_materialize = evaluation.materialize
    barrier = Barrier(2, timeout=60)

    def materialize_with_barrier(df):
        if "start_station_id" in df.columns:
            barrier.wait()
        return original_materialize(df)

    monkeypatch.setattr(evaluation, "materialize", materialize_with_barrier)
    metrics = (
        serving.evaluate_gap_filled_model(
            spark, small_dir, settings=FAST_BOOSTING_SETTINGS
        )
        .filter("segment = 'all'")
        .first()
    )
    assert 0 < metrics.mae <= metrics.rmse
