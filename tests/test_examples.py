"""Training on a panel's compact features matches training on its dense rows, without materializing them."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from pedalcast import BoostingSettings, Forecaster, Panel
from pedalcast.models import boosting, examples
from pedalcast.models.boosting import fit_boosters, fit_with_eval_set
from pedalcast.operators.extra_features import LAG_HOURS, with_lagged_counts
from pedalcast.operators.features import FeatureState

SMALL_MODEL_SETTINGS = BoostingSettings(learning_rate=0.25, max_rounds=2, max_depth=4)


@pytest.fixture(scope="module")
def panel(spark):
    """Build a synthetic panel with uneven station windows, gaps, and more distinct values than bins."""
    rides = spark.range(6000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 'A', 'B') AS city",
        "string(id % 300) AS start_station_id",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, int(pmod(xxhash64(id), 9 + id % 300))) AS hour_ts",
        "if(id % 7 = 0, NULL, pmod(xxhash64(id, 1), 4000) / 100D) AS temperature_2m",
        "if(id % 300 = 5, NULL, double(id % 300)) AS park_area_500m",
    )
    return Panel.from_rides(rides)


@pytest.fixture(scope="module")
def state(panel):
    return FeatureState.fit(panel)


def assert_same_model(actual, expected):
    assert set(actual.nodes.collect()) == set(expected.nodes.collect())
    assert actual.history == expected.history


def test_compact_and_dense_features_produce_same_trees(panel, state):
    features = replace(
        state.panel_features(panel), demand=with_lagged_counts(panel.demand)
    )
    column_sets = (
        [*state.feature_columns, *LAG_HOURS],
        ["temperature_2m"],
        ["park_area_500m"],
    )
    variants = [(columns, SMALL_MODEL_SETTINGS) for columns in column_sets]
    for actual, expected in zip(
        fit_boosters(features, variants),
        fit_boosters(features.rows(), variants),
        strict=True,
    ):
        assert_same_model(actual, expected)


def test_compact_and_dense_features_produce_same_learning_curve(panel, state):
    start, end = panel.ride_span()
    cutoff = (start + (end - start) / 2).replace(minute=0)
    train, eval_set = (
        state.panel_features(subset)
        for subset in (panel.before(cutoff), panel.since(cutoff))
    )
    expected = fit_with_eval_set(
        train.rows(), eval_set.rows(), state.feature_columns, SMALL_MODEL_SETTINGS
    )
    assert_same_model(
        fit_with_eval_set(train, eval_set, state.feature_columns, SMALL_MODEL_SETTINGS),
        expected,
    )


def test_training_does_not_materialize_dense_feature_table(panel, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_columns = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        written_columns.append(
            set(panel.stations.sparkSession.read.parquet(path).columns)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert Forecaster.train(panel, SMALL_MODEL_SETTINGS).booster.rounds == 2
    assert not any(
        {"temperature_2m", "park_area_500m"} <= columns for columns in written_columns
    )


def test_variants_fitted_together_share_bins_and_base_scores(panel, state, monkeypatch):
    features = state.panel_features(panel)
    variants = [
        (state.feature_columns, settings)
        for settings in (
            SMALL_MODEL_SETTINGS,
            replace(SMALL_MODEL_SETTINGS, max_depth=2),
            replace(SMALL_MODEL_SETTINGS, seed=1),
        )
    ]
    separate_fits = [fit_boosters(features, [variant])[0] for variant in variants]
    monkeypatch.setattr(examples, "fill_days", Mock(wraps=examples.fill_days))
    monkeypatch.setattr(boosting, "_best_constant", Mock(wraps=boosting._best_constant))
    for actual, expected in zip(
        fit_boosters(features, variants), separate_fits, strict=True
    ):
        assert_same_model(actual, expected)
    assert (examples.fill_days.call_count, boosting._best_constant.call_count) == (1, 2)


def test_concurrent_variants_use_larger_tasks(panel, state, task_rows):
    fit_boosters(
        state.panel_features(panel),
        [
            (["hour"], replace(SMALL_MODEL_SETTINGS, max_depth=depth))
            for depth in range(1, 5)
        ],
    )
    assert task_rows() == {2 * examples.MIN_TASK_ROWS}
