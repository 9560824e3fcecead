"""Tests that batch scoring a panel gives the same predictions as row-wise tree traversal."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.ml.regression import GBTRegressionModel

from pedalcast import BoostingSettings, Forecaster
from pedalcast.models.boosting import fit_boosters
from pedalcast.models.day_ahead import DayAheadForecaster
from pedalcast.models.scoring import SCORING_BATCH_ROWS, CompiledTrees
from tests.comparing import assert_same_rows
from tests.samples import FAST_BOOSTING_SETTINGS
from tests.test_growing import COLUMNS, generate_station_hours


def test_panel_is_scored_without_row_wise_tree_traversal(
    forecaster, split, monkeypatch
):
    expected_df = forecaster.predict_features(
        forecaster.state.transform_panel(split.test)
    )
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    assert_same_rows(forecaster.predict_panel(split.test), expected_df)


@pytest.mark.parametrize("columns", [COLUMNS, COLUMNS[:3], COLUMNS[:2]])
def test_batch_scoring_matches_row_wise_scoring_for_large_trees_and_edge_values(
    spark, columns
):
    (booster,) = fit_boosters(
        generate_station_hours(spark, 9000), [(columns, BoostingSettings(max_rounds=2))]
    )
    # Adding 0.5 puts values exactly on split thresholds.
    edge_expr = "array(park_area_500m + 0.5, double('inf'), double('-inf'), double('nan'), park_area_500m)[int(demand % 5)]"
    df = generate_station_hours(spark, 2 * SCORING_BATCH_ROWS + 99).selectExpr(
        "* EXCEPT (park_area_500m)", f"{edge_expr} park_area_500m"
    )
    scored_df = booster.predict_in_blocks(booster.predict(df, "walked"))
    assert booster.nodes.filter("boost_round = 1 AND feature IS NULL").count() > 64
    assert scored_df.selectExpr("max(abs(walked - prediction))").first()[0] < 1e-9
    assert booster.predict_in_blocks(df.filter("demand < 0")).collect() == []


def test_recursive_forecast_compiles_trees_only_once(split, monkeypatch):
    monkeypatch.setattr(CompiledTrees, "of", Mock(wraps=CompiledTrees.of))
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    test_panel = split.test.before(split.cutoff + timedelta(days=3))
    predictions_df = DayAheadForecaster.train(
        split.train, FAST_BOOSTING_SETTINGS
    ).predict_recursively(test_panel, split.train.demand, split.cutoff)
    assert predictions_df.filter("prediction >= 0").count() == test_panel.row_count()
    assert CompiledTrees.of.call_count == 1


def test_trees_are_deserialized_only_on_model_load(spark, split, monkeypatch, tmp_path):
    monkeypatch.setattr(GBTRegressionModel, "load", Mock(wraps=GBTRegressionModel.load))
    Forecaster.train(split.train, FAST_BOOSTING_SETTINGS).save(str(tmp_path))
    assert GBTRegressionModel.load.call_count == 0
    assert (
        len(Forecaster.load(spark, str(tmp_path)).booster.trees.trees)
        == FAST_BOOSTING_SETTINGS.max_rounds
    )
    assert GBTRegressionModel.load.call_count == 1
