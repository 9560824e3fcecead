import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pedalcast import BoostingSettings, Forecaster, ModelRegistry, Panel, valid_rides
from pedalcast.models import intervals
from pedalcast.models.boosting import feature_vector, fit_boosters, fit_with_eval_set
from pedalcast.models.day_ahead import DayAheadForecaster
from pedalcast.models.evaluation import compute_error_metrics
from pedalcast.models.registry import load_model
from pedalcast.models.trees import Shape
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.sources.tables import read_panel, read_table
from tests.comparing import assert_same_rows
from tests.samples import FAST_BOOSTING_SETTINGS, create_sample_ride_log


@pytest.mark.parametrize(
    ("max_leaves", "leaves"),
    [(1, [1] * 5), (3, [2, 2, 6, 7, 7]), (4, [2, 2, 6, 14, 15])],
)
def test_pruning_keeps_highest_gain_splits_regardless_of_depth(max_leaves, leaves):
    tree = Shape(dict.fromkeys([1, 2, 3, 7], (0, 0.5)), [4, 5, 6, 14, 15])
    row_counts, sums = (
        tree.node_totals(dict(enumerate(leaf_totals)))
        for leaf_totals in ([1] * 5, [0, 1, 10, 20, 30])
    )
    assert tree.pruned(row_counts, sums, max_leaves).leaves == leaves


def test_model_beats_hourly_mean_baseline_on_holdout(forecaster, split):
    metrics = compute_error_metrics(forecaster.predict_panel(split.test))
    assert metrics.mae < 0.9 * metrics.baseline_mae
    assert metrics.rmse < 0.9 * metrics.baseline_rmse


def test_training_is_deterministic_regardless_of_input_partitioning(forecaster, split):
    repartitioned = Panel(
        *(
            df.repartition(5)
            for df in (split.train.stations, split.train.context, split.train.demand)
        )
    )
    assert_same_rows(
        Forecaster.train(repartitioned, FAST_BOOSTING_SETTINGS).predict_panel(
            split.test
        ),
        forecaster.predict_panel(split.test),
    )


def test_partition_count_does_not_affect_nodes_or_validation_errors(forecaster, split):
    train_df = forecaster.state.transform_panel(split.train)
    variant = (forecaster.booster.columns, BoostingSettings(max_rounds=12))
    (single_partition_model,), (multi_partition_model,) = (
        fit_boosters(train_df.repartition(num_partitions), [variant])
        for num_partitions in (1, 7)
    )
    assert set(single_partition_model.nodes.collect()) == set(
        multi_partition_model.nodes.collect()
    )
    assert single_partition_model.history == multi_partition_model.history


def test_loaded_model_reproduces_finite_forecasts_for_edge_case_requests(
    spark, forecaster, model_dir, odd_dir
):
    requests = read_table(spark, odd_dir, "forecast_targets")
    predictions = sorted(
        Forecaster.load(spark, model_dir)
        .predict(requests)
        .select("target_id", "prediction")
        .collect()
    )

    assert predictions == sorted(
        forecaster.predict(requests).select("target_id", "prediction").collect()
    )
    assert len(predictions) == requests.count()
    assert all(0 <= prediction < math.inf for _, prediction in predictions)


def test_station_id_does_not_affect_predictions(spark, forecaster, small_dir):
    requests = read_table(spark, small_dir, "forecast_targets")
    predictions_without_id = forecaster.predict(requests.drop("start_station_id"))
    assert_same_rows(
        predictions_without_id, forecaster.predict(requests).drop("start_station_id")
    )


def test_boosting_stops_early_and_accepts_infinite_station_features(spark, odd_dir):
    validation_rmse = [
        metrics.held_rmse
        for metrics in Forecaster.train(read_panel(spark, odd_dir)).booster.history
    ]
    assert validation_rmse.index(min(validation_rmse)) == len(validation_rmse) - 11


def test_missing_model_and_empty_training_data_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model is saved"):
        Forecaster.load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No model is serving"):
        ModelRegistry(spark, str(tmp_path)).load()
    with pytest.raises(ValueError, match="no rows to train on"):
        Forecaster.train(
            Panel.from_rides(valid_rides(create_sample_ride_log(spark).where("false")))
        )


def test_challenger_is_promoted_only_if_strictly_better(
    spark, forecaster, split, tmp_path
):
    weak_model = Forecaster.train(
        split.train, replace(FAST_BOOSTING_SETTINGS, max_rounds=1, max_depth=1)
    )
    registry = ModelRegistry(spark, str(tmp_path))
    for version, model in (
        ("weak", weak_model),
        ("twin", weak_model),
        ("strong", forecaster),
    ):
        registry.register(version, model)
    assert registry.serving_version() == "weak"

    registry.challenge("twin", split.test)
    assert registry.serving_version() == "weak"
    registry.challenge("strong", split.test)
    assert load_model(spark, str(tmp_path)).booster.rounds == forecaster.booster.rounds
    registry.promote("twin")
    assert load_model(spark, str(tmp_path)).booster.rounds == 1
    with pytest.raises(ValueError, match="already registered"):
        registry.register("strong", weak_model)
    with pytest.raises(ValueError, match="not registered"):
        registry.promote("unheard of")


def test_per_round_errors_match_cumulative_tree_predictions(forecaster, split):
    train_df, eval_df = (
        forecaster.state.transform_panel(subset) for subset in (split.train, split.test)
    )
    booster = fit_with_eval_set(
        train_df,
        eval_df,
        forecaster.booster.columns,
        replace(FAST_BOOSTING_SETTINGS, learning_rate=0.25),
    )
    scored_df = eval_df.select(
        "demand", feature_vector(booster.columns).alias("features")
    )
    for i, tree in enumerate(booster.trees.trees):
        scored_df = tree.transform(scored_df).withColumnRenamed(
            "prediction", f"tree_{i}"
        )
    values = scored_df.drop("features").toPandas().to_numpy()
    errors = (
        np.maximum(0, np.cumsum(values[:, 1:] * booster.trees.treeWeights, axis=1))
        - values[:, :1]
    )

    assert booster.rounds == 3
    assert [metrics.held_mae for metrics in booster.history] == pytest.approx(
        np.abs(errors).mean(axis=0)
    )
    assert [metrics.held_rmse for metrics in booster.history] == pytest.approx(
        np.sqrt((errors**2).mean(axis=0))
    )


@pytest.mark.parametrize(
    ("dispersion", "mean", "ends"),
    [(0, 0.04, [0, 0]), (0, 10, [5, 15]), (1, 100, [5, 301])],
)
def test_prediction_intervals_match_poisson_and_geometric_quantiles(
    dispersion, mean, ends
):
    assert intervals.NegativeBinomialDispersion(dispersion).quantiles(mean) == ends


def test_baseline_intervals_match_quantiles_of_dense_rows(split):
    bounds = {"baseline_lower": 0.05, "baseline_upper": 0.95}
    quantile_template = (
        "bigint(percentile_disc({1}) WITHIN GROUP (ORDER BY demand)) AS {0}"
    )
    exact_quantiles = (
        expr(quantile_template.format(*bound)) for bound in bounds.items()
    )
    assert_same_rows(
        intervals.compute_baseline_intervals(split.train),
        split.train.rows().groupBy("city", "hour").agg(*exact_quantiles),
    )


def test_recursive_forecast_uses_own_predictions_as_lags_without_leakage(split):
    model = DayAheadForecaster.train(split.train, FAST_BOOSTING_SETTINGS)
    test_panel = split.test.before(split.cutoff + timedelta(days=9))
    forecasts_df = model.predict_recursively(
        test_panel, split.train.demand, split.cutoff
    )
    forecasts = forecasts_df.collect()
    demand_by_key = {row[:3]: row.demand for row in split.train.demand.collect()}
    demand_by_key |= {row[:3]: row.prediction for row in forecasts}

    assert len(forecasts) == test_panel.row_count()
    for row in forecasts:
        assert row.days_ahead == (row.hour_ts - split.cutoff).days + 1
        assert row.demand_day_before == demand_by_key.get(
            (*row[:2], row.hour_ts - timedelta(days=1)), 0
        )
        assert row.demand_week_before == demand_by_key.get(
            (*row[:2], row.hour_ts - timedelta(days=7)), 0
        )

    first_day_df = model.predict_panel(
        test_panel.before(split.cutoff + timedelta(days=1)), split.train.demand
    )
    columns = [*STATION_HOUR_KEYS, "prediction"]
    assert_same_rows(
        forecasts_df.where("days_ahead = 1").select(*columns),
        first_day_df.select(*columns),
    )
