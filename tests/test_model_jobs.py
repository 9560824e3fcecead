"""Check the model jobs' exact columns against reference SQL and their accuracy on holdout data."""

from dataclasses import replace

import pytest
from pedalcast.models.evaluation import compute_error_metrics
from pedalcast.operators.rides import get_valid_rows
from pedalcast.plans import common_sql as sql
from pedalcast.plans import serving
from pedalcast.plans.ingest_sql import CSV_RIDES
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.samples import FAST_BOOSTING_SETTINGS

HOLDOUT_BASELINE_SQL = sql.query(
    sql.HOLDOUT_FEATURES,
    f"SELECT {sql.KEYS}, demand, city_hour_mean AS baseline FROM holdout_features",
)


def assert_matches_on_expected_columns(
    result, expected_sql: str, data_dir: str
) -> None:
    expected = run_sql(expected_sql, data_dir)
    assert_same_rows(result.select(*expected.column_names), expected)


@pytest.fixture(scope="module")
def holdout_errors(forecaster, split):
    return compute_error_metrics(forecaster.predict_panel(split.test))


def test_feed_evaluation_matches_sql_and_forecasts_correlate_with_actuals(
    spark, medium_dir, model_dir
):
    result = serving.evaluate_forecasts_on_feed(spark, medium_dir, model_dir)

    actuals_sql = f"""SELECT coalesce(demand, 0) AS actual, city_hour_mean, CASE WHEN ride_count > 0 THEN 'known_station'
            WHEN city IN (SELECT city FROM panel) THEN 'new_station' ELSE 'new_city' END AS place
        FROM requests JOIN scoring_features USING (target_id) LEFT JOIN live_demand USING ({sql.KEYS})
            LEFT JOIN panel_stations USING (city, start_station_id) WHERE status = 'ok'"""
    expected_sql = f"""SELECT coalesce(place, 'all') AS segment, count(*) AS target_rows,
        sum(actual)::BIGINT AS actual_total, avg(abs(city_hour_mean - actual)) AS baseline_mae
        FROM ({actuals_sql}) GROUP BY ROLLUP (place)"""
    ctes = [sql.TIME_SPLIT, sql.fitted("train"), sql.SCORING_FEATURES, sql.FEED_RIDES]
    assert_matches_on_expected_columns(
        result,
        sql.query(*ctes, sql.panel("live", "feed_rides"), expected_sql),
        medium_dir,
    )
    assert result.filter("segment = 'all'").first().correlation > 0.3


def test_gap_filled_model_beats_baseline_on_sparse_log(spark, medium_dir):
    metrics = (
        serving.evaluate_gap_filled_model(
            spark, medium_dir, settings=FAST_BOOSTING_SETTINGS
        )
        .filter("segment = 'all'")
        .first()
    )
    assert metrics.mae < metrics.baseline_mae


def test_forecast_next_day_scores_next_day_targets(
    spark, odd_dir, model_dir, forecaster
):
    result = serving.forecast_next_day(spark, odd_dir, model_dir)

    total_expr = "sum(prediction) OVER (PARTITION BY city, start_station_id) AS station_day_total"
    scored_df = forecaster.predict(serving.build_next_day_targets(spark, odd_dir))
    assert_same_rows(result, scored_df.selectExpr(*result.columns[:-1], total_expr))


def test_upsert_latest_forecasts_keeps_latest_request_per_station_hour(
    spark, odd_dir, model_dir, forecaster
):
    result = serving.upsert_latest_forecasts(spark, odd_dir, model_dir)

    scored_df = get_valid_rows(
        forecaster.predict(read_table(spark, odd_dir, "forecast_targets")),
        "target_hour_start",
    )
    partition_clause = f"PARTITION BY {', '.join(STATION_HOUR_KEYS)}"
    row_number_expr = f"row_number() OVER ({partition_clause} ORDER BY requested_at DESC, target_id DESC) AS place"
    ranked_df = scored_df.selectExpr(
        "*", row_number_expr, f"count(*) OVER ({partition_clause}) AS request_count"
    )
    assert_same_rows(result, ranked_df.filter("place = 1").select(*result.columns))
