"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pedalcast.models.baselines import ride_counts_by_cutoff
from pedalcast.plans import panel
from pedalcast.sources.tables import read_table


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_hourly_demand_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_dir, capsys
):
    plan = get_query_plan(panel.hourly_demand(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<city:string,start_station_id:string,hour_ts:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(city), IsNotNull(start_station_id)]" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hourly_grid_is_generated_after_last_shuffle(
    forecaster, split, configured, capsys, broadcast_limit
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for df in split.train.rows(), forecaster.predict_panel(split.test):
            plan = get_query_plan(df, capsys)
            assert plan.index("Generate explode(sequence(if") < plan.index(
                "Exchange hashpartitioning"
            )


def test_scoring_uses_broadcast_join_without_shuffles_or_python_udfs(
    spark, forecaster, small_dir, capsys
):
    requests_df = read_table(spark, small_dir, "forecast_targets")
    for input_df in requests_df, requests_df.select("target_hour_start"):
        plan = get_query_plan(forecaster.predict(input_df), capsys)
        assert plan.count("BroadcastHashJoin") == 1
        assert not re.search(
            "Exchange hashpartitioning|Python|NestedLoop|Cartesian", plan
        )


def test_skewed_city_uses_skew_join_when_city_table_is_too_large_to_broadcast(
    spark, forecaster, configured, capsys
):
    city = when(col("id") < 30_000, "Arvenholt").otherwise(col("id").cast("string"))
    requests_df = spark.range(40_000, numPartitions=8).withColumns(
        {"city": city, "hour_ts": lit("2025-05-06")}
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(skew_join_conf):
        features_df = forecaster.state.transform(requests_df).select(
            "id", "city_hour_mean"
        )
        assert len(features_df.collect()) == 40_000
        assert "skew=true" in get_query_plan(features_df, capsys)


@pytest.mark.parametrize("weeks", [5, 50])
def test_backtest_row_count_per_cutoff_is_independent_of_history_length(spark, weeks):
    hour_expr = "TIMESTAMP_NTZ '2024-01-01 08:00' + make_dt_interval(int(id))"
    monday = date(2024, 1, 1)
    station_exprs = ["'A' AS city", "'1' AS start_station_id"]
    demand_df = spark.range(7 * weeks).selectExpr(
        *station_exprs, f"{hour_expr} AS hour_ts", "1 + id % 2 AS demand"
    )
    assert (
        ride_counts_by_cutoff(
            demand_df, monday, monday + timedelta(weeks=weeks)
        ).count()
        == 2 * weeks
    )
