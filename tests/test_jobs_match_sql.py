"""Every job with an exact result matches its DuckDB reference SQL on tables with edge-case rows."""

import pytest
from pedalcast.plans import (
    analysis,
    features,
    panel,
)
from pedalcast.plans.common_sql import VALID_RIDES, query
from tests.comparing import run_sql


def test_approx_active_stations_is_close_to_exact_counts(spark, medium_dir):
    periods_sql = """SELECT city, unnest(['day', 'week', 'all']) AS grain, start_station_id,
        unnest([hour_ts, date_trunc('week', hour_ts), min(hour_ts) OVER (PARTITION BY city)])::DATE AS period_start
        FROM valid_rides"""
    counts_sql = f"""SELECT city, grain, period_start, count(*), count(DISTINCT start_station_id)
        FROM ({periods_sql}) GROUP BY ALL"""
    exact_rows = [
        tuple(row.values())
        for row in run_sql(query(VALID_RIDES, counts_sql), medium_dir).to_pylist()
    ]
    estimates = analysis.approx_active_stations(spark, medium_dir).collect()

    assert sorted(row[:4] for row in estimates) == sorted(row[:4] for row in exact_rows)
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows)):
        assert estimate.active_stations == pytest.approx(exact[4], rel=0.05)
