from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pedalcast import Panel, split_by_city, split_by_time, valid_rides
from pedalcast.functions.clock import HOUR
from pedalcast.operators.panel import is_before
from pedalcast.operators.splits import compute_cutoff_hour, split_by_latest_hours
from pedalcast.schema import STATION_KEYS, STATION_HOUR_KEYS
from tests.comparing import assert_same_rows
from tests.samples import create_feed_df, create_sample_ride_log, generate_random_rides


@pytest.fixture(scope="module")
def panel(spark):
    return Panel.from_rides(valid_rides(create_sample_ride_log(spark)))


def test_each_station_has_every_hour_of_its_buffered_window(panel):
    station_stats_df = (
        panel.rows()
        .groupBy(*STATION_KEYS)
        .agg(count("*"), F.sum("demand"), F.max("park_area_500m"))
    )
    assert sorted(station_stats_df.collect()) == [
        ("A", "7", 51, 3, 200.0),
        ("A", "8", 49, 1, -1.0),
        ("A", "x9", 49, 1, None),
        ("B", "7", 51, 2, 50.0),
    ]
    assert panel.row_count() == 200


def test_context_uses_city_hour_median_and_first_holiday_name(panel):
    df = panel.rows().filter(
        "start_station_id = 'x9' AND date = '2024-01-01' AND hour IN (8, 9)"
    )
    assert sorted(
        df.select(
            "hour", "weekday", "temperature_2m", "working_day", "holiday_name"
        ).collect()
    ) == [
        (8, 0, 12.0, 0.5, "New Year"),
        (9, 0, None, None, "no_holiday"),
    ]


def test_time_slice_matches_filtered_rows_and_totals(panel):
    start = datetime(2024, 1, 1, 9)
    end = datetime(2024, 1, 6, 3)
    sliced = panel.since(start).before(end)
    assert_same_rows(
        sliced.rows(), panel.rows().filter(~is_before(start) & is_before(end))
    )

    by_city_hour = sliced.rows().groupBy("city", "hour_ts")
    totals_df = by_city_hour.agg(
        count("*").alias("panel_rows"), F.sum("demand").alias("total_demand")
    )
    assert_same_rows(sliced.city_hours().select(*totals_df.columns), totals_df)


def test_ride_log_requires_only_key_columns(spark):
    df = Panel.from_rides(
        valid_rides(create_sample_ride_log(spark).select(*STATION_HOUR_KEYS))
    ).rows()
    assert df.columns == [
        *STATION_HOUR_KEYS,
        "demand",
        "hour",
        "weekday",
        "date",
        "month",
        "weekend",
    ]
    assert df.count() == 200


def test_missing_key_column_raises(spark):
    with pytest.raises(ValueError, match="start_station_id"):
        valid_rides(create_sample_ride_log(spark).drop("start_station_id"))


def test_train_and_test_sets_are_empty_without_valid_rides(spark):
    split = split_by_time(
        valid_rides(create_sample_ride_log(spark).filter("city IS NULL"))
    )
    assert split.train.rows().count() == split.test.rows().count() == 0


@pytest.mark.parametrize(
    ("hours", "fraction", "train_hours"),
    [(10, 0.8, 8), (9, 0.8, 7), (100, 0.29, 29), (1, 0.8, 0)],
)
def test_cutoff_rounds_down_without_floating_point_error(hours, fraction, train_hours):
    first_hour = datetime(2025, 3, 9)
    assert (
        compute_cutoff_hour(first_hour, first_hour + (hours - 1) * HOUR, fraction)
        == first_hour + train_hours * HOUR
    )


def test_out_of_range_train_fraction_raises():
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_cutoff_hour(datetime(2025, 1, 1), datetime(2025, 2, 1), 80)


def test_rides_after_cutoff_do_not_leak_into_training_set(spark):
    rides_df = valid_rides(
        create_feed_df(spark, generate_random_rides(seed=3, count=200))
    )
    split = split_by_latest_hours(rides_df, test_hours=150)
    pre_cutoff_panel = Panel.from_rides(
        rides_df.filter(is_before(split.cutoff))
    ).before(split.cutoff)

    assert_same_rows(split.train.rows(), pre_cutoff_panel.rows())
    assert (
        split.train.rows()
        .unionByName(split.test.rows())
        .agg(F.sum("demand"))
        .first()[0]
        == rides_df.count()
    )


def test_held_out_city_appears_only_in_test_set(panel):
    split = split_by_city(panel, "B")
    assert split.train.rows().groupBy("city").count().collect() == [("A", 149)]
    assert split.test.rows().groupBy("city").count().collect() == [("B", 51)]
