"""Check the fitted statistics and features of the sample ride log against hand-computed values."""

import math

import pytest

from pedalcast import FeatureState, Panel, valid_rides
from pedalcast.operators.features import build_features_without_fit
from pedalcast.schema import REQUEST_SCHEMA, STATION_HOUR_KEYS
from tests.comparing import assert_same_rows
from tests.samples import create_sample_ride_log, create_df

MONDAY = "2024-02-05 08:00"
THURSDAY = "2024-02-08 08:00"
SATURDAY = "2024-02-10 08:00"

CASES = {
    "missing surroundings take the city's median": (
        {"city": "A"},
        {"park_area_500m": 200},
    ),
    "an unseen city takes the overall median": ({"city": "Z"}, {"park_area_500m": 50}),
    "negative surroundings take the in-range median": (
        {"city": "A", "park_area_500m": "-5"},
        {"park_area_500m": 125},
    ),
    "infinite surroundings stay": (
        {"park_area_500m": "inf"},
        {"park_area_500m": math.inf},
    ),
    "the end of a range stays": ({"temperature_2m": "60"}, {"temperature_2m": 60}),
    "impossible weather takes the median": (
        {"temperature_2m": "60.1"},
        {"temperature_2m": 4},
    ),
    "junk takes the median": ({"temperature_2m": "12d"}, {"temperature_2m": 4}),
    "a column without training values takes 0": (
        {},
        {"rain": 0, "office_poi_count_1000m": 0},
    ),
    "a fractional working day stays": ({"working_day": "0.25"}, {"working_day": 0.25}),
    "an impossible working day takes the median": (
        {"working_day": "2"},
        {"working_day": 0.5},
    ),
    "a known city has its own means": (
        {"city": "A", "target_hour_start": MONDAY},
        {"city_hour_mean": 4 / 9, "city_weekday_mean": 4 / 64},
    ),
    "an unseen city has the overall means": (
        {"city": "a", "target_hour_start": MONDAY},
        {"city_hour_mean": 4 / 11, "city_weekday_mean": 4 / 66},
    ),
    "an unseen weekday of a known city has the overall mean": (
        {"city": "A", "target_hour_start": SATURDAY},
        {"city_weekday_mean": 1 / 24, "weekday": 5, "weekend": 1},
    ),
    "a weekday that no city had is 0": (
        {"city": "A", "target_hour_start": THURSDAY},
        {"city_weekday_mean": 0},
    ),
    "an unreadable time gives zeros": (
        {"city": "A", "target_hour_start": "junk"},
        {
            "hour": 0,
            "weekday": 0,
            "weekend": 0,
            "city_hour_mean": 0,
            "city_weekday_mean": 0,
        },
    ),
    "no holiday has its own indicator": ({}, {"holiday_1": 0, "holiday_2": 1}),
    "a known holiday sets its indicator": (
        {"holiday_name": "New Year"},
        {"holiday_1": 1, "holiday_2": 0},
    ),
    "an unseen holiday sets none": (
        {"holiday_name": "new year"},
        {"holiday_1": 0, "holiday_2": 0},
    ),
}


@pytest.fixture(scope="module")
def panel(spark):
    return Panel.from_rides(valid_rides(create_sample_ride_log(spark)))


@pytest.fixture(scope="module")
def state(panel):
    return FeatureState.fit(panel)


@pytest.fixture(scope="module")
def requests(spark):
    return create_df(
        spark,
        [{"target_id": i, **inputs} for i, (inputs, _) in enumerate(CASES.values())],
        REQUEST_SCHEMA,
    )


@pytest.fixture(scope="module")
def transformed(state, requests):
    return dict(
        zip(
            CASES, state.transform(requests).orderBy("target_id").collect(), strict=True
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_transform_produces_expected_features(transformed, case):
    _, expected = CASES[case]
    assert {name: transformed[case][name] for name in expected} == expected


def test_holiday_indicators_follow_time_features_in_label_order(state):
    assert state.feature_names[3:7] == [
        "working_day",
        "holiday_New Year",
        "holiday_no_holiday",
        "city_hour_mean",
    ]
    assert len(state.feature_columns) == 25


def test_missing_columns_are_imputed_differently_from_nulls(spark, state):
    row = state.transform(
        create_df(spark, [{"target_hour_start": MONDAY}], "target_hour_start string")
    ).first()
    assert (row.temperature_2m, row.park_area_500m, row.working_day) == (0, 0, 0.5)
    assert (row.holiday_2, row.city_hour_mean) == (1, 4 / 11)


def test_hour_ts_column_takes_precedence_even_when_null(spark, state):
    df = create_df(
        spark,
        [{"target_hour_start": MONDAY}],
        "hour_ts string, target_hour_start string",
    )
    assert state.transform(df).first().hour == 0


def test_transform_raises_without_time_column(state, requests):
    with pytest.raises(ValueError, match="hour_ts or target_hour_start"):
        state.transform(requests.drop("target_hour_start"))


def test_training_and_scoring_build_the_same_features(state, panel):
    scoring_features = state.transform(panel.rows()).select(
        *STATION_HOUR_KEYS, "demand", *state.feature_columns
    )
    assert_same_rows(state.transform_panel(panel), scoring_features)


def test_save_overwrites_state_and_load_round_trips(spark, state, requests, tmp_path):
    minimal_state = FeatureState.fit(
        Panel.from_rides(
            valid_rides(
                create_sample_ride_log(spark).select(*STATION_HOUR_KEYS, "rain")
            )
        )
    )
    minimal_state.save(str(tmp_path))
    names = FeatureState.load(spark, str(tmp_path)).feature_names
    assert names[3:] == [
        "working_day",
        "holiday_no_holiday",
        "city_hour_mean",
        "city_weekday_mean",
        "rain",
    ]

    state.save(str(tmp_path))
    loaded = FeatureState.load(spark, str(tmp_path))
    assert sorted(loaded.entries().collect()) == sorted(state.entries().collect())
    assert_same_rows(loaded.transform(requests), state.transform(requests))


def test_load_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No fitted state"):
        FeatureState.load(spark, str(tmp_path))


def test_features_without_fit_are_imputed_from_batch_statistics(spark):
    values = [("10", None, "-inf"), ("20", "-1", "inf"), ("999", "8", None)]
    columns = ["temperature_2m", "park_area_500m", "rain"]
    records = [dict(zip(columns, row), target_id=i) for i, row in enumerate(values)]
    features, labels = build_features_without_fit(
        create_df(spark, records, REQUEST_SCHEMA)
    )

    rows = features.orderBy("target_id").select(*columns).collect()
    assert rows == [(10, 0, 0), (20, 0, 0), (20, 8, 0)]
    assert labels == ("no_holiday",)
    assert "city_hour_mean" not in features.columns
