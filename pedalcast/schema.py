"""Column groups, valid ranges and stream schemas for the bike-share data."""

import math

STATION_KEYS = ["city", "start_station_id"]
CITY_HOUR_KEYS = ["city", "hour_ts"]
STATION_HOUR_KEYS = ["city", "start_station_id", "hour_ts"]

COORDINATE_COLUMNS = ["start_lat", "start_lng"]

# Point-of-interest (POI) and infrastructure attributes of a station, in feature order.
POI_COLUMNS = [
    "bike_lane_length_500m",
    "park_area_500m",
    "university_count_1000m",
    "office_poi_count_1000m",
    "retail_poi_count_1000m",
    "restaurant_cafe_count_500m",
    "transit_stop_count_500m",
    "distance_to_nearest_rail_station",
    "distance_to_city_center",
]

# Weather columns in feature order, with their physically valid ranges (bounds inclusive).
WEATHER_RANGES = {
    "temperature_2m": (-50, 60),
    "relative_humidity_2m": (0, 100),
    "apparent_temperature": (-60, 70),
    "precipitation": (0, 500),
    "rain": (0, 500),
    "snowfall": (0, 200),
    "cloud_cover": (0, 100),
    "wind_speed_10m": (0, 200),
}
WEATHER_COLUMNS = list(WEATHER_RANGES)

VALID_RANGES = {
    **WEATHER_RANGES,
    **dict.fromkeys(POI_COLUMNS, (0, math.inf)),
    "working_day": (0, 1),
}
RANGE_CHECKED_COLUMNS = list(VALID_RANGES)

CALENDAR_COLUMNS = ["holiday", "holiday_name", "working_day"]
STATION_ATTRIBUTES = [*COORDINATE_COLUMNS, *POI_COLUMNS]
CONTEXT_ATTRIBUTES = [*WEATHER_COLUMNS, *CALENDAR_COLUMNS]
NUMERIC_CONTEXT_ATTRIBUTES = [
    name for name in CONTEXT_ATTRIBUTES if name != "holiday_name"
]
RIDE_ATTRIBUTES = [*STATION_ATTRIBUTES, *CONTEXT_ATTRIBUTES]
NUMERIC_RIDE_ATTRIBUTES = [*STATION_ATTRIBUTES, *NUMERIC_CONTEXT_ATTRIBUTES]

# Trip-level columns. They are unavailable at prediction time, so they are never used as features.
TRIP_DETAIL_TYPES = {
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "end_station_id": "string",
    "usage_time_minutes": "double",
    "distance_meters": "double",
    "user_type": "string",
}

TIME_FEATURES = ["hour", "weekday", "weekend", "working_day"]
AVERAGE_FEATURES = ["city_hour_mean", "city_weekday_mean"]
BASE_FEATURES = [*TIME_FEATURES, *AVERAGE_FEATURES, *WEATHER_COLUMNS, *POI_COLUMNS]

FORECAST_COLUMNS = [
    "target_id",
    *STATION_KEYS,
    "target_hour_start",
    "baseline",
    "prediction",
]

# Placeholder values for a missing holiday name, city column and station ID.
NO_HOLIDAY = "no_holiday"
UNKNOWN_CITY = "unknown"
MISSING_STATION = "__missing_station__"


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RIDE_TYPES = {
    "ride_seq": "bigint",
    **dict.fromkeys(STATION_HOUR_KEYS, "string"),
    **TRIP_DETAIL_TYPES,
    **{
        name: "double" if name in NUMERIC_RIDE_ATTRIBUTES else "string"
        for name in RIDE_ATTRIBUTES
    },
}
REQUEST_TYPES = {
    "target_id": "bigint",
    "requested_at": "timestamp_ntz",
    **dict.fromkeys(
        [
            *STATION_KEYS,
            "target_hour_start",
            *WEATHER_COLUMNS,
            *POI_COLUMNS,
            "holiday_name",
            "working_day",
        ],
        "string",
    ),
}
RIDE_SCHEMA = _to_ddl(RIDE_TYPES)
FEED_SCHEMA = _to_ddl({**RIDE_TYPES, "received_at": "timestamp_ntz"})
REQUEST_SCHEMA = _to_ddl(REQUEST_TYPES)


def present(names: list[str], available_columns: list[str]) -> list[str]:
    """Filter ``names`` to those in ``available_columns``, preserving the order of ``names``."""
    return [name for name in names if name in available_columns]
