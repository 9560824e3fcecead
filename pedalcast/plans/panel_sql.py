"""DuckDB reference queries for ``pedalcast.plans.panel``."""

from pedalcast.plans.common_sql import (
    CALENDAR,
    FITTED,
    KEYS,
    PANEL,
    TIME_SPLIT,
    in_range_sql,
    query,
)
from pedalcast.schema import (
    AVERAGE_FEATURES,
    POI_COLUMNS,
    TIME_FEATURES,
    WEATHER_COLUMNS,
)

HOURLY_DEMAND = query(PANEL, "SELECT * FROM panel_demand")
STATION_PROFILE = query(PANEL, "SELECT * FROM panel_stations")
CITY_HOUR_CONTEXT = query(PANEL, "SELECT * FROM panel_context")
ZERO_FILLED_DEMAND = query(PANEL, f"SELECT {KEYS}, demand FROM panel")
DEMAND_PANEL = query(PANEL, "SELECT * FROM panel")

TIME_SPLIT_PANEL = query(
    TIME_SPLIT,
    """SELECT *, 'train' AS side, (SELECT cutoff FROM span) AS cutoff FROM train
    UNION ALL SELECT *, 'test', (SELECT cutoff FROM span) FROM test""",
)

FEATURE_NAMES = f"""feature_names AS (
    SELECT {TIME_FEATURES} || coalesce(list('holiday_' || label ORDER BY label), [])
        || {[*AVERAGE_FEATURES, *WEATHER_COLUMNS, *POI_COLUMNS]} AS names
    FROM labels)"""

TRAINING_PROFILE = query(
    FITTED,
    FEATURE_NAMES,
    """SELECT count(*) AS panel_rows, count(DISTINCT (city, start_station_id)) AS stations,
        count(*) FILTER (demand = 0) AS zero_rows, count(*) FILTER (demand > 0) AS positive_rows,
        avg((demand = 0)::INT) AS zero_share, avg(demand) AS mean_demand,
        count(DISTINCT (city, hour)) AS city_hour_pairs, count(DISTINCT (city, weekday)) AS city_weekday_pairs,
        (SELECT len(names)::INT FROM feature_names) AS feature_count,
        (SELECT array_to_string(names, '|') FROM feature_names) AS feature_names
    FROM panel""",
)

CITY_ROW_COUNTS = query(
    PANEL,
    """SELECT city, count(*) AS panel_rows, count(*) / sum(count(*)) OVER () AS row_share,
        row_number() OVER (ORDER BY count(*) DESC, city)::INT AS size_rank
    FROM panel GROUP BY city""",
)

_FORWARD_FILLED_WEATHER = ", ".join(
    f"""coalesce(last_value(if({in_range_sql(name)}, {name}, NULL) IGNORE NULLS) OVER (PARTITION BY city ORDER BY hour_ts),
        (SELECT median_value FROM range_medians WHERE feature = '{name}')) AS {name}"""
    for name in WEATHER_COLUMNS
)

FILLED_CONTEXT = query(
    FITTED,
    CALENDAR,
    f"""SELECT city, hour_ts, ride_count IS NOT NULL AS has_rides, {_FORWARD_FILLED_WEATHER},
        coalesce(calendar.holiday_name, 'no_holiday') AS holiday_name,
        if(isfinite(calendar.working_day) AND calendar.working_day BETWEEN 0 AND 1,
            calendar.working_day, (isodow(hour_ts) <= 5)::DOUBLE) AS working_day
    FROM (SELECT DISTINCT city, hour_ts, hour_ts::DATE AS calendar_date FROM panel)
        LEFT JOIN panel_context USING (city, hour_ts) LEFT JOIN calendar USING (city, calendar_date)""",
)
