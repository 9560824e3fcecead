"""DuckDB reference query for the exactly reproducible output of ``pedalcast.plans.serving``."""

from pedalcast.plans.common_sql import CALENDAR, PANEL, each, query
from pedalcast.schema import POI_COLUMNS, WEATHER_COLUMNS

NEXT_DAY_TARGETS = query(
    PANEL,
    CALENDAR,
    "tomorrow AS (SELECT max(hour_ts)::DATE + 1 AS day FROM valid_rides)",
    """outlook AS (
        SELECT *, valid_hour AS target_hour_start FROM weather_outlook WHERE issued_at < (SELECT day FROM tomorrow)
        QUALIFY row_number() OVER (PARTITION BY city, valid_hour ORDER BY issued_at DESC, outlook_id DESC) = 1)""",
    """targets AS (
        SELECT *, calendar_date + to_hours(unnest(range(24))) AS target_hour_start
        FROM (SELECT *, (SELECT day FROM tomorrow) AS calendar_date FROM panel_stations))""",
    f"""SELECT city, start_station_id, target_hour_start,
        {each("if(isnan(@), NULL, @) AS @", WEATHER_COLUMNS)}, {each("@", POI_COLUMNS)},
        holiday_name, if(isnan(working_day), NULL, working_day) AS working_day
    FROM targets LEFT JOIN outlook USING (city, target_hour_start) LEFT JOIN calendar USING (city, calendar_date)""",
)
