"""DuckDB reference queries for ``pedalcast.plans.maintenance``, fully recomputed from the combined log."""

from pedalcast.plans.common_sql import (
    COMBINED_LOG,
    KEYS,
    PANEL,
    averages,
    each,
    panel,
    query,
)
from pedalcast.schema import NUMERIC_RIDE_ATTRIBUTES

_OLD_AND_NEW_PANELS = (
    f"{COMBINED_LOG}, {panel('old', 'valid_rides')}, {panel('new', 'combined_log')}"
)

MERGED_DEMAND = query(
    COMBINED_LOG,
    f"""SELECT {KEYS}, count(*) AS demand, count(received_at) AS added_rides,
        CASE WHEN added_rides = demand THEN 'inserted' WHEN added_rides = 0 THEN 'unchanged' ELSE 'updated' END
            AS row_state
    FROM combined_log GROUP BY {KEYS}""",
)

REFRESHED_PANEL = query(
    _OLD_AND_NEW_PANELS,
    f"""SELECT new.*, CASE WHEN old.demand IS NULL THEN 'inserted'
        WHEN new.demand = old.demand AND new.holiday_name = old.holiday_name
            AND {each("(new.@ IS NOT DISTINCT FROM old.@ OR abs(new.@ - old.@) < 1e-9)", NUMERIC_RIDE_ATTRIBUTES, " AND ")}
        THEN 'unchanged' ELSE 'updated' END AS row_state
    FROM new LEFT JOIN old USING ({KEYS})""",
)

UPDATED_AVERAGES = query(
    _OLD_AND_NEW_PANELS,
    averages("old_averages", "old"),
    averages("new_averages", "new"),
    """SELECT new_averages.*, old_averages.mean_demand AS previous_mean
    FROM new_averages LEFT JOIN old_averages USING (kind, city, slot)""",
)

WEEKLY_PANEL_TOTALS = query(
    PANEL,
    """SELECT city, date_trunc('week', hour_ts)::DATE AS week_start, count(*) AS panel_rows,
        count(DISTINCT start_station_id) AS stations, count(*) FILTER (demand = 0) AS zero_rows,
        sum(demand)::BIGINT AS total_demand, count(*) - count(temperature_2m) AS no_temperature_rows
    FROM panel GROUP BY ALL""",
)
