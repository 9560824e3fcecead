"""DuckDB reference queries for ``pedalcast.plans.audits``."""

from pedalcast.plans import common_sql as common
from pedalcast.plans.common_sql import (
    KEYS,
    PANEL,
    VALID_RIDES,
    in_range_sql,
    fitted_mean_sql,
    fitted_median_sql,
    query,
    unpivot_sql,
)
from pedalcast.schema import BASE_FEATURES, POI_COLUMNS, RANGE_CHECKED_COLUMNS

STATION_ID_SPELLINGS = query(
    common.normalised_ids_cte("ids", "rides"),
    """spelled AS (
        SELECT coalesce(id, '__missing_station__') AS station_id, raw, city, count(*) OVER (PARTITION BY raw) AS uses
        FROM rides LEFT JOIN ids ON raw = start_station_id)""",
    """SELECT station_id, count(*) AS ride_rows, count(DISTINCT raw) AS spellings, count(DISTINCT city) AS cities,
        first(raw ORDER BY raw IS NULL, uses DESC, raw) AS commonest_spelling
    FROM spelled GROUP BY station_id""",
)

RIDE_VALUE_AUDIT = query(
    VALID_RIDES,
    common.RANGE_TABLE,
    f"""SELECT city, feature, count(*) - count(value) AS missing_rows, count(*) FILTER (value < low) AS below_rows,
        count(*) FILTER (value > high) AS above_rows, count(*) FILTER (value BETWEEN low AND high) AS valid_rows,
        min(value) AS min_value, max(value) AS max_value
    FROM {unpivot_sql("valid_rides", "city", RANGE_CHECKED_COLUMNS)} JOIN ranges USING (feature) GROUP BY ALL""",
)

_GAPS_CTE = """gaps AS (
    SELECT *, lead(hour_ts) OVER (PARTITION BY city, start_station_id ORDER BY hour_ts) AS next_ride,
        date_diff('hour', hour_ts, next_ride) - 1 AS idle_hours
    FROM panel_demand)"""

ACTIVE_WINDOWS = query(
    PANEL,
    _GAPS_CTE,
    f"""SELECT city, start_station_id, min(gaps.hour_ts) AS first_hour, max(gaps.hour_ts) AS last_hour,
        count(*) AS grid_hours, count(gaps.hour_ts) AS ride_hours, coalesce(max(idle_hours), 0) AS longest_gap_hours,
        count(*) FILTER (panel.hour_ts NOT BETWEEN (SELECT min(hour_ts) FROM gaps) AND (SELECT max(hour_ts) FROM gaps))
            AS unobserved_hours
    FROM panel LEFT JOIN gaps USING ({KEYS}) GROUP BY city, start_station_id""",
)

IDLE_PERIODS = query(
    PANEL,
    _GAPS_CTE,
    """SELECT city, start_station_id, hour_ts + INTERVAL 1 HOUR AS spell_start,
        next_ride - INTERVAL 1 HOUR AS spell_end, idle_hours,
        (SELECT count(*) FROM valid_rides r
            WHERE r.city = gaps.city AND r.hour_ts > gaps.hour_ts AND r.hour_ts < gaps.next_ride) AS city_rides
    FROM gaps WHERE idle_hours >= 48""",
)

ATTRIBUTE_CONFLICTS = query(
    VALID_RIDES,
    f"""ordered AS (
        SELECT *, value <> lag(value) OVER (PARTITION BY city, start_station_id, feature ORDER BY hour_ts, ride_seq)
            AS changed
        FROM {unpivot_sql("valid_rides", f"{KEYS}, ride_seq", POI_COLUMNS)} WHERE value >= 0)""",
    """SELECT city, start_station_id, feature, count(*) AS value_rows, count(DISTINCT value) AS distinct_values,
        first(value ORDER BY hour_ts, ride_seq) AS earliest_value,
        last(value ORDER BY hour_ts, ride_seq) AS latest_value,
        count(*) FILTER (changed) AS change_count, max(hour_ts) FILTER (changed) AS last_change_hour
    FROM ordered GROUP BY ALL HAVING distinct_values > 1""",
)

DUPLICATE_RIDES = query(
    "copies AS (SELECT * EXCLUDE (ride_seq), count(*) AS copy_count FROM rides GROUP BY ALL)",
    common.valid("distinct_rides", "copies"),
    f"""SELECT {KEYS}, sum(copy_count)::BIGINT AS demand, count(*) AS distinct_demand,
        demand - distinct_demand AS extra_rides
    FROM distinct_rides GROUP BY {KEYS} HAVING extra_rides > 0""",
)

FEED_LATENESS = query(
    common.FEED_RIDES,
    """SELECT *, sum(ride_count) OVER (PARTITION BY city ORDER BY hours_late) / sum(ride_count) OVER (PARTITION BY city)
        AS share_received
    FROM (SELECT city, date_diff('hour', hour_ts, date_trunc('hour', received_at)) AS hours_late, count(*) AS ride_count
        FROM feed_rides GROUP BY ALL)""",
)


def _numeric_origin_sql(column: str) -> str:
    city_median = fitted_median_sql("city", column)
    global_median = fitted_median_sql("all", column)
    return f"""CASE WHEN {in_range_sql(column)} THEN 'kept' WHEN {column} IS NULL AND {city_median} >= 0 THEN 'city_median'
        WHEN coalesce({column}, {city_median}) IS NULL AND {global_median} >= 0 THEN 'global_median' ELSE 'range_median' END"""


def _mean_origin_sql(slot: str) -> str:
    return f"""CASE WHEN {fitted_mean_sql("city", slot)} IS NOT NULL THEN 'city_mean'
        WHEN {fitted_mean_sql("global", slot)} IS NOT NULL THEN 'global_mean' ELSE 'zero' END"""


_ORIGIN_EXPRS = {
    **{name: _numeric_origin_sql(name) for name in RANGE_CHECKED_COLUMNS},
    **{f"city_{slot}_mean": _mean_origin_sql(slot) for slot in common.SLOT_EXPRS},
    "holiday_name": "if(coalesce(holiday_name, 'no_holiday') IN (SELECT label FROM labels), 'known', 'unseen')",
}
_ORIGIN_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {origin_expr} AS origin FROM requests r"
    for name, origin_expr in _ORIGIN_EXPRS.items()
)

FALLBACK_AUDIT = query(
    common.FITTED,
    common.REQUESTS,
    f"""SELECT feature, origin, count(*) AS target_rows, count(*) / (SELECT count(*) FROM requests) AS row_share
    FROM ({_ORIGIN_ROWS}) GROUP BY feature, origin""",
)

FEATURE_DRIFT = query(
    common.TRAINING_FEATURES,
    common.SCORING_FEATURES,
    f"""both_sides AS (SELECT * FROM (
        SELECT * FROM {unpivot_sql("training_features", "1 AS trained", BASE_FEATURES)}
        UNION ALL SELECT * FROM {unpivot_sql("scoring_features", "0", BASE_FEATURES)}))""",
    """compared AS (
        SELECT *, sum(trained) OVER below / sum(trained) OVER whole
                - sum(1 - trained) OVER below / sum(1 - trained) OVER whole AS gap,
            min(value) FILTER (trained = 1) OVER whole AS train_min,
            max(value) FILTER (trained = 1) OVER whole AS train_max
        FROM both_sides
        WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY round(value, 6)))""",
    """SELECT feature, max(abs(gap)) AS ks_distance, train_min, train_max,
        count(*) FILTER (round(value, 6) NOT BETWEEN round(train_min, 6) AND round(train_max, 6)) AS outside_rows
    FROM compared GROUP BY ALL""",
)
