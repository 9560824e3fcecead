"""DuckDB reference queries for ``pedalcast.plans.features``."""

from pedalcast.plans import common_sql as common
from pedalcast.plans.common_sql import FITTED, KEYS, PANEL, each, in_range_sql, query
from pedalcast.plans.panel_sql import FEATURE_NAMES
from pedalcast.schema import POI_COLUMNS, WEATHER_COLUMNS

POI_IMPUTATION = query(FITTED, "SELECT * FROM imputation")
RANGE_MEDIANS = query(FITTED, "SELECT * FROM range_medians")
DEMAND_AVERAGES = query(FITTED, "SELECT * FROM averages")
TRAINING_FEATURES = query(common.TRAINING_FEATURES, "SELECT * FROM training_features")
SCORING_FEATURES = query(
    FITTED, common.SCORING_FEATURES, "SELECT * FROM scoring_features"
)
HOLDOUT_FEATURES = query(common.HOLDOUT_FEATURES, "SELECT * FROM holdout_features")

FITTED_STATE = query(
    FITTED,
    FEATURE_NAMES,
    """SELECT kind AS entry, city, slot::VARCHAR AS item, mean_demand AS value FROM averages
    UNION ALL SELECT if(scope = 'city', 'city_median', 'global_median'), city, feature, median_value FROM imputation
    UNION ALL SELECT 'range_median', '', feature, median_value FROM range_medians
    UNION ALL SELECT 'feature', '', unnest(names), generate_subscripts(names, 1) FROM feature_names""",
)


def _batch_impute_sql(name: str) -> str:
    median_sql = f"(SELECT coalesce(nullif(median({name}), 'NaN'), 0) FROM batch)"
    return f"if({in_range_sql(name)}, {name}, {median_sql}) AS {name}"


UNFITTED_FEATURES = query(
    common.REQUESTS,
    f"batch AS (SELECT * REPLACE ({each('coalesce(@, 0) AS @', POI_COLUMNS)}) FROM requests)",
    "labels AS (SELECT DISTINCT coalesce(holiday_name, 'no_holiday') AS label FROM batch)",
    f"""SELECT target_id, {common.CLOCK_FEATURE_EXPRS}, {_batch_impute_sql("working_day")}, {common.HOLIDAY_FLAGS},
        {", ".join(map(_batch_impute_sql, [*WEATHER_COLUMNS, *POI_COLUMNS]))}
    FROM batch r""",
)

CYCLICAL_AND_INTERACTION_FEATURES = query(
    common.TRAINING_FEATURES,
    f"""SELECT {KEYS}, demand, round(sin(2 * pi() * hour / 24), 9) + 0 AS hour_sin,
        round(cos(2 * pi() * hour / 24), 9) + 0 AS hour_cos, temperature_2m * rain AS temperature_x_rain
    FROM training_features""",
)

LAGGED_DEMAND = query(
    PANEL,
    """daily AS (
        SELECT city, start_station_id, (hour_ts::DATE + 1)::VARCHAR AS date, sum(demand)::BIGINT AS previous_day_total
        FROM panel GROUP BY 1, 2, 3)""",
    f"""SELECT {KEYS}, demand, lag(demand, 24) OVER station AS demand_day_before,
        lag(demand, 168) OVER station AS demand_week_before, previous_day_total
    FROM panel LEFT JOIN daily USING (city, start_station_id, date)
    WINDOW station AS (PARTITION BY city, start_station_id ORDER BY hour_ts)""",
)


def _expanding_mean_sql(slot: str) -> str:
    city_filter = f"e.{slot} = h.{slot} AND e.city = h.city"
    global_filter = f"e.{slot} = h.{slot}"
    return f"""coalesce(sum(e.panel_rows) FILTER ({city_filter}), 0)::BIGINT AS {slot}_rows,
        coalesce(sum(e.demand) FILTER ({city_filter}) / sum(e.panel_rows) FILTER ({city_filter}),
            sum(e.demand) FILTER ({global_filter}) / sum(e.panel_rows) FILTER ({global_filter}), 0) AS city_{slot}_mean"""


EXPANDING_AVERAGES = query(
    PANEL,
    """hours AS (
        SELECT city, hour_ts, hour_ts::DATE AS day, hour, weekday, count(*) AS panel_rows, sum(demand)::BIGINT AS demand
        FROM panel GROUP BY ALL)""",
    *(
        f"""by_{slot} AS (
            SELECT h.city, h.hour_ts, {_expanding_mean_sql(slot)}
            FROM hours h LEFT JOIN hours e ON e.{slot} = h.{slot} AND e.day < h.day GROUP BY 1, 2)"""
        for slot in common.SLOT_EXPRS
    ),
    "SELECT * FROM by_hour JOIN by_weekday USING (city, hour_ts)",
)
