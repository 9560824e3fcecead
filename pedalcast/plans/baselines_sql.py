"""DuckDB reference queries for ``pedalcast.plans.baselines``."""

from pedalcast.plans import common_sql as common
from pedalcast.plans.common_sql import PANEL, each, query
from pedalcast.schema import POI_COLUMNS

ADDITIVE_BASELINE_ERRORS = query(
    common.HOLDOUT_FEATURES,
    """scored AS (
        SELECT city AS name, demand, greatest(raw, 0) - demand AS error, raw
        FROM (SELECT *, city_hour_mean + city_weekday_mean - (SELECT coalesce(avg(demand), 0) FROM train) AS raw
            FROM holdout_features))""",
    """SELECT if(name IS NULL, 'all', 'city') AS scope, coalesce(name, '') AS city, count(*) AS test_rows,
        count(*) FILTER (raw < -1e-9) AS clipped_rows, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
        avg(demand) AS zero_mae
    FROM scored GROUP BY ROLLUP (name)""",
)

WEEKLY_BACKTEST = query(
    PANEL,
    "span AS (SELECT min(hour_ts) AS first_hour, max(hour_ts) AS last_hour FROM valid_rides)",
    """cutoffs AS (
        SELECT * FROM (SELECT unnest(generate_series(first_hour + INTERVAL 168 HOUR, last_hour, INTERVAL 1 HOUR))
            AS cutoff, last_hour FROM span)
        WHERE isodow(cutoff) = 1 AND hour(cutoff) = 0)""",
    """known AS (
        SELECT cutoff, city, start_station_id, max(hour_ts) + INTERVAL 24 HOUR AS window_end
        FROM panel_demand JOIN cutoffs ON hour_ts < cutoff GROUP BY ALL)""",
    """train AS (
        SELECT cutoff, city, start_station_id, hour_ts, hour, demand
        FROM panel JOIN known USING (city, start_station_id) WHERE hour_ts < cutoff AND hour_ts <= window_end)""",
    """forecasts AS (
        SELECT cutoff, demand, unnest(['zero', 'city_hour_mean', 'station_hour_median', 'last_week']) AS method,
            coalesce(unnest([0, coalesce(city_mean, overall_mean), station_median, last_week]), 0) AS forecast
        FROM panel JOIN cutoffs ON hour_ts BETWEEN cutoff AND least(cutoff + INTERVAL 167 HOUR, last_hour)
        LEFT JOIN (SELECT cutoff, city, hour, avg(demand) AS city_mean FROM train GROUP BY ALL)
            USING (cutoff, city, hour)
        LEFT JOIN (SELECT cutoff, hour, avg(demand) AS overall_mean FROM train GROUP BY ALL) USING (cutoff, hour)
        LEFT JOIN (SELECT cutoff, city, start_station_id, hour, median(demand) AS station_median
            FROM train GROUP BY ALL) USING (cutoff, city, start_station_id, hour)
        LEFT JOIN (SELECT cutoff, city, start_station_id, hour_ts + INTERVAL 168 HOUR AS hour_ts, demand AS last_week
            FROM train) USING (cutoff, city, start_station_id, hour_ts))""",
    """SELECT cutoff, method, count(*) AS test_rows, avg(abs(forecast - demand)) AS mae,
        sqrt(avg((forecast - demand) ^ 2)) AS rmse
    FROM forecasts GROUP BY ALL""",
)

LEAVE_ONE_CITY_OUT_ERRORS = query(
    PANEL,
    """forecasts AS (
        SELECT *, (SELECT coalesce(avg(demand), 0) FROM panel WHERE panel.hour = own.hour AND panel.city <> own.city)
            AS unseen
        FROM (SELECT city, hour, avg(demand) AS seen FROM panel GROUP BY ALL) own)""",
    """SELECT city, count(*) AS panel_rows, avg(demand) AS mean_demand, avg(abs(seen - demand)) AS seen_mae,
        avg(abs(unseen - demand)) AS unseen_mae, avg(unseen) AS unseen_mean
    FROM panel JOIN forecasts USING (city, hour) GROUP BY city""",
)

SIMILAR_STATION_FORECAST = query(
    common.TRAINING_FEATURES,
    f"""described AS (
        SELECT DISTINCT city, start_station_id, {each("@", POI_COLUMNS)} FROM training_features
        WHERE {each("isfinite(@)", POI_COLUMNS, " AND ")})""",
    f"""points AS (
        SELECT city, start_station_id,
            {each("if(min(@) OVER () < max(@) OVER (), @ / stddev_pop(@) OVER (), 0) AS @", POI_COLUMNS)}
        FROM described)""",
    f"""neighbours AS (
        SELECT a.city, a.start_station_id, b.city AS other_city, b.start_station_id AS other_id, row_number() OVER (
            PARTITION BY a.city, a.start_station_id
            ORDER BY round(sqrt({each("(a.@ - b.@) ^ 2", POI_COLUMNS, " + ")}), 9), b.city, b.start_station_id) AS place
        FROM points a JOIN points b ON a.city <> b.city QUALIFY place <= 5)""",
    "profiles AS (SELECT city, start_station_id, hour, avg(demand) AS own_mean FROM panel GROUP BY ALL)",
    """SELECT own.*, avg(other.own_mean) AS borrowed_mean, arg_min(other_city, place) AS nearest_city,
        arg_min(other_id, place) AS nearest_station_id
    FROM profiles own JOIN neighbours USING (city, start_station_id)
        JOIN profiles other ON other.city = other_city AND other.start_station_id = other_id AND other.hour = own.hour
    GROUP BY ALL""",
)
