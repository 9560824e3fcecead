"""DuckDB reference queries for the exact results of ``pedalcast.plans.analysis``."""

from itertools import combinations

from pedalcast.plans import common_sql as common
from pedalcast.plans.common_sql import PANEL, in_range_sql, query, unpivot_sql
from pedalcast.schema import BASE_FEATURES, RANGE_CHECKED_COLUMNS


def _correlation_struct_sql(col_a: str, col_b: str) -> str:
    is_defined = " AND ".join(
        f"min({name}) < max({name}) AND bool_and(isfinite({name}))"
        for name in (col_a, col_b)
    )
    corr_expr = f"if({is_defined}, corr(if(isfinite({col_a}), {col_a}, 0), if(isfinite({col_b}), {col_b}, 0)), NULL)"
    return f"{{feature_a: '{col_a}', feature_b: '{col_b}', correlation: {corr_expr}}}"


_CORRELATION_STRUCTS = ", ".join(
    _correlation_struct_sql(*pair)
    for pair in combinations(sorted([*BASE_FEATURES, "demand"]), 2)
)
_CORRELATIONS_CTE = f"correlations AS (SELECT unnest([{_CORRELATION_STRUCTS}], recursive := true) FROM training_features)"

FEATURE_CORRELATION = query(
    common.TRAINING_FEATURES, _CORRELATIONS_CTE, "SELECT * FROM correlations"
)

PRUNED_FEATURES = query(
    common.TRAINING_FEATURES,
    _CORRELATIONS_CTE,
    f"""decisions(feature, feature_position, replaced_by, correlation, kept_so_far) AS (
        SELECT NULL::VARCHAR, 0, NULL::VARCHAR, NULL::DOUBLE, []::VARCHAR[]
        UNION ALL
        SELECT name, place, other, value, if(other IS NULL, list_append(kept_so_far, name), kept_so_far)
        FROM (SELECT feature_position + 1 AS place, {BASE_FEATURES}[place] AS name, kept_so_far FROM decisions)
        LEFT JOIN LATERAL (
            SELECT if(feature_a = name, feature_b, feature_a) AS other, correlation AS value FROM correlations
            WHERE name IN (feature_a, feature_b) AND list_contains(kept_so_far, other) AND abs(correlation) > 0.9
            ORDER BY list_position(kept_so_far, other) LIMIT 1) ON true
        WHERE name IS NOT NULL)""",
    """SELECT feature, feature_position, replaced_by IS NULL AS kept, replaced_by, correlation
    FROM decisions WHERE feature_position > 0""",
)

DEMAND_BY_WEATHER = query(
    PANEL,
    f"""SELECT city, (floor(round(temperature_2m, 6) / 5) * 5)::INT AS temperature_band, precipitation > 0 AS wet,
        count(*) AS panel_rows, avg(demand) AS mean_demand, avg(usual) AS usual_demand,
        avg(demand) / nullif(avg(usual), 0) AS demand_ratio
    FROM (SELECT *, avg(demand) OVER (PARTITION BY city, hour) AS usual FROM panel)
    WHERE {in_range_sql("temperature_2m")} AND {in_range_sql("precipitation")} GROUP BY ALL""",
)

HOLIDAY_EFFECT = query(
    PANEL,
    common.CALENDAR,
    """dated AS (
        SELECT panel.city, hour_ts::DATE AS calendar_date, hour, weekday, demand, calendar.holiday_name
        FROM panel LEFT JOIN calendar ON calendar.city = panel.city AND calendar.calendar_date = hour_ts::DATE)""",
    "ordinary AS (SELECT city, weekday, hour, avg(demand) AS usual FROM dated WHERE holiday_name IS NULL GROUP BY ALL)",
    """SELECT city, calendar_date, hour, holiday_name, count(*) AS panel_rows, avg(demand) AS mean_demand,
        min(usual) AS usual_demand, avg(demand) / nullif(min(usual), 0) AS demand_ratio
    FROM dated LEFT JOIN ordinary USING (city, weekday, hour) WHERE holiday_name IS NOT NULL GROUP BY ALL""",
)

IN_RANGE_MEDIANS_BY_CITY = query(
    PANEL,
    common.RANGE_TABLE,
    f"""SELECT if(city IS NULL, 'all', 'city') AS scope, * REPLACE (coalesce(city, '') AS city) FROM (
        SELECT city, feature, count(*) AS valid_rows, median(value) AS median_value
        FROM {unpivot_sql("panel", "city", RANGE_CHECKED_COLUMNS)} JOIN ranges USING (feature)
        WHERE value BETWEEN low AND high GROUP BY feature, ROLLUP (city))""",
)

DEMAND_QUANTILES = query(
    PANEL,
    """SELECT city, hour, count(*) AS panel_rows, max(demand) AS max_demand, quantile_disc(demand, 0.5) AS p50,
        quantile_disc(demand, 0.9) AS p90, quantile_disc(demand, 0.99) AS p99
    FROM panel GROUP BY ALL""",
)
