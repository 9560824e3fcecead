"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The SQL is deliberately naive (for example, it fits on the dense panel) and shares no logic with the jobs.
Most fragments are common table expressions (CTEs), which ``query`` assembles into a statement.
"""

from pedalcast.schema import (
    NUMERIC_CONTEXT_ATTRIBUTES,
    POI_COLUMNS,
    RANGE_CHECKED_COLUMNS,
    VALID_RANGES,
    NUMERIC_RIDE_ATTRIBUTES,
    STATION_ATTRIBUTES,
    WEATHER_COLUMNS,
)

KEYS = "city, start_station_id, hour_ts"


def query(*fragments: str) -> str:
    """Build a query with the last fragment as its final SELECT and the preceding ones as CTEs."""
    return f"WITH RECURSIVE {', '.join(fragments[:-1])}\n{fragments[-1]}"


def each(template: str, columns: list[str], separator: str = ", ") -> str:
    """Render ``template`` once per column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def number(expr: str) -> str:
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN try_cast({trim_sql(expr)} AS DOUBLE) END"


def floor_to_hour_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    trimmed = trim_sql(expr)
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed}[1:4] BETWEEN '1678' AND '2261'
        THEN try_cast({trimmed}[1:10] AS DATE) + to_hours(coalesce(try_cast({trimmed}[12:13] AS INT), 0)) END"""


def normalised_ids_cte(name: str, source: str) -> str:
    """Build the CTE ``name``, which maps each ``raw`` station ID in ``source`` to its normalised ``id``."""
    return rf"""{name} AS (
        SELECT raw, coalesce(CASE WHEN part.whole || part.fraction = '' THEN NULL WHEN digits = '' THEN 0
            WHEN width BETWEEN length(rtrim(digits, '0')) AND 19
            THEN try_cast(part.sign || rpad(digits, width::INT, '0') AS BIGINT) END::VARCHAR, text) AS id
        FROM (
            SELECT raw, {trim_sql("raw")} AS text,
                regexp_extract(text, '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                    ['sign', 'whole', 'fraction', 'exponent']) AS part,
                ltrim(part['whole'] || part['fraction'], '0') AS digits,
                length(digits) - length(part['fraction'])
                    + if(part['exponent'] = '', 0, try_cast(part['exponent'] AS INT)) AS width
            FROM (SELECT DISTINCT start_station_id AS raw FROM {source})))"""


def cleaned(name: str, source: str, time_column: str = "hour_ts") -> str:
    """Build CTEs that return every row of ``source`` with normalised keys and a validation ``status``."""
    return f"""{normalised_ids_cte(f"{name}_ids", source)}, {name} AS (
        SELECT *, CASE WHEN city IS NULL THEN 'no_city' WHEN start_station_id IS NULL THEN 'no_station'
            WHEN hour_ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM (SELECT s.* EXCLUDE (start_station_id, {time_column}), id AS start_station_id,
                {floor_to_hour_sql(f"s.{time_column}")} AS hour_ts
            FROM {source} s LEFT JOIN {name}_ids ON raw = s.start_station_id))"""


def valid(name: str, source: str) -> str:
    """Build CTEs that filter ``source`` to valid rides."""
    return f"""{cleaned(f"{name}_screened", source)}, {name} AS (
        SELECT * EXCLUDE (status) REPLACE ({each("if(isnan(@), NULL, @) AS @", NUMERIC_RIDE_ATTRIBUTES)})
        FROM {name}_screened WHERE status = 'ok')"""


def panel(name: str, rides: str, predicate: str = "true") -> str:
    """Build the dense panel of valid ``rides`` filtered by ``predicate``, plus helper CTEs such as ``<name>_demand``."""
    return f"""{name}_demand AS (SELECT {KEYS}, count(*) AS demand FROM {rides} GROUP BY ALL),
    {name}_stations AS (
        SELECT city, start_station_id, count(*) AS ride_count, {each("median(@) AS @", STATION_ATTRIBUTES)}
        FROM {rides} GROUP BY ALL),
    {name}_context AS (
        SELECT city, hour_ts, count(*) AS ride_count, {each("median(@) AS @", NUMERIC_CONTEXT_ATTRIBUTES[:-1])},
            arg_min(holiday_name, ride_seq) AS holiday_name, median(working_day) AS working_day
        FROM {rides} GROUP BY ALL),
    {name}_grid AS (
        SELECT city, start_station_id, unnest(generate_series(
            min(hour_ts) - INTERVAL 24 HOUR, max(hour_ts) + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS hour_ts
        FROM {rides} GROUP BY city, start_station_id),
    {name} AS (
        SELECT {KEYS}, coalesce(demand, 0) AS demand, {each("@", NUMERIC_RIDE_ATTRIBUTES[:-1])},
            coalesce(holiday_name, 'no_holiday') AS holiday_name, working_day,
            hour(hour_ts)::INT AS hour, (isodow(hour_ts) - 1)::INT AS weekday, hour_ts::DATE::VARCHAR AS date,
            month(hour_ts)::INT AS month, (isodow(hour_ts) > 5)::INT AS weekend
        FROM {name}_grid LEFT JOIN {name}_demand USING ({KEYS})
            LEFT JOIN {name}_stations USING (city, start_station_id) LEFT JOIN {name}_context USING (city, hour_ts)
        WHERE {predicate})"""


def unpivot_sql(table: str, keys: str, columns: list[str]) -> str:
    """Build a subquery that unpivots ``columns`` into (``keys``, feature, value) rows, including nulls."""
    names = each("'@'", columns)
    values = each("@::DOUBLE", columns)
    return f"(SELECT {keys}, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {table})"


def in_range_sql(column: str, value_expr: str | None = None) -> str:
    low, high = VALID_RANGES[column]
    return f"{value_expr or column} BETWEEN '{low}'::DOUBLE AND '{high}'::DOUBLE"


_RANGE_ROWS = ", ".join(
    f"('{name}', '{low}'::DOUBLE, '{high}'::DOUBLE)"
    for name, (low, high) in VALID_RANGES.items()
)
RANGE_TABLE = f"ranges(feature, low, high) AS (VALUES {_RANGE_ROWS})"


def averages(name: str, source: str) -> str:
    group_queries = [
        f"""SELECT '{scope}_{slot}' AS kind, {city_expr} AS city, {slot} AS slot, count(*) AS panel_rows,
            sum(demand)::BIGINT AS total_demand, sum(demand) / count(*) AS mean_demand FROM {source} GROUP BY 2, 3"""
        for scope, city_expr in (("city", "city"), ("global", "''"))
        for slot in ("hour", "weekday")
    ]
    return f"{name} AS ({' UNION ALL '.join(group_queries)})"


def fitted(source: str) -> str:
    """Build the ``averages``, ``imputation``, ``range_medians`` and ``labels`` CTEs, fitted on the panel ``source``."""
    return f"""{RANGE_TABLE}, {averages("averages", source)},
    imputation AS (
        SELECT 'city' AS scope, city, feature, count(value) AS value_rows, median(value) AS median_value
        FROM {unpivot_sql(source, "city", POI_COLUMNS)} WHERE value IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'all', '', feature, count(value), coalesce(median(value), 0)
        FROM ranges LEFT JOIN {unpivot_sql(source, "city", POI_COLUMNS)} USING (feature) WHERE isinf(high) GROUP BY ALL),
    range_medians AS (
        SELECT feature, count(*) FILTER (value BETWEEN low AND high) AS valid_rows,
            coalesce(median(value) FILTER (value BETWEEN low AND high), 0) AS median_value
        FROM ranges LEFT JOIN {unpivot_sql(source, "city", RANGE_CHECKED_COLUMNS)} USING (feature) GROUP BY ALL),
    labels AS (SELECT DISTINCT holiday_name AS label FROM {source})"""


HOLIDAY_FLAGS = """coalesce((SELECT string_agg(if(label = coalesce(r.holiday_name, 'no_holiday'), '1', '0'), ''
    ORDER BY label) FROM labels), '') AS holiday_flags"""

CLOCK_FEATURE_EXPRS = """coalesce(hour(r.hour_ts), 0)::INT AS hour, coalesce(isodow(r.hour_ts) - 1, 0)::INT AS weekday,
    coalesce(isodow(r.hour_ts) > 5, false)::INT AS weekend"""

SLOT_EXPRS = {"hour": "hour(r.hour_ts)", "weekday": "isodow(r.hour_ts) - 1"}


def fitted_mean_sql(scope: str, slot: str) -> str:
    """Build a scalar subquery for the fitted mean of the outer row ``r``, or NULL if there is none."""
    city_expr = "r.city" if scope == "city" else "''"
    return f"""(SELECT mean_demand FROM averages a
        WHERE kind = '{scope}_{slot}' AND a.city = {city_expr} AND slot = {SLOT_EXPRS[slot]})"""


def fitted_median_sql(scope: str, column: str) -> str:
    """Build a scalar subquery for the median that imputes ``column`` in the outer row ``r``, or NULL if there is none."""
    city_expr = "r.city" if scope == "city" else "''"
    return f"(SELECT median_value FROM imputation i WHERE scope = '{scope}' AND i.city = {city_expr} AND feature = '{column}')"


def features(name: str, source: str, keys: str) -> str:
    """Build a CTE that computes features for the typed rows of ``source`` using the ``fitted`` statistics."""

    def impute_out_of_range(column: str) -> str:
        median_expr = (
            f"(SELECT median_value FROM range_medians WHERE feature = '{column}')"
        )
        return f"if({in_range_sql(column)}, {column}, {median_expr}) AS {column}"

    imputed_exprs = ", ".join(
        f"coalesce({c}, {fitted_median_sql('city', c)}, {fitted_median_sql('all', c)}) AS {c}"
        for c in POI_COLUMNS
    )
    mean_exprs = ", ".join(
        f"coalesce({fitted_mean_sql('city', s)}, {fitted_mean_sql('global', s)}, 0) AS city_{s}_mean"
        for s in SLOT_EXPRS
    )
    return f"""{name} AS (
        SELECT {keys}, {CLOCK_FEATURE_EXPRS}, {impute_out_of_range("working_day")}, {HOLIDAY_FLAGS}, {mean_exprs},
            {", ".join(map(impute_out_of_range, [*WEATHER_COLUMNS, *POI_COLUMNS]))}
        FROM (SELECT * REPLACE ({imputed_exprs}) FROM {source} r) r)"""


VALID_RIDES = valid("valid_rides", "rides")
FEED_RIDES = f"deliveries AS (SELECT DISTINCT ON (ride_seq) * FROM ride_feed), {valid('feed_rides', 'deliveries')}"
COMBINED_LOG = f"""{VALID_RIDES}, {FEED_RIDES},
    new_rides AS (SELECT * FROM feed_rides ANTI JOIN rides USING (ride_seq)),
    combined_log AS (SELECT * FROM (SELECT * FROM valid_rides UNION ALL BY NAME SELECT * FROM new_rides))"""
PANEL = f"{VALID_RIDES}, {panel('panel', 'valid_rides')}"
FITTED = f"{PANEL}, {fitted('panel')}"
TRAINING_FEATURES = (
    f"{FITTED}, {features('training_features', 'panel', f'{KEYS}, demand')}"
)
REQUESTS = f"""{cleaned("screened_requests", "forecast_targets", "target_hour_start")},
    requests AS (SELECT * REPLACE ({each(f"{number('@')} AS @", RANGE_CHECKED_COLUMNS)}) FROM screened_requests)"""
SCORING_FEATURES = (
    f"{REQUESTS}, {features('scoring_features', 'requests', 'target_id')}"
)

TIME_SPLIT = f"""{PANEL},
    span AS (
        SELECT max(hour_ts) AS last_hour,
            min(hour_ts) + to_hours((date_diff('hour', min(hour_ts), max(hour_ts)) + 1) * 4 // 5) AS cutoff
        FROM valid_rides),
    early_rides AS (SELECT * FROM valid_rides WHERE hour_ts < (SELECT cutoff FROM span)),
    {panel("train", "early_rides", "hour_ts < (SELECT cutoff FROM span)")},
    test AS (SELECT panel.* FROM panel JOIN span ON hour_ts BETWEEN cutoff AND last_hour)"""
HOLDOUT_FEATURES = f"{TIME_SPLIT}, {fitted('train')}, {features('holdout_features', 'test', f'{KEYS}, demand')}"

CALENDAR = """calendar AS (
    SELECT * FROM city_calendar QUALIFY entry_id = max(entry_id) OVER (PARTITION BY city, calendar_date))"""
