"""DuckDB reference queries for ``pedalcast.plans.ingest``."""

from pedalcast.plans.common_sql import KEYS, cleaned, each, number, query, trim_sql
from pedalcast.schema import NUMERIC_RIDE_ATTRIBUTES, RIDE_TYPES, STATION_HOUR_KEYS
from pedalcast.sources.ride_csv import EXPECTED_COLUMNS, NULL_TOKENS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_RECORDS_CTE = f"""lines AS (
        SELECT line_id, file_name, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
            if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line
        FROM ride_csv_lines),
    split_lines AS (
        SELECT *, {trim_sql("line")} = '' AS blank,
            CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
                if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1)] END AS fields
        FROM lines),
    headers AS (SELECT file_name, if(blank, [], coalesce(fields, [])) AS names FROM split_lines WHERE is_header),
    matched AS (
        SELECT line_id, file_name, coalesce(len(fields) <= len(names), false) AS well_formed,
            {each("fields[list_position(names, '@')] AS @", EXPECTED_COLUMNS)}
        FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header AND NOT blank),
    records AS (
        SELECT line_id, file_name, well_formed,
            {each(f"if(well_formed AND NOT list_contains({NULL_TOKENS}, @), @, NULL) AS @", EXPECTED_COLUMNS)}
        FROM matched),
    {cleaned("screened", "records")},
    csv_rides AS (
        SELECT * REPLACE ({each(f"{number('@')} AS @", NUMERIC_RIDE_ATTRIBUTES)},
            CASE WHEN NOT well_formed THEN 'malformed' WHEN status = 'ok' THEN 'ok' ELSE 'invalid_key' END AS status)
        FROM screened)"""

CSV_RIDES = query(
    _RECORDS_CTE,
    f"SELECT line_id, file_name, status, {each('@', EXPECTED_COLUMNS)} FROM csv_rides",
)

CSV_SCHEMA_AUDIT = query(
    _RECORDS_CTE,
    f"""SELECT file_name, list_has_all(names, {STATION_HOUR_KEYS}) AS has_keys,
        coalesce(array_to_string(
            [name FOR name IN {sorted(EXPECTED_COLUMNS)} IF NOT list_contains(names, name)], ','), '')
            AS absent_columns,
        coalesce(array_to_string(list_sort(list_distinct(
            [name FOR name IN names IF NOT list_contains({list(RIDE_TYPES)}, name)])), ','), '') AS unknown_columns,
        {each("count(*) FILTER (status = '@') AS @_lines", ["ok", "invalid_key", "malformed"])}
    FROM headers LEFT JOIN csv_rides USING (file_name) GROUP BY file_name, names""",
)

VALIDATED_RIDE_KEYS = query(
    cleaned("screened", "rides"), f"SELECT ride_seq, {KEYS}, status FROM screened"
)
