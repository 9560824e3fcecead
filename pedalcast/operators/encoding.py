"""Feature encoding steps for station-hour rows. Each step takes its fitted values as arguments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, concat_ws, expr, lit

from pedalcast.functions.clock import calendar_fields
from pedalcast.functions.parsing import parse_hour_column
from pedalcast.functions.ranges import sql_double, valid_value_or_default
from pedalcast.schema import NO_HOLIDAY, RANGE_CHECKED_COLUMNS, UNKNOWN_CITY, present

TIME_COLUMNS = ["hour_ts", "target_hour_start"]
CLOCK_FEATURES = ["hour", "weekday", "weekend"]


def resolve_time_column(rows: DataFrame) -> str:
    """Return the name of the time column: ``hour_ts`` if present, otherwise ``target_hour_start``."""
    available_columns = present(TIME_COLUMNS, rows.columns)
    if not available_columns:
        raise ValueError(f"The table needs a time column: {' or '.join(TIME_COLUMNS)}.")
    return available_columns[0]


def with_clock(rows: DataFrame) -> DataFrame:
    """Add hour, weekday and weekend columns, which are null where the timestamp cannot be parsed."""
    calendar_exprs = calendar_fields("_time")
    with_time = rows.withColumn(
        "_time", parse_hour_column(rows, resolve_time_column(rows))
    )
    return with_time.withColumns(
        {name: calendar_exprs[name] for name in CLOCK_FEATURES}
    ).drop("_time")


def with_default_columns(rows: DataFrame) -> DataFrame:
    """Add a default ``city``, ``holiday_name`` or ``working_day`` column if it is missing."""
    defaults = {
        # A literal join key would be constant-folded, causing a nested-loop join, so generate it with explode.
        "city": f"explode(array('{UNKNOWN_CITY}'))",
        "holiday_name": "string(NULL)",
        "working_day": "double(NULL)",
    }
    return rows.selectExpr(
        "*",
        *(
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in rows.columns
        ),
    )


def mean_demand(
    key_column: str, city_means: str, global_means: Sequence[float | None]
) -> Column:
    """Look up ``key_column`` (hour or weekday) in the ``city_means`` map, falling back to ``global_means``, then 0."""
    global_means_sql = f"array({', '.join(map(sql_double, global_means))})"
    return expr(
        f"coalesce(try_element_at({city_means}, {key_column}), get({global_means_sql}, {key_column}), 0D)"
    )


def impute_with_median(name: str, city_median: str, global_median: float) -> Column:
    """Impute nulls in column ``name`` from the ``city_median`` column, falling back to ``global_median``."""
    return expr(f"coalesce({name}, {city_median}, {sql_double(global_median)})")


def repair_ranges(rows: DataFrame, replacements: Mapping[str, float]) -> DataFrame:
    """Replace missing and out-of-range values with the column's entry in ``replacements``, defaulting to 0."""
    columns = present(RANGE_CHECKED_COLUMNS, rows.columns)
    return rows.withColumns(
        {
            name: valid_value_or_default(name, replacements.get(name, 0.0))
            for name in columns
        }
    )


def one_hot_holidays(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One-hot encode the holiday name. Null is treated as ``NO_HOLIDAY``, and an unseen label encodes as all zeros."""
    label_index = array_position(
        lit(list(labels)).cast("array<string>"), holiday_label()
    )
    indicators = {
        name: expr(f"int(_label = {n})")
        for n, name in enumerate(indicator_column_names(labels), start=1)
    }
    return rows.withColumn("_label", label_index).withColumns(indicators).drop("_label")


def align_features(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any missing feature in ``names`` as 0, and fill null clock features from unparseable timestamps with 0."""
    missing_columns = {name: lit(0.0) for name in names if name not in rows.columns}
    return rows.fillna(0, present(CLOCK_FEATURES, rows.columns)).withColumns(
        missing_columns
    )


def holiday_label() -> Column:
    return expr(f"coalesce(string(holiday_name), '{NO_HOLIDAY}')")


def indicator_column_names(labels: Sequence[str]) -> list[str]:
    """Return numbered indicator column names, since labels that differ only in case would collide."""
    return [f"holiday_{index}" for index in range(1, len(labels) + 1)]


def holiday_flags(labels: Sequence[str]) -> Column:
    """Concatenate a row's indicators into one string, such as '0010', for reports with a fixed schema."""
    return concat_ws("", *indicator_column_names(labels))
