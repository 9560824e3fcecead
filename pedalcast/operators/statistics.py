"""Statistics that are fitted on a panel and later applied to any row.

Each statistic is defined over the dense panel, but computed from stations weighted by their active hours
and city-hours weighted by their active station count. Global aggregates use '' as the city.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.ranges import valid_value_or_default
from pedalcast.operators.demand import window_hours
from pedalcast.operators.encoding import holiday_label, with_default_columns
from pedalcast.operators.medians import medians, value_counts
from pedalcast.runtime import create_report_df
from pedalcast.schema import POI_COLUMNS, RANGE_CHECKED_COLUMNS, present

AVERAGE_KEYS = ["kind", "city", "slot"]
SCOPE_STACK_EXPR = "stack(2, 'city', city, 'all', '') AS (scope, city)"

# Every label becomes a feature. High cardinality usually means the column holds something other than holiday names.
MAX_HOLIDAY_LABELS_SETTING = "spark.pedalcast.maxHolidayLabels"
DEFAULT_MAX_HOLIDAY_LABELS = 5_000


def expand_demand_totals(city_hours: DataFrame) -> DataFrame:
    """Emit each city-hour's ``panel_rows`` and ``total_demand`` once for each of the four grouping sets."""
    return city_hours.selectExpr(
        """stack(4,
            'city_hour', city, hour(hour_ts), 'city_weekday', city, weekday(hour_ts),
            'global_hour', '', hour(hour_ts), 'global_weekday', '', weekday(hour_ts)
        ) AS (kind, city, slot)""",
        "panel_rows",
        "total_demand",
    )


def compute_averages_from_totals(totals: DataFrame) -> DataFrame:
    """Aggregate the output of ``expand_demand_totals`` into mean demand per group."""
    group_totals = totals.groupBy(*AVERAGE_KEYS).agg(
        F.sum("panel_rows").alias("panel_rows"),
        F.sum("total_demand").alias("total_demand"),
    )
    return group_totals.selectExpr("*", "total_demand / panel_rows AS mean_demand")


def compute_demand_averages(city_hours: DataFrame) -> DataFrame:
    """Compute unsmoothed mean demand by hour of day and by weekday, per city and globally."""
    return compute_averages_from_totals(expand_demand_totals(city_hours))


def compute_imputation_medians(stations: DataFrame) -> DataFrame:
    """Compute the medians used to impute missing POI values, as (scope, city, feature, value_rows, median_value).

    Scope 'city' has a row only where the city has a value. Scope 'all' always has one, defaulting to 0.
    """
    columns = present(POI_COLUMNS, stations.columns)
    scoped_df = _with_panel_row_weights(stations).selectExpr(
        SCOPE_STACK_EXPR, "panel_rows", *columns
    )
    medians_df = medians(
        value_counts(scoped_df, ["scope", "city"], columns, "panel_rows"),
        ["scope", "city"],
    )
    expected_keys = [("all", "", name) for name in columns]
    return _fill_missing_medians(
        medians_df,
        create_report_df(
            stations.sparkSession,
            expected_keys,
            "scope string, city string, feature string",
        ),
    )


def count_in_range_values(
    stations: DataFrame, city_hours: DataFrame, keys: list[str]
) -> DataFrame:
    """Count the panel rows with each valid value of the range-checked columns, grouped by ``keys``."""

    def count_valid_values(df: DataFrame) -> DataFrame:
        columns = present(RANGE_CHECKED_COLUMNS, df.columns)
        valid_df = df.withColumns(
            {name: valid_value_or_default(name) for name in columns}
        )
        return value_counts(valid_df, keys, columns, "panel_rows")

    return count_valid_values(_with_panel_row_weights(stations)).unionByName(
        count_valid_values(city_hours)
    )


def range_medians(stations: DataFrame, city_hours: DataFrame) -> DataFrame:
    """Compute the median of each column's valid values (0 if none), as (feature, value_rows, median_value)."""
    medians_df = medians(count_in_range_values(stations, city_hours, []), [])
    return _fill_missing_medians(
        medians_df,
        create_report_df(
            stations.sparkSession,
            [(name,) for name in RANGE_CHECKED_COLUMNS],
            "feature string",
        ),
    )


def collect_medians_by_feature(medians_df: DataFrame) -> dict[str, float]:
    """Collect per-feature medians to the driver as a dict, skipping nulls."""
    return dict(medians_df.select("feature", "median_value").dropna().collect())


def holiday_labels(df: DataFrame) -> tuple[str, ...]:
    """Return the distinct holiday names in ``df`` in code-point order, with non-holidays as 'no_holiday'."""
    labels_df = with_default_columns(df).select(holiday_label()).distinct()
    max_labels = int(
        df.sparkSession.conf.get(
            MAX_HOLIDAY_LABELS_SETTING, str(DEFAULT_MAX_HOLIDAY_LABELS)
        )
    )
    labels = [label for (label,) in labels_df.take(max_labels + 1)]
    if len(labels) > max_labels:
        raise ValueError(
            f"holiday_name has over {max_labels} values. If that is right, raise {MAX_HOLIDAY_LABELS_SETTING}."
        )
    return tuple(sorted(labels))


def _with_panel_row_weights(stations: DataFrame) -> DataFrame:
    return stations.withColumn("panel_rows", window_hours())


def _fill_missing_medians(
    medians_df: DataFrame, expected_keys_df: DataFrame
) -> DataFrame:
    """Add a row with a median and row count of 0 for each expected key missing from ``medians_df``."""
    return medians_df.join(expected_keys_df, expected_keys_df.columns, "full").fillna(
        0, ["value_rows", "median_value"]
    )
