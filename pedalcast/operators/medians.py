"""Exact weighted medians over multiple columns.

Values are first aggregated into counts, which allows a map-side combine before the shuffle. The median is then
derived from the running total of those counts, so no task holds a whole group in memory as ``median()`` would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pedalcast.operators.ordering import (
    groups_within_row_limit,
    with_small_group_running_totals,
    with_running_totals,
)
from pedalcast.runtime import partitions_for


def unpivot_values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Unpivot the numeric ``columns`` into (``keys``, feature, value) rows, dropping null values."""
    if not columns:
        return df.selectExpr(
            *keys, "string(NULL) AS feature", "double(NULL) AS value"
        ).filter("false")
    # Unlike unpivot, stack preserves the partitioning of its input.
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    return df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    ).filter("value IS NOT NULL")


def value_counts(
    df: DataFrame, keys: list[str], columns: list[str], weight: str = "1"
) -> DataFrame:
    """Return value frequencies as (``keys``, feature, value, weight), weighting rows by the SQL expression ``weight``."""
    unpivoted_df = unpivot_values(
        df.withColumn("weight", expr(weight)), [*keys, "weight"], columns
    )
    return unpivoted_df.groupBy(*keys, "feature", "value").agg(
        F.sum("weight").alias("weight")
    )


def medians(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute (``keys``, feature, value_rows, median_value) from the output of ``value_counts``."""
    return _average_middle_values(
        with_running_totals(counts_df, [*keys, "feature"], ["value"], ["weight"]), keys
    )


def compute_small_group_medians(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``medians`` for groups whose cardinality is known to be bounded."""
    return _average_middle_values(
        with_small_group_running_totals(
            counts_df, [*keys, "feature"], ["value"], ["weight"]
        ),
        keys,
    )


def compute_column_medians(
    materialized_df: DataFrame, keys: list[str], columns: list[str], weight: str
) -> DataFrame:
    """Return one row per group with the median of each of ``columns``, omitting groups that have only nulls."""
    row_count = materialized_df.count()
    if groups_within_row_limit(materialized_df, keys, row_count, fan_out=len(columns)):
        # Repartition once so that the count, window and pivot share a single shuffle.
        partitioned_df = materialized_df.repartition(
            partitions_for(materialized_df.sparkSession, row_count * len(columns)),
            *keys,
        )
        medians_df = compute_small_group_medians(
            value_counts(partitioned_df, keys, columns, weight), keys
        )
    else:
        medians_df = medians(value_counts(materialized_df, keys, columns, weight), keys)
    pivot_exprs = (
        expr(f"max(median_value) FILTER (WHERE feature = '{name}') AS {name}")
        for name in columns
    )
    return medians_df.groupBy(*keys).agg(*pivot_exprs)


def _average_middle_values(totals_df: DataFrame, keys: list[str]) -> DataFrame:
    """Average the one or two values at the middle rank. The result is null if they are -inf and +inf."""
    middle_df = totals_df.filter(
        "weight_total BETWEEN 2 * (weight_so_far - weight) AND 2 * weight_so_far"
    )
    return middle_df.groupBy(*keys, "feature").agg(
        expr("max(weight_total) AS value_rows"),
        expr("nanvl(min(value) / 2 + max(value) / 2, NULL) AS median_value"),
    )
