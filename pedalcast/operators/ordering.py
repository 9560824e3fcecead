"""Skew-tolerant running totals and ranks that stay distributed regardless of group size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pedalcast.runtime import materialize

MAX_GROUP_ROWS_SETTING = "spark.pedalcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

SortOrder = list[Column | str]


def _get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def groups_within_row_limit(
    materialized_df: DataFrame, keys: list[str], row_count: int, fan_out: int = 1
) -> bool:
    """Return whether every group stays within ``spark.pedalcast.maxGroupRows`` when each row expands to ``fan_out`` rows."""
    limit = _get_max_group_rows(materialized_df) // fan_out
    return (
        row_count <= limit
        or materialized_df.groupBy(*keys).count().filter(f"count > {limit}").isEmpty()
    )


def with_running_totals(
    df: DataFrame, keys: list[str], order_by: SortOrder, weights: list[str]
) -> DataFrame:
    """Add ``<weight>_so_far`` (running total including the current row) and ``<weight>_total`` per group.

    ``keys`` must be non-null and ``order_by`` must be unique within a group. A plain window sorts a whole
    group in one task, so it is used only after checking that all groups are small. Otherwise the groups
    are range-partitioned and each partition is summed separately. With no keys, all rows form one group.
    """
    if not keys:
        return with_running_totals(
            df.withColumn("_table", lit(0)), ["_table"], order_by, weights
        ).drop("_table")
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    if groups_within_row_limit(materialized_df, keys, row_count):
        return with_small_group_running_totals(materialized_df, keys, order_by, weights)
    return _with_range_partitioned_totals(
        materialized_df,
        keys,
        order_by,
        weights,
        slices=math.ceil(row_count / _get_max_group_rows(materialized_df)),
    )


def with_rank(
    df: DataFrame, keys: list[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, sorted by ``order_by``."""
    ranked_df = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return ranked_df.select(*df.columns, col("_row_so_far").alias(output_col))


def with_small_group_running_totals(
    df: DataFrame, keys: list[str], order_by: SortOrder, weights: list[str]
) -> DataFrame:
    """Compute ``with_running_totals`` using a plain window, for groups whose size is known to be bounded."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{weight}_{suffix}": F.sum(weight).over(frame)
            for suffix, frame in frames.items()
            for weight in weights
        }
    )


def _with_range_partitioned_totals(
    materialized_df: DataFrame,
    keys: list[str],
    order_by: SortOrder,
    weights: list[str],
    slices: int,
) -> DataFrame:
    partition_keys = [*keys, "_slice"]
    # Range boundaries are sampled, so materialize to ensure both sides of the join see the same partition ids.
    partitioned_df = materialize(
        materialized_df.repartitionByRange(slices, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_sums_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(weight).alias(f"{weight}_sum") for weight in weights)
    )
    offsets_df = with_small_group_running_totals(
        partition_sums_df, keys, ["_slice"], [f"{weight}_sum" for weight in weights]
    ).selectExpr(
        *partition_keys,
        *(
            f"{weight}_sum_so_far - {weight}_sum AS {weight}_before"
            for weight in weights
        ),
        *(f"{weight}_sum_total AS {weight}_total" for weight in weights),
    )
    partition_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, partition_keys).select(
        *materialized_df.columns,
        *(
            (col(f"{weight}_before") + F.sum(weight).over(partition_window)).alias(
                f"{weight}_so_far"
            )
            for weight in weights
        ),
        *(f"{weight}_total" for weight in weights),
    )
