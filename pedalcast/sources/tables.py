"""Read input tables from a data folder and write the plain Parquet outputs of one-off jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pedalcast.operators.demand import aggregate_hourly_demand
from pedalcast.operators.panel import Panel
from pedalcast.operators.rides import valid_rides
from pedalcast.runtime import repartition_small_scan, write_table
from pedalcast.schema import RIDE_ATTRIBUTES, STATION_HOUR_KEYS, present


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from its ``<name>.parquet`` file or folder in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "forecast_targets"))


def read_valid_rides(
    spark: SparkSession, data_dir: str, attributes: list[str] = RIDE_ATTRIBUTES
) -> DataFrame:
    """Read valid rides with their sequence number, key columns and any of ``attributes`` present in the log."""
    ride_log = read_table(spark, data_dir, "rides")
    return valid_rides(
        ride_log.selectExpr(
            *present(["ride_seq", *STATION_HOUR_KEYS, *attributes], ride_log.columns)
        )
    )


def read_panel(
    spark: SparkSession, data_dir: str, attributes: list[str] = RIDE_ATTRIBUTES
) -> Panel:
    return Panel.from_rides(read_valid_rides(spark, data_dir, attributes))


def read_summary_panel(
    spark: SparkSession, data_dir: str, attributes: list[str] = RIDE_ATTRIBUTES
) -> Panel:
    """Read the panel without materializing demand, for jobs that never expand it to rows."""
    return Panel.from_rides(
        read_valid_rides(spark, data_dir, attributes), store_demand=False
    )


def read_count_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Read the panel for jobs that need demand but no attributes, using a single scan of three columns."""
    return Panel.from_demand(aggregate_hourly_demand(read_valid_rides(spark, data_dir)))


def write_validated_rows(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write rows by ``status`` to the tables ``outcome=accepted`` and ``outcome=quarantined`` in one pass.

    Returns a reader of both. An existing folder is an error.
    """
    output_df = validated_df.withColumn(
        "outcome", expr("if(status = 'ok', 'accepted', 'quarantined')")
    )
    return write_table(output_df, folder, partition_by="outcome")
