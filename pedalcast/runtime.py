"""Spark runtime helpers for shared storage, intermediate tables and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

# Partitions should be large enough to amortize task startup and small enough to fit in memory.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 4_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """This application's place in the folder that ``spark.checkpoint.dir`` names and all executors reach.

    Only a session on a single machine may go without that setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pedalcast-"))
    return f"{configured_dir or sc.getCheckpointDir()}/pedalcast-{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return output_dir or new_scratch_folder(spark, prefix)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if the path already exists."""
    frame.write.parquet(path, partitionBy=partition_by, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared folder.

    The table survives executor loss and truncates the lineage. It also has accurate size statistics, so
    Spark broadcasts it in a join only if its actual size is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return write_table(
        frame, new_scratch_folder(frame.sparkSession, "step"), partition_by, compression
    )


def partitions_for(
    spark: SparkSession,
    row_count: int,
    min_rows: int = MIN_PARTITION_ROWS,
    max_rows: int = MAX_PARTITION_ROWS,
) -> int:
    """Return a partition count for ``row_count`` rows that uses the available cores and avoids oversized partitions.

    The result is at least two, so that small test runs use the same query plan as large jobs.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(2, parallelism, math.ceil(row_count / max_rows))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of expensive-to-parse text if it would leave most cores idle. Large scans are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 4 * scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side results, such as one row of metrics per model."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
