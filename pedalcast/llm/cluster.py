"""Helpers for running vectorised text processing in Spark tasks and materializing or shuffling the results."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct

from pedalcast.llm.arrays import find_run_starts
from pedalcast.runtime import materialize
from pedalcast.shipping import ship_package

# Arrow batch size sent to Python. Spark's default is eight times this, held off-heap in both the JVM and Python.
BATCH_BYTES = 8 << 20
# Bytes of text a task converts to arrays at a time. Longer texts are not split.
SLICE_BYTES = 1 << 20
# Target number of entries per task in a packed shuffle.
BUCKET_ENTRIES = 1_500_000

_MATERIALIZE_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_column(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit("")).alias("text")


def wrap_rows_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``columns``, avoiding name clashes with working columns."""
    return docs.select(struct("*").alias("row"), *columns)


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that will be joined to the documents.

    The table grows with the corpus, so it should not be broadcast, and a sort-merge join would sort the texts.
    """
    return df.hint("shuffle_hash")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_column()))).first()[0] or 0


def get_task_count(spark: SparkSession, work: float, work_per_task: float) -> int:
    """Return the session's shuffle partition count, increased if needed to keep each task within ``work_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(work / work_per_task),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the shuffle files used to compute it.

    Skew join optimisation is forced, even at the cost of an extra shuffle. Spark cannot apply it to a join that
    reads directly from an aggregate, so store an aggregate before joining it on a potentially skewed key.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF_KEYS}
    for key in _MATERIALIZE_CONF_KEYS:
        conf.set(key, "true")
    try:
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the executors' Python path and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    ship_package(spark)


def iter_text_slices(
    text_array: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) for consecutive chunks of about ``max_bytes`` each."""
    end_offsets = np.cumsum(pc.binary_length(text_array).to_numpy(), dtype=np.int64)
    starts = find_run_starts(end_offsets // max_bytes).tolist()
    for start, stop in zip(starts, [*starts[1:], len(text_array)]):
        yield slice(start, stop), text_array[start:stop].cast(
            pa.large_binary()
        ).to_pylist()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``compute(texts, *other_arrays)`` in an Arrow UDF whose first argument must be a non-null text column."""
    prepare_workers(spark)

    def apply(texts, *arrays):
        results = [
            compute(chunk, *(array[rows] for array in arrays))
            for rows, chunk in iter_text_slices(texts, max_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    compute: Callable[[list[bytes], pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute(texts, rows)`` to each slice of ``df``, which must have a non-null ``text`` column."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], max_bytes):
                yield compute(texts, batch[rows])

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def pack_by_key(
    num_buckets: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Call ``pack`` on already hashed keys, including them in the output as the ``key`` column."""
    return pack(num_buckets, keys, key=keys.view(np.int64), **columns)


def pack(num_buckets: int, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row of list columns per hash bucket, which shuffles far less data than a row per entry."""
    bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = pa.array(np.append(starts, len(hashes)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_columns}
    )


def reduce_buckets(
    packed_df: DataFrame, num_buckets: int, reduce_fn: Callable, schema: str
) -> DataFrame:
    """Call ``reduce_fn`` on the flattened arrays of each bucket produced by ``pack``, one task per bucket."""

    def apply(table: pa.Table) -> pa.Table:
        value_cols = [name for name in table.column_names if name != "bucket"]
        return pa.table(
            reduce_fn(*(pc.list_flatten(table[name]).to_numpy() for name in value_cols))
        )

    return (
        packed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(apply, schema)
    )
