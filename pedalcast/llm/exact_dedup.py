"""Exact deduplication with an extendible hash index, using only DataFrame functions.

1. Hash each text to a 64-bit key and sum the bytes per key.
2. Build a directory that maps a key's leading bits to a bucket. While a bucket exceeds its capacity, double the
   directory and split that bucket on its next bit. Splitting cannot separate duplicates of one text, so hot keys
   are salted across overflow partitions (the ``lane`` column holds the salt).
3. Assign a range of buckets to each partition (the ``owner`` column). Within a key, compare texts byte by byte
   and build a hash chain with one node per distinct text, so hash collisions never merge different texts.
   Materialize the nodes to shared storage.
4. Merge the salted groups of each hot key by comparing one representative text per group.

The texts are shuffled once.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from pedalcast.llm.cluster import (
    wrap_rows_in_struct,
    doc_id,
    store,
    get_task_count,
    text_column,
)

# These two limit the broadcast size: at most 2**MAX_DEPTH slots and two hot keys per bucket.
MAX_DEPTH = 20
BUCKETS_PER_PARTITION = 4
ROW_OVERHEAD_BYTES = 64


def lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def caseless_key(text: Column) -> Column:
    """Return a case-insensitive hash key.

    Full lowercasing is much cheaper than ``lowercase_ascii`` and only coarser, so duplicates still share a key.
    """
    return xxhash64(lower(text))


@dataclass(frozen=True)
class HashIndex:
    """Extendible hash index over document texts.

    ``directory`` has one row per ``depth``-bit slot. ``nodes`` has one row per distinct text and salt (``lane``).
    """

    depth: int
    directory: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        keep_rows: bool = False,
        owner_bytes: int = 32 << 20,
        key: Callable[[Column], Column] = caseless_key,
    ) -> "HashIndex":
        """Index all texts, targeting ``owner_bytes`` per partition.

        With ``keep_rows``, each node also stores the full row of its member with the largest doc_id.
        """
        keyed_df = wrap_rows_in_struct(
            docs if keep_rows else docs.select("doc_id", "text"),
            doc_id(),
            key(text_column()).alias("key"),
        )
        row_bytes = (
            octet_length(text_column("row.text")).cast("long") + ROW_OVERHEAD_BYTES
        )
        key_sizes = store(keyed_df.groupBy("key").agg(F.sum(row_bytes).alias("load")))
        total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
        num_partitions = min(
            get_task_count(docs.sparkSession, total_bytes, owner_bytes),
            (1 << MAX_DEPTH) // BUCKETS_PER_PARTITION,
        )
        bucket_capacity = total_bytes / (num_partitions * BUCKETS_PER_PARTITION)
        key_sizes = key_sizes.withColumn(
            "lanes", ceil(col("load") / (bucket_capacity / 2))
        )
        depth, directory = _grow_directory(
            key_sizes,
            bucket_capacity,
            math.ceil(math.log2(num_partitions * BUCKETS_PER_PARTITION)),
        )

        salt = pmod(xxhash64("doc_id", spark_partition_id()), col("lanes"))
        partition_id = shiftright(col("bucket") * num_partitions, depth) + coalesce(
            "lane", lit(0)
        )
        routed_df = (
            keyed_df.withColumn("slot", _directory_slot(depth))
            .join(broadcast(directory), "slot")
            .join(
                broadcast(key_sizes.filter("lanes > 1").select("key", "lanes")),
                "key",
                "left",
            )
            .withColumn("lane", salt)
            .select(
                pmod(partition_id, lit(num_partitions)).cast("int").alias("owner"),
                "bucket",
                "key",
                "lane",
                "doc_id",
                "row",
            )
        )
        return cls(
            depth,
            directory,
            _merge_overflow_groups(
                store(
                    _build_hash_chains(
                        routed_df.repartitionById(num_partitions, "owner"), keep_rows
                    )
                )
            ),
        )


def mark_duplicates(docs: DataFrame, **index_options) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) for each input row.

    Texts of any length are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    Exactly one row per group is kept: the one with the largest doc_id, with null ids ordered lowest. Repeated
    rows all count towards ``group_size``. Empty input produces an empty result.
    """
    nodes = HashIndex.build(docs, **index_options).nodes
    members = nodes.select(
        "keep_id", "group_size", "has_keeper", "text_sha256", posexplode("members")
    )
    is_kept = col("has_keeper") & (col("pos") == 0)
    return members.select(
        "col.doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, **index_options) -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as kept, with all their original columns."""
    return (
        HashIndex.build(docs, keep_rows=True, **index_options)
        .nodes.filter("has_keeper")
        .select("row.*")
    )


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)


def _grow_directory(
    key_sizes: DataFrame, bucket_capacity: float, depth: int
) -> tuple[int, DataFrame]:
    """Double the directory from the minimum ``depth`` until no splittable bucket exceeds capacity, up to ``MAX_DEPTH``.

    A bucket's id is its first slot, so buckets sort in the same order as their key ranges.
    """
    directory = key_sizes.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("bits")
    )
    while depth < MAX_DEPTH:
        oversized_slots = store(
            key_sizes.groupBy(_directory_slot(depth).alias("slot"))
            .agg(
                (
                    (F.sum(col("load") / col("lanes")) > bucket_capacity)
                    & (count("*") > 1)
                ).alias("split")
            )
            .filter("split")
        )
        if oversized_slots.isEmpty():
            break
        directory = directory.join(oversized_slots, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "if(split, bits + 1, bits) AS bits",
        )
        depth += 1
    bucket_expr = (
        f"shiftleft(shiftright(slot, {depth} - bits), {depth} - bits) AS bucket"
    )
    return depth, store(
        directory.selectExpr("slot", bucket_expr, "bits AS local_depth")
    )


def _build_hash_chains(partitioned_df: DataFrame, keep_rows: bool) -> DataFrame:
    """Aggregate each partition into one node per key and normalised text. Only salted nodes retain the text bytes."""
    member = struct("doc_id")
    agg_exprs = [sort_array(collect_list(member), asc=False).alias("members")]
    if keep_rows:
        agg_exprs.append(
            max_by("row", struct(member, xxhash64(col("row").cast("string")))).alias(
                "row"
            )
        )
    normalised_bytes = (
        lowercase_ascii(text_column("row.text")).cast("binary").alias("bytes")
    )
    nodes = partitioned_df.groupBy(
        "owner", "bucket", "key", "lane", normalised_bytes
    ).agg(*agg_exprs)
    return nodes.withColumns(
        {
            "text_sha256": sha2("bytes", 256),
            "bytes": when(col("lane").isNotNull(), col("bytes")),
        }
    )


def _merge_overflow_groups(nodes: DataFrame) -> DataFrame:
    """Add ``group_size`` and ``keep_id`` to each node, aggregating across salts.

    ``has_keeper`` is true if the node's first member is the row kept for the whole group.
    """
    node_best = struct(col("members")[0]["doc_id"].alias("doc_id"), col("lane"))
    node_size = size("members").cast("long")
    salted_groups = nodes.filter("lane IS NOT NULL").groupBy("key", "bytes")
    group_stats = store(
        salted_groups.agg(
            F.sum(node_size).alias("all_lanes_size"),
            F.max(node_best).alias("all_lanes_best"),
        )
    )
    group_best = coalesce("all_lanes_best", node_best)
    return (
        nodes.join(group_stats, ["key", "bytes"], "left")
        .withColumn("keep_id", group_best["doc_id"])
        .withColumn("group_size", coalesce("all_lanes_size", node_size))
        .withColumn("has_keeper", group_best["lane"].eqNullSafe(col("lane")))
        .drop("bytes", "all_lanes_size", "all_lanes_best")
    )
