"""Pack token pieces into as few fixed-length sequences as possible.

Only the length histogram, at most ``capacity`` counts, is collected to the driver. The plan built from it maps the
n-th piece of each length to a position. Spark then ranks the pieces and looks up their placements.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from pedalcast.llm.arrays import lengths_to_offsets, to_struct_array
from pedalcast.llm.cluster import wrap_rows_in_struct, prepare_workers, store
from pedalcast.llm.packing_plan import Placement, plan_packing


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 128, large_share: float = 1 / 3
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with doc_id, piece and length columns.

    Pieces longer than ``large_share`` of the capacity are rounded up within ``groups`` equal-sized groups. Every
    row is placed exactly once, including duplicate rows and null ids, and each sequence is filled from offset 0
    without gaps. Ties between equal lengths are broken by id, so the result is deterministic. An empty input
    returns no rows. A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    rows = store(
        wrap_rows_in_struct(
            pieces.drop("sequence_id", "offset"), "doc_id", "piece", length
        )
    )
    histogram = store(
        rows.groupBy(least("length", lit(capacity + 1)).alias("length")).count()
    )
    placements = sorted(
        plan_packing(dict(histogram.collect()), capacity, groups, large_share)
    )

    prepare_workers(pieces.sparkSession)
    placement_array = np.array(placements, np.int64).reshape(-1, len(Placement._fields))
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(placement_array)

    @arrow_udf("sequence_id long, offset long")
    def placement_udf(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return _lookup_placements(
            broadcast_plan.value, lengths.to_numpy(), ranks.to_numpy()
        )

    placed = _rank_within_length(rows, histogram).select(
        "row", placement_udf("length", "rank").alias("place")
    )
    return placed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' doc_ids and offsets in order."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (done, ids) -> concat(done, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(rows: DataFrame, histogram: DataFrame) -> DataFrame:
    """Rank the n pieces of each length from 0, salting the key so window partitions hold only about sqrt(n) rows."""
    salt = pmod(xxhash64("doc_id", "piece"), ceil(sqrt("count")))
    salted = (
        rows.join(broadcast(histogram), "length").withColumn("lane", salt).drop("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
        )
        - 1
    )
    return salted.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + local_rank
    )


def _lookup_placements(
    placements: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> pa.Array:
    length, first_id, n_sequences, per_sequence, offset = placements.T
    slot_starts = lengths_to_offsets(n_sequences * per_sequence)
    slots = slot_starts[np.searchsorted(length, lengths)] + ranks
    indices = np.searchsorted(slot_starts, slots, side="right") - 1
    sequence_index, piece_index = np.divmod(
        slots - slot_starts[indices], per_sequence[indices]
    )
    return to_struct_array(
        sequence_id=first_id[indices] + sequence_index,
        offset=offset[indices] + piece_index * lengths,
    )
