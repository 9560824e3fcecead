"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Every document has a deterministic hash. A source's target is met by full passes over the source, plus the documents
whose hash is below a threshold. To find the threshold, word counts are aggregated by source and hash prefix.
Buckets within the budget are included in full, and only the boundary bucket is aggregated again on the next bits.
A larger budget gives a higher threshold on the same hashes, so smaller mixes are subsets of larger ones.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pedalcast.llm.cluster import wrap_rows_in_struct, doc_id, store, text_column
from pedalcast.llm.words import WORD_PATTERN
from pedalcast.operators.ordering import with_rank
from pedalcast.runtime import create_report_df, union_all

HASH_BITS = 60
BUCKET_BITS = 10


def cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, with sources in code point order and null last."""
    ranked = with_rank(sources, [], [col("source").asc_nulls_last()], "place")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.withColumn(
        "weight", weights[((col("place") - 1) % len(cycle)).cast("int")]
    ).drop("place")


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns weights by source name.

    The key None matches the null source. Unlisted sources get ``default_weight``. A weight of 0 excludes a source.
    """
    if not all(
        0 <= weight < math.inf for weight in [*weights.values(), default_weight]
    ):
        raise ValueError("A weight must be a finite number and not negative.")
    rows = [(source, float(weight)) for source, weight in weights.items()]

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_report_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return _join_on_source(sources, weights_df, how="left").fillna(
            float(default_weight), "weight"
        )

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A fitted sampling plan for mixing sources.

    ``sizes`` has one row per document. ``plan`` has one row per share and source, with its passes and threshold.

    A document's size is its word count: 0 for a null text, and long texts are not truncated. A null source is
    treated as an ordinary source. Documents are never split, so a source misses its target by at most half the
    size of the document at the threshold. Rows with the same id (including null) and text have the same hash; they
    are all counted and are sampled together. A source with no words, or an empty input, contributes no rows.
    """

    sizes: DataFrame
    plan: DataFrame
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weight_fn: Callable[[DataFrame], DataFrame] = cycling_weights,
        shares: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Plan one mix for each value in ``shares``, given as a fraction of the total word count.

        ``weight_fn`` adds a ``weight`` column to a (source, source_size) DataFrame. Each target is capped at
        ``max_passes`` times the source's size; the excess is redistributed to the other sources by weight.
        """
        size = regexp_count(text_column(), lit(WORD_PATTERN)).cast("long").alias("size")
        sizes = store(
            docs.select(doc_id(), _source_column(), size, _sampling_hash(seed))
        )
        sources = store(
            weight_fn(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        targets = union_all(
            _compute_source_targets(sources, share, max_passes) for share in shares
        )
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumn("passes", passes)
        budgets = targets.selectExpr(
            "share", "source", "target - passes * source_size AS budget"
        )
        return cls(
            sizes,
            store(
                _join_on_source(
                    targets, _compute_hash_thresholds(sizes, budgets), "share"
                )
            ),
            seed,
        )

    def allocation(self, share: float = 1.0) -> DataFrame:
        """Return doc_id, source, size, source_size, target and the number of ``copies`` for each input row."""
        planned = self._with_copies(self.sizes, share)
        return planned.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` repeated as many times as it is sampled."""
        planned = self._with_copies(
            wrap_rows_in_struct(docs, _source_column(), _sampling_hash(self.seed)),
            share,
        )
        return planned.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")

    def _with_copies(self, hashed: DataFrame, share: float) -> DataFrame:
        copies = col("passes") + (col("hash") < col("threshold")).cast("int")
        planned = _join_on_source(hashed, self.plan.filter(col("share") == share))
        return planned.withColumn("copies", copies.cast("int"))


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), doc_id(), text_column()), 64 - HASH_BITS
    ).alias("hash")


def _join_on_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on source and ``keys``. The source is wrapped in a struct to make that join key null-safe."""
    left, right = (
        df.withColumn("source_key", struct("source")) for df in (left, right)
    )
    return left.join(right.drop("source"), ["source_key", *keys], how).drop(
        "source_key"
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    limit = col("source_size") * float(max_passes)
    weight = coalesce("weight", lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumns(
                {"share": lit(float(share)), "target": least(weight * level, limit)}
            )
        level = next_level


def _compute_hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each share and source, find the hash threshold whose sampled word count is closest to the budget."""
    thresholds = [
        budgets.filter("budget <= 0").selectExpr("share", "source", "0L AS threshold")
    ]
    pending_budgets = budgets.filter("budget > 0").withColumn(
        "prefix", lit(0).cast("long")
    )
    candidates = sizes.filter("size > 0")
    bucket_window = Window.partitionBy("share", "source").orderBy("bucket")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            candidates.groupBy("source", shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
            .withColumn("prefix", shiftright("bucket", BUCKET_BITS))
        )
        boundary = store(
            _join_on_source(histogram, pending_budgets, "prefix")
            .withColumn(
                "budget",
                col("budget") - (F.sum("words").over(bucket_window) - col("words")),
            )
            .filter("budget > 0 AND budget <= words")
        )
        threshold_expr = "if(2 * budget >= words, highest + 1, lowest) AS threshold"
        thresholds.append(
            boundary.filter("lowest = highest").selectExpr(
                "share", "source", threshold_expr
            )
        )
        pending_budgets = boundary.filter("lowest < highest").selectExpr(
            "share", "source", "budget", "bucket AS prefix"
        )
        if pending_budgets.isEmpty():
            break
        prefixed = candidates.withColumn("prefix", shiftright("hash", shift))
        candidates = store(
            _join_on_source(
                prefixed,
                pending_budgets.select("source", "prefix").distinct(),
                "prefix",
            )
        )
    return union_all(thresholds)
