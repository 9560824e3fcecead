import math
import random
import statistics

import pytest
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from pedalcast.operators.medians import compute_column_medians
from pedalcast.operators.ordering import MAX_GROUP_ROWS_SETTING, with_rank
from pedalcast.runtime import create_report_df

parametrize_group_limits = pytest.mark.parametrize(
    "limit", [1_000_000, 50], ids=["whole groups", "sliced groups"]
)


@parametrize_group_limits
def test_weighted_medians_match_medians_of_repeated_values(spark, configured, limit):
    rng = random.Random(1)
    keys = ["hot"] * 400 + [str(rng.randrange(40)) for _ in range(200)]
    rows = [
        (key, rng.random(), rng.choice([None, 1.0, 2.0, 5.0]), rng.randint(1, 4))
        for key in keys
    ]
    rows += [
        ("pair", 1.0, None, 2),
        ("pair", 4.0, None, 2),
        ("infinite", math.inf, -0.0, 1),
        ("infinite", 1.0, 0.0, 1),
    ]

    def expected_median(key: str, col_index: int) -> float | None:
        values = [
            row[col_index]
            for row in rows
            if row[0] == key and row[col_index] is not None
            for _ in range(row[3])
        ]
        return statistics.median(values) if values else None

    df = create_report_df(spark, rows, "key string, x double, y double, n bigint")
    with configured({MAX_GROUP_ROWS_SETTING: limit}):
        actual = compute_column_medians(df, ["key"], ["x", "y"], "n").collect()
    assert set(actual) == {
        (row[0], expected_median(row[0], 1), expected_median(row[0], 2)) for row in rows
    }


def test_median_of_opposite_infinities_is_null(spark):
    df = create_report_df(
        spark, [("k", math.inf), ("k", -math.inf)], "key string, x double"
    )
    assert compute_column_medians(df, ["key"], ["x"], "1").collect() == [("k", None)]


@parametrize_group_limits
def test_ranks_are_consecutive_in_sort_order(spark, configured, limit):
    with configured({MAX_GROUP_ROWS_SETTING: limit}):
        ranked_rows = with_rank(spark.range(300), [], [desc("id")], "rank").collect()
    assert sorted(ranked_rows) == [(n, 300 - n) for n in range(300)]


def test_skewed_group_is_split_across_partitions(spark, configured):
    with configured(
        {
            MAX_GROUP_ROWS_SETTING: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        ranked_df = with_rank(
            spark.range(20_000).withColumn("key", lit("hot")), ["key"], ["id"], "rank"
        )
        partition_sizes = (
            ranked_df.groupBy(spark_partition_id()).agg(count("rank")).collect()
        )
    assert max(size for _, size in partition_sizes) < 20_000 / 3
