"""Check that joins on hot keys are split across tasks when broadcast joins are disabled."""

import random
import re

import pytest

from pedalcast.llm import cluster
from pedalcast.llm.components import find_connected_components
from pedalcast.llm.jaccard_join import JoinSettings, drop_near_duplicates
from pedalcast.runtime import materialize
from tests.llm.corpus import documents, generate_text

SMALL_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.fixture
def joins(configured, monkeypatch):
    """Record whether each join in a materialized step ran as an AQE skew join, grouped by its first join key."""
    skew_flags_by_key = {}

    def materialize_spy(df):
        df.collect()
        plan = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        for skew_marker, join_key in re.findall(r"Join(\(skew=true\))? \[(\w+)#", plan):
            skew_flags_by_key.setdefault(join_key, []).append(bool(skew_marker))
        return materialize(df)

    monkeypatch.setattr(cluster, "materialize", materialize_spy)
    with configured(SMALL_TASK_CONF):
        yield skew_flags_by_key


def test_high_degree_node_uses_skew_join(spark, joins):
    edges = spark.range(1, 20_000).selectExpr("id", "bigint(id > 1) AS hub")
    assert find_connected_components(edges).groupBy("root").count().collect() == [
        (0, 19_999)
    ]
    assert all(joins["root"])


def test_sets_of_large_tree_are_distributed_with_skew_join(spark, joins):
    text = generate_text(random.Random(3), 40)
    docs = documents(spark, [(i, f"{text} {i}") for i in range(2_000)])
    assert drop_near_duplicates(docs, JoinSettings(subtree_sets=20)).count() == 1
    assert all(joins["tree"])
