from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from pedalcast.runtime import materialize, create_report_df, get_shared_folder
from pedalcast.sources.store import TableStore

FIRST_WEEK = datetime(2025, 3, 9, 23)
SECOND_WEEK = datetime(2025, 3, 10)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(spark, *values):
    return create_report_df(spark, values, "hour_ts timestamp_ntz, n int")


def test_replace_weeks_preserves_other_partitions_and_earlier_snapshots(spark, store):
    with store.commit() as commit:
        commit.replace_weeks("t", rows(spark, (FIRST_WEEK, 1), (SECOND_WEEK, 2)))
    old_snapshot_df = store.read("t")
    with store.commit() as commit:
        commit.replace_weeks("t", rows(spark, (SECOND_WEEK, 3)))

    assert sorted(store.read("t").collect()) == [(FIRST_WEEK, 1), (SECOND_WEEK, 3)]
    assert store.snapshot().read(
        "t", [date(2025, 3, 3), date(2030, 1, 7)]
    ).collect() == [(FIRST_WEEK, 1)]
    assert sorted(old_snapshot_df.collect()) == [(FIRST_WEEK, 1), (SECOND_WEEK, 2)]
    assert spark.read.parquet(*store.superseded_folders()).collect() == [
        (SECOND_WEEK, 2)
    ]


def test_failed_write_aborts_entire_commit(spark, store):
    with store.commit() as commit:
        commit.append("t", rows(spark, (FIRST_WEEK, 1)))
    with pytest.raises(Exception, match="lost"), store.commit() as commit:
        commit.append("t", rows(spark, (FIRST_WEEK, 2)))
        commit.replace(
            "other", spark.range(1).select(raise_error("lost").cast("int").alias("n"))
        )

    assert store.read("t").collect() == [(FIRST_WEEK, 1)]
    assert spark.read.parquet(*store.superseded_folders()).collect() == [
        (FIRST_WEEK, 2)
    ]
    with pytest.raises(FileNotFoundError, match="other"):
        store.read("other")


def test_first_committer_wins_on_concurrent_writes(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.notes["writer"] = "slow"
        with store.commit() as quick_commit:
            quick_commit.notes["writer"] = "quick"
    assert store.snapshot().notes == {"writer": "quick"}


def test_snapshot_returns_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.commit() as commit:
            commit.notes["number"] = version
        assert store.snapshot().version == store.snapshot().notes["number"] == version


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
