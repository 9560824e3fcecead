"""Incremental tables match a full recompute, regardless of how the rides were batched or ordered."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from pedalcast import Panel, valid_rides
from pedalcast.incremental.demand import AveragesTable, DemandTable, SeriesTable
from pedalcast.incremental.panel import ContextTable, PanelBackfill, PanelTable
from pedalcast.operators.statistics import compute_demand_averages
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.sources.files import HadoopFolder
from tests.comparing import assert_same_rows
from tests.samples import create_feed_df, generate_random_rides, make_ride, create_df

RIDES = generate_random_rides(seed=7, count=160)
COLUMNS = [
    "ride_seq",
    *STATION_HOUR_KEYS,
    "park_area_500m",
    "temperature_2m",
    "holiday_name",
    "received_at",
]

FULL_RECOMPUTE_BY_TABLE = {
    DemandTable: lambda panel: panel.demand,
    SeriesTable: lambda panel: panel.series().select(*STATION_HOUR_KEYS, "demand"),
    AveragesTable: lambda panel: compute_demand_averages(panel.city_hours()),
    ContextTable: lambda panel: panel.context,
    PanelTable: lambda panel: panel.rows(),
}


def create_batch_df(spark, records):
    return create_feed_df(spark, records).select(*COLUMNS)


@pytest.fixture(scope="module")
def panel(spark):
    return Panel.from_rides(valid_rides(create_batch_df(spark, RIDES)))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a runner that interrupts an operation after it writes its files but before it publishes its commit."""

    def interrupt(*_):
        raise InterruptedError

    def run_interrupted(operation):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFolder, "publish_text", interrupt)
            operation()

    return run_interrupted


@pytest.mark.parametrize("kind", FULL_RECOMPUTE_BY_TABLE)
def test_overlapping_out_of_order_batches_match_full_recompute(
    spark, panel, tmp_path, kind
):
    table = kind(spark, str(tmp_path))
    for records in [], RIDES[100:] * 2, RIDES[:120]:
        table.apply(create_batch_df(spark, records))
    version = table.store.snapshot().version
    table.apply(create_batch_df(spark, RIDES))

    assert table.store.snapshot().version == version
    expected = FULL_RECOMPUTE_BY_TABLE[kind](panel)
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, panel, tmp_path, stop_before_publishing
):
    table = DemandTable(spark, str(tmp_path))
    table.load_history(create_batch_df(spark, RIDES[:100]))
    rows_before = table.read().toArrow()

    stop_before_publishing(lambda: table.apply(create_batch_df(spark, RIDES[80:])))
    assert_same_rows(table.read(), rows_before)

    table.load_history(create_batch_df(spark, RIDES[:100]))
    table.apply(create_batch_df(spark, RIDES[80:]))
    assert_same_rows(table.read().select(*panel.demand.columns), panel.demand)


HISTORICAL_RIDES = [
    make_ride(city, "1", day, ride_seq=seq, park_area_500m=1.0)
    for seq, (city, day) in enumerate(product("AB", ["2025-03-05", "2025-03-19"]))
]


def ingest_and_count_written_rows(spark, table, table_name: str, record: dict) -> int:
    """Ingest one ride, assert that all existing files are still referenced, and return the number of rows written."""
    paths_before = set(table.store.snapshot().paths(table_name))
    table.apply(create_batch_df(spark, [record]))
    paths_after = set(table.store.snapshot().paths(table_name))
    assert paths_before < paths_after
    return (
        spark.read.option("recursiveFileLookup", True)
        .parquet(*paths_after - paths_before)
        .count()
    )


@pytest.mark.parametrize(
    ("kind", "name"),
    [(DemandTable, "demand"), (SeriesTable, "series"), (ContextTable, "context")],
)
def test_late_ride_writes_one_row(spark, tmp_path, kind, name):
    table = kind(spark, str(tmp_path))
    table.load_history(create_batch_df(spark, HISTORICAL_RIDES))
    assert (
        ingest_and_count_written_rows(
            spark, table, name, make_ride("A", "1", "2025-03-12 08:00", ride_seq=8)
        )
        == 1
    )


def test_panel_writes_one_row_for_late_ride_and_one_station_for_changed_median(
    spark, tmp_path
):
    table = PanelTable(spark, str(tmp_path))
    table.load_history(
        create_batch_df(
            spark,
            [
                *HISTORICAL_RIDES,
                make_ride("A", "2", "2025-03-05", ride_seq=7, park_area_500m=1.0),
            ],
        )
    )

    assert (
        ingest_and_count_written_rows(
            spark, table, "panel", make_ride("A", "1", "2025-03-12 08:00", ride_seq=8)
        )
        == 1
    )
    changed_df = (
        table.read()
        .filter("row_state <> 'unchanged'")
        .select("hour_ts", "demand", "row_state")
    )
    assert changed_df.collect() == [(datetime(2025, 3, 12, 8), 1, "updated")]
    assert (
        ingest_and_count_written_rows(
            spark,
            table,
            "panel",
            make_ride("A", "2", "2025-03-05", ride_seq=9, park_area_500m=3.0),
        )
        == 49
    )
    assert (
        table.read().filter("park_area_500m = 2").count()
        == table.read().filter("start_station_id = '2'").count()
    )


def test_backfill_keeps_complete_weeks_and_rewrites_uncommitted_week(
    spark, panel, tmp_path, stop_before_publishing
):
    backfill = PanelBackfill(spark, str(tmp_path))
    backfill.run(lambda: panel, max_weeks=1)
    (first_week_path,) = backfill.store.snapshot().paths("panel")
    mtimes = {path: path.stat().st_mtime_ns for path in Path(first_week_path).iterdir()}

    stop_before_publishing(lambda: backfill.run(pytest.fail))
    assert backfill.complete_weeks() == [date(2025, 2, 24)]

    PanelBackfill(spark, str(tmp_path)).run(pytest.fail, weeks_per_commit=2)
    assert backfill.pending_weeks() == []
    assert first_week_path in backfill.store.snapshot().paths("panel")
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in Path(first_week_path).iterdir()
    }
    assert_same_rows(backfill.read(), panel.rows())


def make_request(
    target_id: int, station_id: str | None, requested_hour: int, temperature: str = "10"
) -> dict:
    return {
        "target_id": target_id,
        "requested_at": datetime(2025, 5, 5, requested_hour),
        "city": "Arvenholt",
        "start_station_id": station_id,
        "target_hour_start": "2025-05-06 08:30",
        "temperature_2m": temperature,
    }
