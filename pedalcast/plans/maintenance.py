"""Jobs that incrementally update stored tables from the ride feed.

The first run against an ``output_dir`` bootstraps the table from the ride log. Every run then applies
the feed. Updates are idempotent: rides that the table has already processed are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.incremental.base import RideAggregate
from pedalcast.incremental.demand import AveragesTable, DemandTable
from pedalcast.incremental.panel import PanelBackfill, PanelTable
from pedalcast.operators.summaries import compute_weekly_totals
from pedalcast.runtime import resolve_output_folder
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.sources.tables import read_panel, read_table


def merge_feed_into_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored hourly demand, counting late and redelivered rides exactly once."""
    table = DemandTable(spark, resolve_output_folder(spark, output_dir, "demand"))
    row_state_expr = "CASE added_rides WHEN 0 THEN 'unchanged' WHEN demand THEN 'inserted' ELSE 'updated' END AS row_state"
    return _refresh_table(table, data_dir).selectExpr(
        *STATION_HOUR_KEYS, "demand", "added_rides", row_state_expr
    )


def refresh_demand_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored panel: extend windows, add stations, and update zero-filled rows and medians."""
    return _refresh_table(
        PanelTable(spark, resolve_output_folder(spark, output_dir, "panel")), data_dir
    )


def update_demand_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored demand averages from the feed, including zero-demand rows from extended station windows."""
    return _refresh_table(
        AveragesTable(spark, resolve_output_folder(spark, output_dir, "averages")),
        data_dir,
    )


def resume_panel_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the panel by week and return control totals of the stored rows per city and week.

    The first run writes one week and stops. The second resumes using only the state in the output directory.
    """
    backfill_dir = resolve_output_folder(spark, output_dir, "panel-backfill")
    for max_weeks in (1, None):
        PanelBackfill(spark, backfill_dir).run(
            lambda: read_panel(spark, data_dir), max_weeks
        )
    return compute_weekly_totals(PanelBackfill(spark, backfill_dir).read())


def _refresh_table(table: RideAggregate, data_dir: str) -> DataFrame:
    table.load_history(read_table(table.store.spark, data_dir, "rides"))
    table.apply(read_table(table.store.spark, data_dir, "ride_feed"))
    return table.read()
