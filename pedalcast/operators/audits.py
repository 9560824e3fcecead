"""Data-quality reports on what the cleaning rules merge, mask or accept without validation.

Window functions here run over hourly aggregates rather than raw rides, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lead,
    lit,
    octet_length,
    sha2,
    when,
)

from pedalcast.functions.clock import floor_to_hour, hours, hours_between, wall_clock
from pedalcast.functions.parsing import normalise_station_id
from pedalcast.functions.ranges import sql_double, valid_value_or_default
from pedalcast.operators.demand import window_hours, with_window_bounds
from pedalcast.operators.medians import value_counts
from pedalcast.operators.ordering import with_small_group_running_totals
from pedalcast.operators.panel import Panel
from pedalcast.operators.rides import get_valid_rows
from pedalcast.runtime import materialize, partitions_for
from pedalcast.schema import (
    CITY_HOUR_KEYS,
    MISSING_STATION,
    POI_COLUMNS,
    RANGE_CHECKED_COLUMNS,
    VALID_RANGES,
    STATION_KEYS,
    STATION_HOUR_KEYS,
    present,
)

MIN_IDLE_HOURS = 48

# Rides within a station-hour are sorted in chunks spanning this many ``ride_seq`` values.
RIDE_CHUNK_SIZE = 2**16

# Number of run summaries that one task sorts and merges. Each uses over a kilobyte of task memory.
RUNS_PER_TASK = 200_000

# Longer strings are compared by their SHA-256 digest, which is 64 bytes in hexadecimal.
MAX_COMPARED_TEXT_LENGTH = 63


def audit_station_id_spellings(log: DataFrame) -> DataFrame:
    """Count rows, cities and raw spellings per normalised station ID in ``log``, and find the most common spelling."""
    station_id = coalesce(normalise_station_id(col("spelling")), lit(MISSING_STATION))
    counts = log.groupBy(col("start_station_id").alias("spelling"), "city").count()
    counts = materialize(counts.withColumn("station_id", station_id))
    spellings = (
        counts.groupBy("station_id", "spelling")
        .agg(F.sum("count").alias("rows"))
        .groupBy("station_id")
        .agg(
            F.sum("rows").alias("ride_rows"),
            count("spelling").alias("spellings"),
            expr("min(struct(-rows, spelling)).spelling AS commonest_spelling"),
        )
    )
    cities = counts.groupBy("station_id").agg(count_distinct("city").alias("cities"))
    return spellings.join(cities, "station_id").select(
        "station_id", "ride_rows", "spellings", "cities", "commonest_spelling"
    )


def audit_value_ranges(rides: DataFrame) -> DataFrame:
    """Count missing, below-range, above-range and valid values per city and range-checked column."""
    columns = present(RANGE_CHECKED_COLUMNS, rides.columns)

    def range_stats_sql(name: str) -> str:
        low, high = map(sql_double, VALID_RANGES[name])
        below = f"count_if({name} < {low})"
        above = f"count_if({name} > {high})"
        return f"""struct('{name}' AS feature, count(*) - count({name}) AS missing_rows,
            {below} AS below_rows, {above} AS above_rows, count({name}) - {below} - {above} AS valid_rows,
            min({name}) AS min_value, max({name}) AS max_value)"""

    range_stats = expr(f"array({', '.join(map(range_stats_sql, columns))}) AS tallies")
    return rides.groupBy("city").agg(range_stats).selectExpr("city", "inline(tallies)")


def audit_active_windows(panel: Panel) -> DataFrame:
    """Report each station's active period, panel row count, longest gap and hours outside the log's time range."""
    log_start, log_end = map(wall_clock, panel.ride_span() or (None, None))
    stations = (
        _with_gaps(panel.demand)
        .groupBy(*STATION_KEYS)
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            count("*").alias("ride_hours"),
            coalesce(F.max("idle_hours"), lit(0)).alias("longest_gap_hours"),
        )
    )
    hours_before_log = greatest(hours_between(col("window_start"), log_start), lit(0))
    hours_after_log = greatest(hours_between(log_end, col("window_end")), lit(0))
    return with_window_bounds(stations).select(
        *STATION_KEYS,
        "first_hour",
        "last_hour",
        window_hours().alias("grid_hours"),
        "ride_hours",
        "longest_gap_hours",
        (hours_before_log + hours_after_log).alias("unobserved_hours"),
    )


def find_idle_periods(panel: Panel, min_hours: int = MIN_IDLE_HOURS) -> DataFrame:
    """Find gaps of at least ``min_hours`` between a station's rides, with the city's ride count during each gap.

    That count is the difference between the city's running totals at the two ends, which avoids a range join.
    """
    running_totals = with_small_group_running_totals(
        panel.context, ["city"], ["hour_ts"], ["ride_count"]
    )
    start_totals = running_totals.selectExpr(
        *CITY_HOUR_KEYS, "ride_count_so_far AS rides_at_start"
    )
    end_totals = running_totals.selectExpr(
        "city", "hour_ts AS next_ride", "ride_count_so_far - ride_count AS rides_at_end"
    )
    idle_periods = _with_gaps(panel.demand).filter(col("idle_hours") >= min_hours)
    return (
        idle_periods.join(start_totals, CITY_HOUR_KEYS)
        .join(end_totals, ["city", "next_ride"])
        .select(
            *STATION_KEYS,
            (col("hour_ts") + hours(1)).alias("spell_start"),
            (col("next_ride") - hours(1)).alias("spell_end"),
            "idle_hours",
            expr("rides_at_end - rides_at_start AS city_rides"),
        )
    )


def find_attribute_conflicts(
    rides: DataFrame, stretch_length: int = RIDE_CHUNK_SIZE
) -> DataFrame:
    """Summarise ride-to-ride changes for each station and POI column with multiple distinct valid values.

    A busy station has too many rides to sort in one task, so fixed-size chunks of the log are summarised
    first, then merged in order per hour, and finally per station. The summaries compress so well that
    byte size is a poor estimate of their memory use, so partitions are sized by row count.
    """
    columns = present(POI_COLUMNS, rides.columns)
    poi_values = rides.select(
        *STATION_HOUR_KEYS,
        "ride_seq",
        *(valid_value_or_default(name).alias(name) for name in columns),
    )
    initial_summary_templates = [
        "bigint({0} IS NOT NULL) AS {0}_rows",
        "{0} AS {0}_first",
        "{0} AS {0}_last",
        "0L AS {0}_changes",
        "cast(NULL AS timestamp_ntz) AS {0}_changed_at",
    ]
    num_partitions = partitions_for(
        rides.sparkSession, rides.count(), max_rows=RUNS_PER_TASK
    )
    chunk_keys = [*STATION_HOUR_KEYS, "stretch"]
    runs = (
        poi_values.withColumn("stretch", expr(f"ride_seq DIV {stretch_length}"))
        .repartition(num_partitions, *chunk_keys)
        .selectExpr(
            *chunk_keys,
            "ride_seq",
            *(
                template.format(name)
                for name in columns
                for template in initial_summary_templates
            ),
        )
    )
    runs = _merge_run_summaries(runs, chunk_keys, "ride_seq", columns)
    for keys, order_by in (STATION_HOUR_KEYS, "stretch"), (STATION_KEYS, "hour_ts"):
        runs = _merge_run_summaries(
            runs.repartition(num_partitions, *keys), keys, order_by, columns
        )

    stack_args = ", ".join(
        f"'{c}', {c}_rows, {c}_first, {c}_last, {c}_changes, {c}_changed_at"
        for c in columns
    )
    change_columns = [
        "earliest_value",
        "latest_value",
        "change_count",
        "last_change_hour",
    ]
    changes = runs.selectExpr(
        *STATION_KEYS,
        f"stack({len(columns)}, {stack_args}) AS (feature, value_rows, {', '.join(change_columns)})",
    )
    distinct_values = value_counts(
        poi_values.select(*STATION_KEYS, *columns).distinct(), STATION_KEYS, columns
    )
    distinct_counts = distinct_values.groupBy(*STATION_KEYS, "feature").agg(
        count("*").alias("distinct_values")
    )
    return changes.join(
        distinct_counts.filter("distinct_values > 1"), [*STATION_KEYS, "feature"]
    ).select(*STATION_KEYS, "feature", "value_rows", "distinct_values", *change_columns)


def find_duplicate_rides(log: DataFrame) -> DataFrame:
    """Find the station-hours of a raw ``log`` with duplicate rides, comparing all columns except ``ride_seq``."""
    hashed_columns = {
        name: when(
            octet_length(name) > MAX_COMPARED_TEXT_LENGTH, sha2(name, 256)
        ).otherwise(col(name))
        for name, dtype in log.dtypes
        if dtype == "string" and name not in STATION_HOUR_KEYS
    }
    comparison_df = log.drop("ride_seq").withColumns(hashed_columns)
    duplicate_counts = comparison_df.groupBy(*comparison_df.columns).agg(
        count("*").alias("copies")
    )
    hourly_counts = (
        get_valid_rows(duplicate_counts)
        .groupBy(*STATION_HOUR_KEYS)
        .agg(F.sum("copies").alias("demand"), count("*").alias("distinct_demand"))
    )
    return hourly_counts.selectExpr(
        "*", "demand - distinct_demand AS extra_rides"
    ).filter("extra_rides > 0")


def compute_feed_lateness(feed_rides: DataFrame) -> DataFrame:
    """Count rides by city and arrival delay in hours, with the cumulative share received."""
    hours_late = hours_between(col("hour_ts"), floor_to_hour(col("received_at")))
    counts = feed_rides.groupBy("city", hours_late.alias("hours_late")).agg(
        count("*").alias("ride_count")
    )
    return with_small_group_running_totals(
        counts, ["city"], ["hours_late"], ["ride_count"]
    ).selectExpr(
        *counts.columns, "ride_count_so_far / ride_count_total AS share_received"
    )


def _with_gaps(demand: DataFrame) -> DataFrame:
    """Add each station's ``next_ride`` hour and the ``idle_hours`` until then."""
    with_next_ride = demand.withColumn(
        "next_ride",
        lead("hour_ts").over(Window.partitionBy(*STATION_KEYS).orderBy("hour_ts")),
    )
    return with_next_ride.withColumn(
        "idle_hours", hours_between(col("hour_ts"), col("next_ride")) - 1
    )


def _merge_run_summaries(
    runs: DataFrame, keys: list[str], order_by: str, columns: list[str]
) -> DataFrame:
    """Merge the summaries of consecutive runs of rides into one per ``keys``, counting changes at run boundaries."""
    preceding_window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    boundary_changes = (
        f"{name}_first <> last({name}_last, true) OVER ({preceding_window}) AS {name}_differs"
        for name in columns
    )
    agg_templates = [
        "sum({0}_rows) AS {0}_rows",
        "min_by({0}_first, {1}) FILTER (WHERE {0}_rows > 0) AS {0}_first",
        "max_by({0}_last, {1}) FILTER (WHERE {0}_rows > 0) AS {0}_last",
        "sum({0}_changes + if({0}_differs, 1, 0)) AS {0}_changes",
        "max(if({0}_differs, hour_ts, {0}_changed_at)) AS {0}_changed_at",
    ]
    agg_exprs = (
        expr(template.format(name, order_by))
        for name in columns
        for template in agg_templates
    )
    return runs.selectExpr("*", *boundary_changes).groupBy(*keys).agg(*agg_exprs)
