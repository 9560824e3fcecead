"""Jobs that validate raw rides and write them to clean tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators.rides import validate_keys
from pedalcast.runtime import resolve_output_folder
from pedalcast.schema import STATION_HOUR_KEYS
from pedalcast.sources import ride_csv
from pedalcast.sources.tables import read_table, write_validated_rows


def ingest_ride_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports with differing schemas into one typed ride table and quarantine invalid lines."""
    return ingest_lines(read_table(spark, data_dir, "ride_csv_lines"), output_dir)


def ingest_lines(
    lines_df: DataFrame,
    output_dir: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Ingest any DataFrame of CSV lines, such as the output of ``ride_csv.read_lines``. See ``ingest_ride_csv``."""
    output_path = resolve_output_folder(lines_df.sparkSession, output_dir, "csv-rides")
    return write_validated_rows(
        ride_csv.parse_rides(lines_df, extra_columns), output_path
    ).drop("line_text", "outcome")


def csv_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV export's header against the ride schema and count its valid and invalid lines."""
    return ride_csv.audit_files(read_table(spark, data_dir, "ride_csv_lines"))


def validate_ride_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize each ride's city, station and hour keys, and quarantine invalid rides with a rejection reason."""
    validated_df = validate_keys(read_table(spark, data_dir, "rides"))
    stored_df = write_validated_rows(
        validated_df, resolve_output_folder(spark, output_dir, "screened-rides")
    )
    return stored_df.select("ride_seq", *STATION_HOUR_KEYS, "status")
