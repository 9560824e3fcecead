"""Read CSV ride exports in which each file has its own header and, by default, each line is one record.

Spark's CSV reader applies one schema by position to all files and silently repairs invalid quoting.
This module validates each line against RFC 4180 and maps its fields by name using its own file's header.
The input is a DataFrame of (line_id, file_name, line_text), so large files are still read in parallel.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from pedalcast.functions.parsing import is_blank, parse_numeric_columns
from pedalcast.operators.ordering import with_running_totals
from pedalcast.operators.rides import clean_keys
from pedalcast.runtime import materialize, repartition_small_scan, union_all
from pedalcast.schema import (
    REQUEST_TYPES,
    RIDE_ATTRIBUTES,
    NUMERIC_RIDE_ATTRIBUTES,
    RIDE_TYPES,
    STATION_HOUR_KEYS,
    present,
)

EXPECTED_COLUMNS = [*STATION_HOUR_KEYS, *RIDE_ATTRIBUTES]

# Strings that export tools use to represent a missing value.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

BYTE_ORDER_MARK = "\ufeff"
MAX_RECORD_LINES = 1_000_000

_BLOCK_KEYS = ["file_name", "block_start"]
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_lines(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the lines of the CSV files at ``path``, numbered from 1 in order of file name and position.

    With ``multiline``, a line break inside quotes does not end the record and is preserved verbatim.
    The text is materialized once and stays in its input blocks; only the per-block counts are sorted.
    """
    lines = spark.read.text(path, lineSep="\n" if multiline else None).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    lines = materialize(
        _count_odd_quote_lines(lines) if multiline else lines, compression="zstd"
    )
    block_sizes = lines.groupBy(*_BLOCK_KEYS).agg(
        F.min("position").alias("first_position"), count("*").alias("lines")
    )
    block_offsets = with_running_totals(block_sizes, [], _BLOCK_KEYS, ["lines"])
    line_id = expr("lines_so_far - lines + position - first_position + 1")
    numbered_lines = lines.join(materialize(block_offsets), _BLOCK_KEYS).withColumn(
        "line_id", line_id
    )
    if multiline:
        numbered_lines = _merge_multiline_records(
            numbered_lines.join(_compute_odd_quote_offsets(lines), _BLOCK_KEYS)
        )
    return numbered_lines.select("line_id", "file_name", "line_text")


def _count_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Add ``odd`` (1 if the line has an odd number of quotes) and its per-task running total ``odd_in_task``.

    A window function would shuffle and sort all the text just to restore the order it is already read in.
    """

    def add_running_total(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            odd_flags = batch["odd"].to_numpy()
            yield batch.append_column(
                "odd_in_task",
                pa.array(running_total + np.cumsum(odd_flags, dtype=np.int64)),
            )
            running_total += int(odd_flags.sum())

    flagged_lines = lines.withColumn(
        "odd", expr("""(length(line_text) - length(replace(line_text, '"'))) % 2""")
    )
    return flagged_lines.mapInArrow(
        add_running_total,
        StructType([*flagged_lines.schema, StructField("odd_in_task", LongType())]),
    )


def _compute_odd_quote_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's ``odd_offset``, which converts ``odd_in_task`` to a per-file running total."""
    block_counts = lines.groupBy(*_BLOCK_KEYS).agg(
        expr("min(odd_in_task - odd) AS before"), F.sum("odd").alias("odd")
    )
    running_totals = with_running_totals(
        block_counts, ["file_name"], ["block_start"], ["odd"]
    )
    return materialize(
        running_totals.selectExpr(
            *_BLOCK_KEYS, "odd_so_far - odd - before AS odd_offset"
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row.

    A line with an odd number of quotes opens a record, and the next such line in the same file closes it.
    Only the lines of these records are shuffled. A record that is never closed or exceeds
    ``MAX_RECORD_LINES`` is treated as an unmatched quote, and its lines are not merged.
    """
    lines_with_totals = lines.withColumn("odd_so_far", expr("odd_in_task + odd_offset"))
    record_id_expr = (
        "if(odd = 1 OR odd_so_far % 2 = 1, (odd_so_far + 1) div 2, NULL) AS record"
    )
    tagged_lines = lines_with_totals.selectExpr(
        "line_id", "file_name", "line_text", "odd", record_id_expr
    )
    record_keys = ["file_name", "record"]
    fragments = tagged_lines.filter("record IS NOT NULL")
    is_closed = expr(f"sum(odd) = 2 AND count(*) <= {MAX_RECORD_LINES} AS closed")
    unclosed_records = materialize(
        fragments.groupBy(*record_keys).agg(is_closed).filter("NOT closed")
    )
    sorted_lines_expr = "array_sort(collect_list(struct(line_id, line_text))).line_text"
    merged_records = (
        fragments.join(unclosed_records, record_keys, "left_anti")
        .groupBy(*record_keys)
        .agg(
            F.min("line_id").alias("line_id"),
            array_join(expr(sorted_lines_expr), "\n").alias("line_text"),
        )
    )
    unmerged_dfs = [
        tagged_lines.filter("record IS NULL"),
        fragments.join(unclosed_records, record_keys, "left_semi"),
    ]
    records = union_all(
        [*unmerged_dfs, materialize(merged_records.drop("record"), compression="zstd")]
    )
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it is not a valid CSV record."""

    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )
    is_valid = line.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    return when(~line.contains('"'), split(line, ",")).when(is_valid, fields)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` and column ``names``. A blank or malformed header yields no names."""
    first_line_ids = materialize(
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    header_text = regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
    column_names = coalesce(
        when(~is_blank(header_text), split_record(header_text)), array()
    )
    headers = lines.join(first_line_ids, "line_id", "left_semi")
    return materialize(
        headers.select(
            "file_name",
            col("line_id").alias("header_line"),
            column_names.alias("names"),
        )
    )


def read_records(lines: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """Parse each non-header, non-blank line into ``columns`` as strings, with a ``well_formed`` flag.

    Missing columns, missing trailing fields, null tokens and all fields of a malformed line become null.
    """
    file_layouts = headers.select(
        "file_name",
        "header_line",
        size("names").alias("width"),
        transform(
            lit(columns), lambda name: (array_position("names", name) - 1).cast("int")
        ).alias("positions"),
    )
    line_text = col("line_text")
    records = lines.join(file_layouts, "file_name").filter(
        (col("line_id") != col("header_line")) & ~is_blank(line_text)
    )
    selected_fields = transform("positions", lambda position: get("fields", position))
    values = transform(
        selected_fields, lambda value: when(~value.isin(NULL_TOKENS), value)
    )
    return (
        records.withColumn("fields", split_record(line_text))
        .withColumn("well_formed", expr("coalesce(array_size(fields) <= width, false)"))
        .withColumn("picked", when(col("well_formed"), values))
        .selectExpr(
            *lines.columns,
            "well_formed",
            *(f"get(picked, {i}) AS {name}" for i, name in enumerate(columns)),
        )
    )


def parse_rides(lines: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse each record into a typed ride with a ``status`` of 'malformed', 'invalid_key' or 'ok'.

    ``extra_columns`` lists additional ride log columns to keep. ``line_text`` is retained only for rows that are not 'ok'.
    """
    columns = [*EXPECTED_COLUMNS, *extra_columns]
    rides = parse_numeric_columns(
        _validate_records(
            read_records(
                repartition_small_scan(lines), parse_file_headers(lines), columns
            )
        ),
        NUMERIC_RIDE_ATTRIBUTES,
    )
    return rides.withColumns(
        {name: col(name).try_cast(RIDE_TYPES[name]) for name in extra_columns}
    ).selectExpr(
        "line_id",
        "file_name",
        "status",
        *columns,
        "if(status = 'ok', NULL, line_text) AS line_text",
    )


def to_ride_log(parsed_rides: DataFrame) -> DataFrame:
    """Return the 'ok' rows from ``parse_rides`` as valid rides, using the line number as ``ride_seq``."""
    return parsed_rides.filter("status = 'ok'").selectExpr(
        "line_id AS ride_seq", *EXPECTED_COLUMNS
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each record into a forecast request with its ``line_id`` and the request columns found in any header.

    A column missing from every file is omitted, because scoring treats a missing column differently from a null.
    """
    headers = parse_file_headers(lines)
    known_columns = [*REQUEST_TYPES, "hour_ts"]
    found_columns = (
        headers.select(explode(array_intersect("names", lit(known_columns))))
        .distinct()
        .collect()
    )
    return read_records(
        repartition_small_scan(lines),
        headers,
        present(known_columns, [name for (name,) in found_columns]),
    ).drop("line_text")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the ride schema, along with its line counts by status."""
    headers = parse_file_headers(lines)
    count_columns = [f"{status}_lines" for status in ("ok", "invalid_key", "malformed")]
    status_counts = (
        _validate_records(read_records(lines, headers, STATION_HOUR_KEYS))
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("status") == name.removesuffix("_lines")).alias(name)
                for name in count_columns
            )
        )
    )

    def format_names(names: Column) -> Column:
        return array_join(array_sort(names), ",")

    return (
        headers.join(status_counts, "file_name", "left")
        .select(
            "file_name",
            (size(array_except(lit(STATION_HOUR_KEYS), "names")) == 0).alias(
                "has_keys"
            ),
            format_names(array_except(lit(EXPECTED_COLUMNS), "names")).alias(
                "absent_columns"
            ),
            format_names(array_except("names", lit(list(RIDE_TYPES)))).alias(
                "unknown_columns"
            ),
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def _validate_records(records: DataFrame) -> DataFrame:
    status_expr = """CASE WHEN NOT well_formed THEN 'malformed'
        WHEN city IS NULL OR start_station_id IS NULL OR hour_ts IS NULL THEN 'invalid_key' ELSE 'ok' END"""
    return clean_keys(records).withColumn("status", expr(status_expr))
