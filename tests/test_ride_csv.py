"""Tests for ingesting CSV exports. The malformed lines are synthetic."""

import gzip
import random
from base64 import b64encode
from datetime import datetime

from pedalcast.plans.ingest import ingest_lines, validate_ride_keys
from pedalcast.runtime import get_shared_folder
from pedalcast.sources import ride_csv
from pedalcast.sources.files import HadoopFolder
from tests.samples import EDGE_CASE_FILES, create_sample_ride_log


def write_files(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\r\n".join(lines), encoding="utf-8", newline="")
    return str(folder)


def test_line_ids_follow_read_order_across_file_splits(spark, configured, tmp_path):
    files = {
        "a.csv": [f"line {n}" for n in range(500)],
        "b.csv": ["", "x"],
        "c.csv": [],
    }
    folder = write_files(tmp_path / "exports", files)
    (tmp_path / "exports" / "d.csv.gz").write_bytes(gzip.compress(b"y\nz\n"))

    with configured({"spark.sql.files.maxPartitionBytes": "700"}):
        lines = sorted(
            ride_csv.read_lines(spark, folder).select("line_id", "line_text").collect()
        )

    assert lines == list(enumerate([*files["a.csv"], "", "x", "y", "z"], start=1))


def test_ingest_maps_columns_by_name_and_quarantines_invalid_lines(spark, tmp_path):
    lines_df = ride_csv.read_lines(
        spark, write_files(tmp_path / "exports", EDGE_CASE_FILES)
    )
    ingest_lines(lines_df, str(tmp_path / "out"))

    accepted_df = spark.read.parquet(str(tmp_path / "out" / "outcome=accepted"))
    assert sorted(
        accepted_df.select(
            "city", "start_station_id", "hour_ts", "rain", "snowfall"
        ).collect()
    ) == [
        (" NA", "1", datetime(2025, 3, 3), None, None),
        ('A, "B"', "7", datetime(2025, 3, 9, 2), 10.0, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert sorted(quarantined_df.select("status", "line_text").collect()) == [
        ("invalid_key", '"NA",1,2025-03-03'),
        ("invalid_key", ","),
        ("malformed", '"A"B,1,2025-03-03'),
        ("malformed", "A"),
        ("malformed", 'A"B,1,2025-03-03'),
        ("malformed", "A,1,2025-03-03"),
        ("malformed", "A,1,2025-03-03"),
        ("malformed", "A,1,2025-03-03,1,A,"),
    ]


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    name = 'a,"b' * 50_000
    files = {
        "long.csv": [
            "city,start_station_id,hour_ts",
            f'"{name.replace('"', '""')}",1,2025-03-03',
        ]
    }
    parsed_df = ride_csv.parse_rides(
        ride_csv.read_lines(spark, write_files(tmp_path / "exports", files))
    )
    assert parsed_df.select("status", "city").collect() == [("ok", name)]


def test_rejected_rides_are_quarantined_with_raw_keys(spark, tmp_path):
    create_sample_ride_log(spark).write.parquet(str(tmp_path / "rides.parquet"))
    validate_ride_keys(spark, str(tmp_path), str(tmp_path / "out"))

    assert spark.read.parquet(str(tmp_path / "out" / "outcome=accepted")).count() == 7
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert sorted(
        quarantined_df.select(
            "ride_seq", "status", "raw_station_id", "raw_time"
        ).collect()
    ) == [
        (8, "no_city", "7", "2024-01-01 08:00:00"),
        (9, "no_station", None, "2024-01-01 08:00:00"),
        (10, "bad_time", "7", "junk"),
    ]


def test_multiline_records_are_preserved_across_file_splits(
    spark, tmp_path, configured
):
    # Synthetic export whose last line has an unterminated quote.
    notes = ["plain", "two\nlines", 'a "b"\r\n\n, c\r', "\n"] * 20
    records = [
        f'{n},"{note.replace(chr(34), chr(34) * 2)}",A,1,2025-03-03'
        for n, note in enumerate(notes)
    ]
    text = "\r\n".join(
        [
            "ride_seq,user_type,city,start_station_id,hour_ts",
            *records,
            '99,"open,A,1,2025-03-03',
        ]
    )
    (tmp_path / "rides.csv").write_bytes(text.encode())

    with configured({"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = ride_csv.read_lines(spark, str(tmp_path), multiline=True)
    parsed_df = ride_csv.parse_rides(lines_df, ["ride_seq", "user_type"]).orderBy(
        "line_id"
    )
    expected = [
        *(("ok", n, note) for n, note in enumerate(notes)),
        ("malformed", None, None),
    ]
    assert parsed_df.select("status", "ride_seq", "user_type").collect() == expected


def test_multiline_read_materializes_text_only_once(spark, tmp_path, configured):
    # Synthetic records use random text so that compression has little effect on the stored size.
    rng = random.Random(1)
    notes = [b64encode(rng.randbytes(300)).decode() for _ in range(3000)]
    records = [note if n % 50 else f'"{note}\n\r\nend"' for n, note in enumerate(notes)]
    files = {"a.csv": [*records[:1000], '"never', "closed"], "b.csv": records[1000:]}
    folder = write_files(tmp_path / "exports", files)
    shared_folder = HadoopFolder(spark, get_shared_folder(spark))
    shared_folder.publish_text(f"{tmp_path.name}.txt", "")
    size_before = shared_folder.size()

    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        lines = sorted(ride_csv.read_lines(spark, folder, multiline=True).collect())
    assert [line.line_text for line in lines] == [*files["a.csv"], *files["b.csv"]]
    assert shared_folder.size() - size_before < 1.5 * sum(map(len, records))
