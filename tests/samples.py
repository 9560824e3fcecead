"""Small test datasets. All rides, requests and malformed lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast import BoostingSettings
from pedalcast.runtime import create_report_df
from pedalcast.schema import FEED_SCHEMA, POI_COLUMNS, RIDE_SCHEMA, STATION_HOUR_KEYS

FAST_BOOSTING_SETTINGS = BoostingSettings(
    learning_rate=0.6, max_rounds=3, max_depth=6, patience=None
)

SAMPLE_RIDE_COLUMNS = [
    *STATION_HOUR_KEYS,
    "temperature_2m",
    "park_area_500m",
    "holiday_name",
    "working_day",
]
SAMPLE_RIDES = [
    ("A", "7.0", "2024-01-01 08:10:00", 10, 100, None, 0),
    ("A", " 7 ", "2024-01-01 08:50:00", 20, 300, "New Year", 1),
    ("A", "007", "2024-01-01 10:00:00", 999, None, "New Year", 0),
    ("A", "x9", "2024-01-01 08:20:00", 12, None, "Other", None),
    ("A", "8", "2024-01-02 08:00:00", 4, -1, None, 1),
    ("B", "7", "2024-01-06 23:59:00", -2, 50, None, 0),
    ("B", "7", "2024-01-07 01:00:00", -4, 50, None, 0),
    (None, "7", "2024-01-01 08:00:00", 1, 1, None, 1),
    ("A", None, "2024-01-01 08:00:00", 1, 1, None, 1),
    ("A", "7", "junk", 1, 1, None, 1),
]


def create_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_report_df(
        spark,
        [[record.get(name) for name in column_names] for record in records],
        schema,
    )


def create_sample_ride_log(spark: SparkSession) -> DataFrame:
    """Create a ten-row ride log, small enough to compute the expected panel and statistics by hand."""
    records = [
        {"ride_seq": seq, **dict(zip(SAMPLE_RIDE_COLUMNS, ride))}
        for seq, ride in enumerate(SAMPLE_RIDES, start=1)
    ]
    return create_df(spark, records, RIDE_SCHEMA)


def make_ride(
    city: str | None, station_id: str | None, hour_ts: str | None, **fields
) -> dict:
    return {"city": city, "start_station_id": station_id, "hour_ts": hour_ts, **fields}


def generate_random_rides(seed: int, count: int, first_seq: int = 1) -> list[dict]:
    """Generate dirty ride records for a few stations over three weeks, with out-of-order event times."""
    rng = random.Random(seed)
    hours = [
        datetime(2025, 3, 1) + timedelta(hours=rng.randrange(21 * 24))
        for _ in range(count // 4)
    ]
    return [
        make_ride(
            rng.choice(["A", "A", "A", "B", "a ", None]),
            rng.choice(["1", "1.0", " 1", "2", "x", "X", "", None, str(seq)]),
            rng.choice([*map(str, hours), "junk"]),
            ride_seq=seq,
            received_at=datetime(2025, 4, 1) + timedelta(minutes=seq),
            temperature_2m=rng.choice([1.0, 2.5, 7.0, 999.0, math.nan, None]),
            park_area_500m=rng.choice([10.0, 20.0, -1.0, math.inf, None]),
            holiday_name=rng.choice([None, None, "Fair", "fair", ""]),
        )
        for seq in range(first_seq, first_seq + count)
    ]


def create_feed_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return create_df(spark, records, FEED_SCHEMA)


EDGE_CASE_RIDES = [
    make_ride(
        "",
        "",
        "2025-03-09 02:30:00",
        holiday_name="",
        temperature_2m=-0.1,
        precipitation=0.0,
    ),
    make_ride(
        "",
        " \u3000",
        "2025-03-09T02:00Z",
        holiday_name="no_holiday",
        temperature_2m=math.nan,
    ),
    make_ride(
        "unknown",
        "-0",
        "2025-04-01",
        **dict.fromkeys(POI_COLUMNS, -1.0),
        working_day=0.25,
    ),
    make_ride(
        "unknown",
        "0e5",
        " 2025-04-01 00:59:59.999+14:00\t",
        working_day=2.0,
        holiday_name="O'Day `x` \\ {0}",
    ),
    make_ride(
        "Twin",
        "1",
        "2025-05-04 23:00",
        **dict.fromkeys(POI_COLUMNS, 3.0),
        holiday_name="Seen only in the test period",
    ),
    make_ride(
        "Twin",
        "2",
        "2025-03-03 00:00",
        **dict.fromkeys(POI_COLUMNS, 3.0),
        rain=math.inf,
    ),
    make_ride(
        "Twin",
        "2",
        "2025-03-03 00:00",
        **dict.fromkeys(POI_COLUMNS, 3.0),
        rain=math.inf,
    ),
    make_ride(
        "Twin",
        "3",
        "2025-03-20 12:00",
        park_area_500m=math.inf,
        user_type="u" * 200,
        distance_meters=math.nan,
    ),
    make_ride(
        "Twin",
        "3",
        "2025-03-20 12:00",
        park_area_500m=math.inf,
        user_type="u" * 200,
        distance_meters=math.nan,
    ),
    make_ride(
        "Twin", "3", "2025-03-20 12:00", park_area_500m=math.inf, user_type="u" * 200
    ),
    make_ride(
        "Twin",
        "3",
        "2025-03-20 12:00",
        park_area_500m=math.inf,
        user_type="u" * 199 + "v",
    ),
    make_ride(
        "\U0001f6b2",
        "9223372036854775808.0",
        "2025-04-10 10:00",
        holiday_name="\U0001f6b2",
    ),
    make_ride(
        "\uffee", "9.223372036854775807e18", "2025-04-10 10:00", holiday_name="\uffee"
    ),
    make_ride("Twin", "1", "2025-02-30 10:00"),
    make_ride("Twin", "1", "2025-03-03 24:00"),
    make_ride("Twin", "1", "2262-01-01"),
    make_ride(None, None, None),
]
EDGE_CASE_REQUESTS = [
    {},
    {
        "city": "",
        "start_station_id": "",
        "target_hour_start": "2025-03-09 02:30",
        "holiday_name": "",
        "rain": "1e999",
    },
    {
        "city": "unknown",
        "start_station_id": "0",
        "target_hour_start": "2025-05-10",
        "working_day": "\xa0.5\u2003",
    },
    {
        "city": "Twin",
        "start_station_id": "3.0",
        "target_hour_start": "2025-03-20 12:59",
        "park_area_500m": "+INF",
    },
    {
        "city": "Twin",
        "start_station_id": "3",
        "target_hour_start": "2025-03-20 12:00",
        "park_area_500m": "-inf",
    },
    {
        "city": "Nowhere",
        "target_hour_start": "2025-05-06 08",
        "temperature_2m": "\u0663",
        "snowfall": "1_0",
    },
]
EDGE_CASE_FILES = {
    "only_header.csv": ["city,hour_ts,zone,zone,"],
    "blank_header.csv": [" ", "A,1,2025-03-03", "A"],
    "broken_header.csv": ['city,"start_station_id,hour_ts', "A,1,2025-03-03"],
    "quotes.csv": [
        '\ufeff"city",start_station_id,hour_ts,rain,city',
        '"A, ""B""", 7.0 ,"2025-03-09 02:10"," 1e1 ",other',
        'A"B,1,2025-03-03',
        '"A"B,1,2025-03-03',
        '"NA",1,2025-03-03',
        " NA,1,2025-03-03,12d",
        "A,1,2025-03-03,1,A,",
        "\t\xa0",
        ",",
    ],
}


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the six input tables to the target directory, adding schema-valid edge-case rows."""
    now, id_offset = datetime(2025, 5, 6, 2), 10**12
    ride_records = [
        {**record, "ride_seq": id_offset + i}
        for i, record in enumerate(EDGE_CASE_RIDES)
    ]
    feed_records = [
        {**record, "ride_seq": -i, "received_at": now}
        for i, record in enumerate(EDGE_CASE_RIDES)
    ]
    csv_lines = [
        {"file_name": name, "line_text": text}
        for name, texts in EDGE_CASE_FILES.items()
        for text in texts
    ]
    base_outlook = {
        "city": "Twin",
        "issued_at": datetime(2025, 5, 4),
        "valid_hour": datetime(2025, 5, 5, 3),
    }
    base_calendar_entry = {"city": "Twin", "calendar_date": date(2025, 5, 5)}
    edge_cases_by_table = {
        "rides": ride_records,
        "ride_feed": [
            *feed_records,
            *feed_records,
            {**ride_records[0], "received_at": now},
        ],
        "forecast_targets": [
            {**request, "target_id": id_offset + i, "requested_at": now}
            for i, request in enumerate(EDGE_CASE_REQUESTS)
        ],
        "ride_csv_lines": [
            {**line, "line_id": id_offset + i} for i, line in enumerate(csv_lines)
        ],
        "weather_outlook": [
            {**base_outlook, "outlook_id": id_offset, "rain": 1.0, "snowfall": 1.0},
            {
                **base_outlook,
                "outlook_id": id_offset + 1,
                "rain": math.nan,
                "cloud_cover": 999.0,
            },
            {
                **base_outlook,
                "outlook_id": id_offset + 2,
                "rain": 3.0,
                "issued_at": datetime(2025, 5, 5),
            },
        ],
        "city_calendar": [
            {
                **base_calendar_entry,
                "entry_id": id_offset,
                "holiday_name": "Withdrawn",
                "working_day": 0.0,
            },
            {**base_calendar_entry, "entry_id": id_offset + 1, "working_day": math.nan},
        ],
    }
    for name, records in edge_cases_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(records[::-1], source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )
