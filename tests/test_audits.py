import re
from itertools import cycle, pairwise

from pedalcast import valid_rides
from pedalcast.operators.audits import RUNS_PER_TASK, find_attribute_conflicts
from pedalcast.schema import STATION_HOUR_KEYS
from tests.samples import create_feed_df, generate_random_rides


def test_counts_changes_across_chunks_of_skewed_hour(spark):
    hours = cycle(["2025-03-01", "2025-03-02", "2025-03-03"])
    records = [
        {**record, "hour_ts": next(hours)}
        for record in generate_random_rides(seed=2, count=600, first_seq=-99)
    ]
    rides_df = valid_rides(
        create_feed_df(spark, records).select(
            *STATION_HOUR_KEYS, "ride_seq", "park_area_500m"
        )
    )

    history_by_station = {}
    for city, station_id, hour, _, value in sorted(
        rides_df.filter("park_area_500m >= 0").collect()
    ):
        history_by_station.setdefault((city, station_id), []).append((hour, value))
    expected = set()
    for station_key, history in history_by_station.items():
        values = [value for _, value in history]
        change_hours = [
            hour
            for (_, previous_value), (hour, value) in pairwise(history)
            if value != previous_value
        ]
        if change_hours:
            counts = (len(values), len(set(values)))
            expected.add(
                (
                    *station_key,
                    "park_area_500m",
                    *counts,
                    values[0],
                    values[-1],
                    len(change_hours),
                    change_hours[-1],
                )
            )

    assert (
        set(find_attribute_conflicts(rides_df, stretch_length=16).collect()) == expected
    )


def test_sort_partition_count_scales_with_ride_count(spark, capsys):
    for n_partitions in (
        factor * spark.sparkContext.defaultParallelism for factor in (3, 6)
    ):
        rides_df = spark.range(n_partitions * RUNS_PER_TASK).selectExpr(
            "id AS ride_seq",
            "string(id % 3) AS city",
            "string(id % 1000) AS start_station_id",
            "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, int(id % 997)) AS hour_ts",
            "double(id % 7) AS park_area_500m",
        )
        find_attribute_conflicts(rides_df).explain()
        assert (
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
            == [str(n_partitions)] * 3
        )
