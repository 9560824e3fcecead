import math
import random

import numpy as np
import pytest

from pedalcast.operators.neighbours import (
    compute_candidate_distances,
    find_cross_city_neighbours,
    scale_station_points,
)
from pedalcast.runtime import create_report_df

SCHEMA = "city string, start_station_id string, x double, y double, z double"


def brute_force_neighbours(stations: list[tuple]) -> set[tuple]:
    points = np.array([point for _, _, *point in stations])
    neighbours = set()
    for city, station_id, *point in stations:
        distances = np.linalg.norm(points - point, axis=1).round(9)
        candidates = sorted(
            (distance, *other[:2])
            for distance, other in zip(distances, stations)
            if other[0] != city
        )
        neighbours |= {
            (city, station_id, rank, *candidate[1:])
            for rank, candidate in enumerate(candidates[:5], start=1)
        }
    return neighbours


def scattered(draw: random.Random) -> list[tuple]:
    """Generate stations with a dominant city, a third of them at one point, many ties, and one outlier city."""
    cities = ["hot", "hot", "hot", "b", "c", "d", "e", "f"]
    city_points = [
        (draw.choice(cities), [draw.gauss(0, 1) for _ in range(3)]) for _ in range(300)
    ]
    city_points += [(draw.choice(cities), [0.5, 0.5, 0.5]) for _ in range(300)]
    city_points += [
        (draw.choice(cities), [float(draw.randrange(3)) for _ in range(3)])
        for _ in range(150)
    ]
    return city_points + [
        ("remote", [draw.gauss(50, 1) for _ in range(3)]) for _ in range(150)
    ]


def nearly_one_city(draw: random.Random) -> list[tuple]:
    return [
        ("hot" if i > 2 else "b", [draw.random(), 0.0, draw.random()])
        for i in range(120)
    ]


def one_city(draw: random.Random) -> list[tuple]:
    return [("hot", [draw.random(), 0.0, 0.0]) for _ in range(5)]


@pytest.mark.parametrize("layout", [scattered, nearly_one_city, one_city])
def test_neighbours_match_brute_force_search(spark, layout):
    stations = [
        (city, str(i), *point)
        for i, (city, point) in enumerate(layout(random.Random(5)))
    ]
    actual = find_cross_city_neighbours(
        create_report_df(spark, stations, SCHEMA), ["x", "y", "z"]
    ).collect()
    assert sorted(actual) == sorted(brute_force_neighbours(stations))


def test_candidate_pairs_per_station_stay_bounded_as_station_count_grows(spark):
    rng = random.Random(6)
    for num_stations in 400, 4_000:
        stations = [
            (rng.choice("aaabcdef"), str(i), *(rng.gauss(0, 1) for _ in range(3)))
            for i in range(num_stations)
        ]
        assert (
            compute_candidate_distances(
                create_report_df(spark, stations, SCHEMA), ["x", "y", "z"]
            ).count()
            < 15 * num_stations
        )


def test_scaling_zeroes_constant_columns_and_drops_stations_with_infinite_values(spark):
    rows = [("a", "1", 0.0, 0.1), ("a", "2", 4.0, 0.1), ("b", "1", math.inf, 7.0)]
    stations = create_report_df(
        spark, rows, "city string, start_station_id string, x double, y double"
    )
    assert sorted(scale_station_points(stations, ["x", "y"]).collect()) == [
        ("a", "1", 0.0, 0.0),
        ("a", "2", 2.0, 0.0),
    ]
