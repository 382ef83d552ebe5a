"""Tests for spatial joins, checked against brute-force pairwise distances."""

import random

import pytest

from starloom.operators.spatial import nearest_neighbour_join, distance_join
from starloom.register.areas import filter_valid_coordinates
from tests.brute_force import haversine_km
from tests.support import assert_same_rows, create_partitioned_df


def generate_coordinates(seed, count):
    """Generate a mix of identical, clustered, date-line, polar and globally scattered coordinates."""
    rng = random.Random(seed)
    samplers = (
        lambda: (8.0, 9.0),
        lambda: (8 + rng.uniform(-0.2, 0.2), 9 + rng.uniform(-0.2, 0.2)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(0, 0.2)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89.9, 90)),
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
    )
    return [rng.choice(samplers)() for _ in range(count)]


def make_points_df(spark, coordinates, id_column):
    rows = [(point_id, *point) for point_id, point in enumerate(coordinates)]
    df = create_partitioned_df(
        spark, rows, f"{id_column} int, longitude double, latitude double"
    )
    return filter_valid_coordinates(df).select(id_column, "point")


def test_distance_join_finds_all_pairs_within_radius(spark, at_both_sizes):
    points = generate_coordinates(1, 150)
    centres = generate_coordinates(2, 60)
    expected = [
        (point_id, centre_id, distance_km)
        for point_id, point in enumerate(points)
        for centre_id, centre in enumerate(centres)
        if (distance_km := haversine_km(point, centre)) <= 10
    ]
    joined_df = distance_join(
        make_points_df(spark, points, "id"),
        make_points_df(spark, centres, "centre_id"),
        10,
    )
    assert_same_rows(joined_df.select("id", "centre_id", "distance_km"), expected)


def assert_finds_the_nearest_three(spark, target_count):
    probes = generate_coordinates(3, 60)
    targets = generate_coordinates(4, target_count)
    expected = []
    for probe_id, probe in enumerate(probes):
        ranked = sorted(
            (haversine_km(probe, target), i) for i, target in enumerate(targets)
        )
        for rank, (distance_km, target_id) in enumerate(ranked[:3], 1):
            expected.append((probe_id, rank, target_id, distance_km))
    joined_df = nearest_neighbour_join(
        make_points_df(spark, probes, "probe"),
        "probe",
        make_points_df(spark, targets, "target"),
        "target",
        3,
    )
    assert_same_rows(
        joined_df.select("probe", "place", "target", "distance_km"), expected
    )


def test_finds_nearest_neighbours_at_any_distance(spark, at_both_sizes):
    assert_finds_the_nearest_three(spark, 400)


@pytest.mark.parametrize("target_count", [0, 2])
def test_nearest_neighbour_join_handles_fewer_than_k_targets(spark, target_count):
    assert_finds_the_nearest_three(spark, target_count)
