"""Test new site selection against a brute-force greedy reference implementation."""

import random

from starloom.plans.access.siting import new_site_selection
from tests.brute_force import haversine_km
from tests.support import assert_same_rows, record, run_named_query, write_rows


def is_within_radius(origin, target):
    return (
        haversine_km(*[(row["longitude"], row["latitude"]) for row in (origin, target)])
        <= 10
    )


def select_sites_greedily(data_dir):
    wards = sorted(
        run_named_query("located_wards", data_dir), key=lambda ward: ward["ward_id"]
    )
    facilities = [
        row
        for row in run_named_query("operating_facilities", data_dir)
        if row["is_located"]
    ]
    unserved = {
        ward["ward_id"]: ward["population"]
        for ward in wards
        if (ward["population"] or 0) > 0
        and not any(is_within_radius(ward, row) for row in facilities)
    }
    coverage = {
        site["ward_id"]: [
            ward["ward_id"] for ward in wards if is_within_radius(site, ward)
        ]
        for site in wards
    }
    selected = []
    while unserved and len(selected) < 20:
        best = max(
            coverage,
            key=lambda site: sum(unserved.get(ward, 0) for ward in coverage[site]),
        )
        gains = [unserved.pop(ward) for ward in coverage[best] if ward in unserved]
        selected.append(
            (len(selected) + 1, best, len(gains), sum(gains), sum(unserved.values()))
        )
    return selected


def test_selection_stops_at_full_coverage(spark, odd_dir):
    expected = select_sites_greedily(odd_dir)
    assert expected[-1][-1] == 0
    assert_same_rows(new_site_selection(spark, odd_dir), expected)


def test_selects_twenty_sites_with_overlapping_coverage_and_ties(spark, data_dir):
    rng = random.Random(8)
    wards = [
        {
            "ward_id": ward_id,
            "population": rng.choice([None, 0, 100, 100, 200]),
            "longitude": 8 + rng.randrange(25) / 25,
            "latitude": 9 + rng.randrange(25) / 25,
        }
        for ward_id in range(250)
    ]
    facility_fields = {
        "operation_status": "Operational",
        "longitude": "8.5",
        "latitude": "9.5",
    }
    write_rows(data_dir, "wards", wards)
    write_rows(
        data_dir, "facility_records", [record(1, facility_code="F1", **facility_fields)]
    )
    expected = select_sites_greedily(data_dir)
    assert len(expected) == 20
    assert_same_rows(new_site_selection(spark, data_dir), expected)
