"""Test deduplication, canonical service names and ward matching. Misspellings are synthetic."""

import random
from itertools import combinations

from starloom.plans.matching.duplicates import (
    approx_similar_listings,
    merge_duplicate_facilities,
    select_named_sites,
    build_spanning_edges,
)
from starloom.plans.matching.service_names import canonical_service_names
from starloom.plans.matching.wards import official_ward_assignment
from starloom.register.fields import COORDINATES
from starloom.register.records import read_current_facilities
from starloom.sources.tables import read_table
from tests.brute_force import jaccard, trigrams
from tests.support import (
    assert_same_rows,
    record,
    run_named_query,
    collect_tuples,
    write_rows,
)


def listing_texts(data_dir):
    for row in run_named_query("facilities", data_dir):
        parts = row["facility_name"], row["physical_location"]
        if None not in parts:
            alphanumeric = [
                ch for ch in "".join(parts).lower() if ch.isalpha() or ch.isdecimal()
            ]
            yield row["facility_code"], "".join(alphanumeric)


def test_similar_listings_against_brute_force(spark, register_dir):
    shingles = {
        code: trigrams(text)
        for code, text in listing_texts(register_dir)
        if len(text) >= 3
    }
    true_pairs = {
        (code_a, code_b, similarity)
        for code_a, code_b in combinations(sorted(shingles), 2)
        if (similarity := jaccard(shingles[code_a], shingles[code_b])) >= 0.8
    }
    actual = collect_tuples(approx_similar_listings(spark, register_dir))
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(actual) <= true_pairs
    assert len(actual) == len(set(actual)) >= 0.95 * len(true_pairs) > 0


def site(record_id, name, east_km, north_km, **fields):
    """Build a facility record at the given offsets from a reference point on the equator."""
    coords = {
        "longitude": f"{8 + east_km / 111.195:.8f}",
        "latitude": f"{north_km / 111.195:.8f}",
    }
    return record(
        record_id, facility_code=f"F{record_id}", facility_name=name, **coords, **fields
    )


def test_merge_matches_brute_force_near_distance_threshold(spark, data_dir):
    rng = random.Random(3)
    offsets = [(0.26 * (group % 8), 0.27 * (group // 8)) for group in range(40)] * 6
    sites = [
        site(n, "Hope Clinic", east + 0.08 * rng.random(), north + 0.08 * rng.random())
        for n, (east, north) in enumerate(offsets)
    ]
    write_rows(data_dir, "facility_records", sites)
    expected = run_named_query("merge_duplicate_facilities", data_dir)
    assert 5 < len({row["master_code"] for row in expected}) < 38
    assert_same_rows(merge_duplicate_facilities(spark, data_dir), expected)


def test_merges_large_duplicate_cluster_without_generating_all_pairs(
    spark, data_dir, output_dir
):
    rng = random.Random(3)
    duplicates = [
        site(n, "Hope Clinic", 0.3 * rng.random(), 0.3 * rng.random())
        for n in range(1, 20_001)
    ]
    oldest = site(0, "Hope Clinik", 0, 0, number_of_doctors="4")
    write_rows(data_dir, "facility_records", [oldest, *duplicates])
    facilities_df = read_current_facilities(
        spark, data_dir, ["facility_name", *COORDINATES]
    )
    assert build_spanning_edges(select_named_sites(facilities_df)).count() < 1.05 * len(
        duplicates
    )

    merge_duplicate_facilities(spark, data_dir, output_dir)
    merged_row = ("F20000", 20_001, "Hope Clinic", None, None, 4)
    assert_same_rows(read_table(spark, output_dir, "merged_facilities"), [merged_row])
    master_counts_df = (
        read_table(spark, output_dir, "master_codes").groupBy("master_code").count()
    )
    assert_same_rows(master_counts_df, [merged_row[:2]])


def test_maps_service_spelling_variants_to_canonical_name(spark, data_dir):
    expected = [
        ("Wound Care", "Wound Care", "same", 9),
        (" wound CARE.", "Wound Care", "spelling", 1),
        ("Wound Care (night)", "Wound Care", "remark", 1),
        ("Wuond Care", "Wuond Care", "free_text", 1),
        ("Wond Care", "Wound Care", "typo", 2),
        ("Ear & Nose", "Ear & Nose", "same", 6),
        ("Éar and nose", "Ear & Nose", "spelling", 1),
        ("Urology", "Urology", "same", 5),
        ("Virology", "Virology", "same", 5),
        ("Bone  Setting ", "Bone Setting", "free_text", 2),
        ("bone setting", "Bone Setting", "free_text", 1),
        ("?", "?", "free_text", 1),
    ]
    facility_services = [
        (f"F{n}", name) for name, _, _, count in expected for n in range(count)
    ]
    repeated_scrapes = [("F0", "Wond Care")] * 50
    records = [
        record(n, facility_code=code, medical_services=repr([name]))
        for n, (code, name) in enumerate(facility_services + repeated_scrapes)
    ]
    write_rows(data_dir, "facility_records", [*records, record(999)])
    assert_same_rows(canonical_service_names(spark, data_dir), expected)


def test_ward_assignment_prefers_name_match_over_coordinates(spark, data_dir):
    official_wards = [("Ọyo", "Hill", 0), ("Ọyo", "Hall", 10), ("Kano", "Hill", 100)]
    wards = [
        dict(
            ward_id=i,
            state=state,
            lga="A",
            ward=ward,
            longitude=8 + km / 111.195,
            latitude=0.0,
        )
        for i, (state, ward, km) in enumerate(official_wards)
    ]
    cases = [
        (" oyo ", "HILL", 10, 0, "name"),
        ("Kano", None, 0, 2, "name"),
        ("Ọyo", "Hell", 6, 1, "coordinates"),
        (None, "Hill", 11, 0, "coordinates"),
        ("Ọyo", "Hell", 100, None, "none"),
        ("Elsewhere", "Hill", 125.0004, 2, "coordinates"),
        ("Elsewhere", "Hill", 125.002, None, "none"),
    ]
    sites = [
        site(n, None, km, 0, state=s, ward=w)
        for n, (s, w, km, _, _) in enumerate(cases)
    ]
    write_rows(data_dir, "wards", wards)
    write_rows(data_dir, "facility_records", sites)
    actual_df = official_ward_assignment(spark, data_dir).drop("state", "lga", "ward")
    assert_same_rows(actual_df, [(f"F{n}", *case[3:]) for n, case in enumerate(cases)])
