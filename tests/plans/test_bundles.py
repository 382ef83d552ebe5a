"""Tests for service bundles (frequent itemsets), checked against brute-force subset counts."""

import math
import random

from starloom.plans.reports.bundles import service_bundles
from tests.brute_force import services_by_facility, count_subsets
from tests.support import assert_same_rows, record, write_rows


def compute_expected_bundles(data_dir):
    baskets = services_by_facility(data_dir).values()
    counts = count_subsets(baskets)
    for bundle, count in counts.items():
        if count >= 20 and 50 * count >= len(baskets):
            expected_support = math.prod(
                counts[service,] / len(baskets) for service in bundle
            )
            yield "; ".join(bundle), len(bundle), count, count / len(
                baskets
            ) / expected_support


def test_bundles_match_brute_force_on_edge_case_lists(spark, odd_dir):
    expected = list(compute_expected_bundles(odd_dir))
    assert expected
    assert_same_rows(service_bundles(spark, odd_dir), expected)


def test_two_percent_support_threshold_is_inclusive(spark, data_dir):
    rng = random.Random(2)
    baskets = [["just", "enough"]] * 30 + [["too", "few"]] * 29
    baskets += [
        rng.sample("abcdefÉ𝔘", rng.randrange(8)) for _ in range(1500 - len(baskets))
    ]
    records = [
        record(i, facility_code=f"F{i}", dental_services=repr(services))
        for i, services in enumerate(baskets)
    ]
    write_rows(data_dir, "facility_records", records)
    expected = list(compute_expected_bundles(data_dir))
    assert {"enough; just", "few; too"} & {row[0] for row in expected} == {
        "enough; just"
    }
    assert_same_rows(service_bundles(spark, data_dir), expected)


def test_returns_no_bundles_with_too_few_facilities(spark, data_dir):
    write_rows(
        data_dir,
        "facility_records",
        [record(1, facility_code="F1", og_services="Births")],
    )
    assert_same_rows(service_bundles(spark, data_dir), [])


def test_long_list_below_min_support_is_not_expanded_into_subsets(spark, data_dir):
    rare_services = ", ".join(f"service {i}" for i in range(60))
    records = [
        record(
            i, facility_code=f"F{i}", og_services=rare_services if i < 180 else "Births"
        )
        for i in range(12_000)
    ]
    write_rows(data_dir, "facility_records", records)
    assert_same_rows(service_bundles(spark, data_dir), [("Births", 1, 11_820, 1.0)])
