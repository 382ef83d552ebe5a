"""Test approximate aggregates against exact results on the edge-case and sample registers."""

import math
from collections import Counter, defaultdict

import pytest

from starloom.plans.estimates.sketches import (
    INDIVIDUAL_FIELDS,
    approx_dimension_sizes,
    approx_placeholder_values,
    approx_staff_quantiles,
)
from starloom.register.star import LISTING_DIMENSIONS
from tests.support import assert_same_rows, run_named_query, stop, collect_tuples


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_dimension_sizes(spark, register_dir):
    keys_by_group = defaultdict(list)
    for row in run_named_query("keyed_records", register_dir):
        for dimension in LISTING_DIMENSIONS:
            for crawl in (row["round_no"], None):
                keys_by_group[dimension.table, crawl].append(row[dimension.key])
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_dimension_sizes(spark, register_dir))
    }
    assert actual == {
        group: (len(keys), approx_distinct_count(keys))
        for group, keys in keys_by_group.items()
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, register_dir):
    counts_by_group = defaultdict(list)
    for row in run_named_query("facility_counts", register_dir):
        if row["stated_count"] is not None:
            counts_by_group[row["facility_level"], row["field_name"]].append(
                row["stated_count"]
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_staff_quantiles(spark, register_dir))
    }
    assert actual.keys() == counts_by_group.keys()
    for group, (num_reporting, *estimates) in actual.items():
        assert num_reporting == len(counts_by_group[group])
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * num_reporting), 1)
            max_rank = math.ceil((quantile + 0.005) * num_reporting)
            assert estimate in sorted(counts_by_group[group])[min_rank - 1 : max_rank]


def test_placeholder_values(spark, register_dir):
    facilities = run_named_query("facilities", register_dir)
    value_counts = Counter(
        (name, row[name]) for row in facilities for name in INDIVIDUAL_FIELDS
    )
    expected = [
        (name, value, count)
        for (name, value), count in value_counts.items()
        if value is not None and count >= max(3, len(facilities) / 200)
    ]
    assert expected
    assert_same_rows(approx_placeholder_values(spark, register_dir), expected)
