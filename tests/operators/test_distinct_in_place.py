"""Tests for deduplicating a materialized table."""

import re

from starloom.operators.copies import ROWS_PER_BITMAP, deduplicate_by_digest
from starloom.plans.warehouse.tables import build_records_star
from starloom.storage.scratch import materialize_as_table
from tests.support import assert_same_rows, create_partitioned_df


def test_rows_differing_only_in_column_boundaries_stay_distinct(spark, at_both_sizes):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,", "b"),
        ("a", ",b"),
        (None, None),
        ("", ""),
    ]
    stored_df = materialize_as_table(
        create_partitioned_df(spark, rows * 3, "left string, `right.side` string")
    )
    assert_same_rows(
        deduplicate_by_digest(stored_df, stored_df.columns).toDF("left", "right"), rows
    )


def test_files_spanning_multiple_bitmaps_keep_all_distinct_rows(spark):
    distinct_count = 3 * ROWS_PER_BITMAP + 5
    ids_df = spark.range(0, 5 * ROWS_PER_BITMAP, 1, 2)
    stored_df = materialize_as_table(
        ids_df.selectExpr(f"string(id % {distinct_count}) AS text")
    )
    counts_df = deduplicate_by_digest(stored_df, ["text"]).selectExpr(
        "count(*)", "count(DISTINCT text)"
    )
    assert tuple(counts_df.first()) == (distinct_count, distinct_count)


def test_star_build_does_not_shuffle_full_listings(spark, odd_dir, stored_plans):
    build_records_star(spark, odd_dir)
    shuffles = re.findall(r"\bExchange hashpartitioning.*", "\n".join(stored_plans))
    assert shuffles and not [
        node for node in shuffles if "facility_code" in node and "lga" in node
    ]
