"""Tests that each job with a validation query matches that query's result in DuckDB."""

import pytest

from starloom import catalog
from starloom.checking_sql import SQL_DIR
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    record,
    run_named_query,
    write_rows,
)

JOBS = catalog.jobs()
JOBS_WITH_SQL = sorted(
    path.stem for path in SQL_DIR.rglob("*.sql") if path.stem in JOBS
)


def assert_job_matches_sql(spark, name, data_dir, stored_plans=()):
    expected = run_named_query(name, data_dir)
    result_df = JOBS[name](spark, data_dir)
    assert expected, "the tables give this job nothing to do"
    assert sorted(result_df.columns) == sorted(expected[0])
    assert_same_rows(result_df, expected)
    for unscalable_op in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
    ):
        assert not [
            plan
            for plan in (get_executed_plan(result_df), *stored_plans)
            if unscalable_op in plan
        ]


@pytest.mark.parametrize("name", ["staff_by_area_rollup", "ownership_level_cube"])
def test_totals_are_zero_when_no_rows_qualify(spark, data_dir, name):
    write_rows(data_dir, "facility_records", [record(1)])
    for table in ("csv_files", "field_rules"):
        write_rows(data_dir, table, [])
    assert_job_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "report_facilities_with_doctors",
        "star_weekday_coverage",
        "institution_history",
        "licensed_directory",
        "agency_list_linkage",
    ],
)
def test_matches_sql_on_sample_register_without_broadcast_joins(
    spark, as_if_large, sample_dir, name
):
    assert_job_matches_sql(spark, name, sample_dir)
