"""Tests for the side-output tables that jobs write in addition to their result."""

from starloom.plans.quality.validation import record_validation
from starloom.plans.reports.oversight import licensed_directory
from starloom.plans.warehouse.variants import star_bridges
from starloom.register.fields import COUNT_FIELDS
from starloom.sources.csv_files import read_csv
from starloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, run_named_query


def test_every_record_is_either_accepted_or_quarantined(
    spark, odd_rows, odd_dir, output_dir
):
    record_validation(spark, odd_dir, output_dir)
    invalid_ids = {
        row["record_id"] for row in run_named_query("record_validation", odd_dir)
    }
    valid_ids = {row["record_id"] for row in odd_rows["facility_records"]} - invalid_ids
    for table, expected in {
        "accepted_records": valid_ids,
        "quarantined_records": invalid_ids,
    }.items():
        assert_same_rows(
            read_table(spark, output_dir, table).select("record_id"), zip(expected)
        )


def test_bridge_weights_sum_to_one_per_facility(spark, odd_dir, output_dir):
    star_bridges(spark, odd_dir, output_dir)
    fact_df = read_table(spark, output_dir, "fact_facilities")
    assert fact_df.columns == ["facility_code", *COUNT_FIELDS]
    for bridge in ("bridge_days", "bridge_services"):
        query = f"SELECT facility_code FROM {bridge} GROUP BY 1 HAVING abs(sum(weight) - 1) < 1e-9"
        assert_same_rows(fact_df.select("facility_code"), run_sql(query, output_dir))


def test_licensed_directory_is_partitioned_by_state(spark, odd_dir, output_dir):
    schema = licensed_directory(spark, odd_dir, output_dir).drop("state").schema.toDDL()
    expected = [
        row
        for row in run_named_query("licensed_directory", odd_dir)
        if row["state"] == "North"
    ]
    assert_same_rows(
        read_csv(spark, f"{output_dir}/directory/state=North", schema), expected
    )
