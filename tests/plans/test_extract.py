"""Test the Parquet output and query plan of the doctors extract."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from starloom.plans.warehouse.tables import doctors_extract
from tests.support import assert_same_rows, record, run_named_query, write_rows


def test_extract_omits_column_statistics_and_remains_filterable(
    spark, data_dir, output_dir
):
    records = [
        record(n, facility_code=f"F{n}", number_of_doctors=str(n)) for n in range(4)
    ]
    write_rows(data_dir, "facility_records", records)
    extract_df = doctors_extract(spark, data_dir, output_dir)
    filtered_df = extract_df.where(
        "facility_code >= 'F2' AND number_of_doctors < 3 AND day IS NULL"
    )
    assert_same_rows(filtered_df.select("record_id"), [(2,)] * 6)
    footers = map(pq.read_metadata, Path(output_dir).glob("doctors.parquet/part-*"))
    column_chunks = [
        footer.row_group(0).column(0) for footer in footers if footer.num_rows
    ]
    assert column_chunks and not any(chunk.is_stats_set for chunk in column_chunks)


def test_filters_to_listings_with_doctors_before_key_lookup(
    spark, as_if_large, stored_plans, data_dir
):
    counts = enumerate([None, "many", "0", "-1", "2", "3"])
    records = [
        record(n, facility_code=f"F{n}", number_of_doctors=count) for n, count in counts
    ]
    without_code = record(9, number_of_doctors="1", days_of_operation="Monday,,Monday")
    write_rows(data_dir, "facility_records", [*records, records[-1], without_code])
    extract_df = doctors_extract(spark, data_dir)
    (aggregation_plan,) = [
        plan for plan in stored_plans if "keys=[_institution_key_hash" in plan
    ]
    assert re.search(r"Filter .*number_of_doctors#\d+ > 0", aggregation_plan)
    assert_same_rows(extract_df, run_named_query("doctors_extract", data_dir))
