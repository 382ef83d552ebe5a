"""Test interrupted, resumed and repeated warehouse loads, and read consistency during them."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starloom.plans.warehouse.backfill import (
    OUTPUT_TABLES,
    CrawlArchive,
    scheduled_round_backfill,
)
from starloom.plans.warehouse.data_model import DOCTORS_REPORT, data_model_publish
from starloom.plans.warehouse.refresh import pages_to_report_refresh
from starloom.plans.warehouse.tables import (
    dim_contacts,
    fact_personnel,
    build_records_star,
)
from starloom.plans.warehouse.variants import hash_keyed_fact
from starloom.register.star import FACT, REGISTER_STAR
from starloom.sources.tables import read_table
from tests.brute_force import extract_slot_records, parse_uploaded_records
from tests.odd_tables import CRAWLS
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    collect_dicts,
    record,
    run_sql,
    run_named_query,
    stop,
    collect_tuples,
    write_listings,
    write_rows,
)


@pytest.fixture(scope="module")
def earlier_star(spark, odd_dir):
    return build_records_star(spark, odd_dir)


def assert_warehouse_matches_sql(warehouse, data_dir):
    for table, df in warehouse.tables().items():
        assert_same_rows(df, run_named_query(table, data_dir))


def assert_stored_in_key_order(table_dir):
    part_files = sorted(Path(table_dir).glob("part-*"))
    keys = [
        key
        for path in part_files
        for key in pq.read_table(path)["institution_key"].to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_refresh_resumes_from_first_incomplete_stage(
    spark, odd_rows, odd_dir, data_dir, output_dir
):
    def interrupt_after(stage):
        raise SimulatedInterruption(stage)

    for stage in ("extract", "load", "report"):
        with pytest.raises(SimulatedInterruption, match=stage):
            pages_to_report_refresh(spark, odd_dir, output_dir, interrupt_after)
    report_df = pages_to_report_refresh(spark, odd_dir, output_dir, interrupt_after)
    write_listings(data_dir, extract_slot_records(odd_rows))
    assert collect_dicts(report_df) == run_named_query(
        "report_facilities_with_doctors", data_dir
    )


def test_backfill_loads_only_new_crawls_and_crawls_with_late_records(
    spark, odd_rows, odd_dir, tmp_path, data_dir, output_dir
):
    records = odd_rows["facility_records"]
    for crawl in CRAWLS:
        crawl_records = [row for row in records if row["round_no"] == crawl]
        write_rows(tmp_path / f"crawl{crawl}", "facility_records", crawl_records)
    initial_records = [row for row in records if row["round_no"] == 1] + [
        record(999, crawl=2)
    ]
    write_rows(data_dir, "facility_records", initial_records)
    initial_log = collect_tuples(scheduled_round_backfill(spark, data_dir, output_dir))
    assert (2, "doctors_extract", 0) in initial_log

    archive = CrawlArchive(spark, output_dir)
    with pytest.raises(SimulatedInterruption):
        scheduled_round_backfill(spark, odd_dir, output_dir, on_table=stop)
    assert_same_rows(archive.load_log(), initial_log)

    expected = {
        (crawl, table): run_named_query(table, tmp_path / f"crawl{crawl}")
        for crawl in CRAWLS
        for table in OUTPUT_TABLES
    }
    load_log_df = scheduled_round_backfill(spark, odd_dir, output_dir)
    assert_same_rows(load_log_df, [(*key, len(rows)) for key, rows in expected.items()])
    assert [archive.loaded()[crawl].batch.number for crawl in CRAWLS] == [1, 2, 2, 2]
    for table in REGISTER_STAR.tables:
        assert_same_rows(archive.read(4, table), expected[4, table])

    scheduled_round_backfill(spark, odd_dir, output_dir, on_table=stop)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(CrawlArchive, "load", stop)
        scheduled_round_backfill(spark, odd_dir, output_dir, reload=[1])


def test_rerun_overwrites_dimension_and_returns_it_in_key_order(
    spark, as_if_large, sample_dir, odd_dir, output_dir
):
    for source in (sample_dir, odd_dir):
        assert collect_dicts(
            dim_contacts(spark, source, output_dir)
        ) == run_named_query("dim_contacts", source)


def test_fact_deduplicates_failed_listings_and_is_in_key_order(spark, data_dir):
    failed_records = [record(n) for n in range(30, 60)]
    valid_records = [record(n, facility_code=f"F{n}") for n in range(30)]
    write_rows(data_dir, "facility_records", valid_records + failed_records)
    keys = [
        row["institution_key"] for row in collect_dicts(fact_personnel(spark, data_dir))
    ]
    assert keys == list(range(1, 32))


def test_fact_is_written_in_key_order_with_skewed_institution_key(
    spark, as_if_large, data_dir, output_dir
):
    codes = [f"F{n % 90 if n % 2 else 45}" for n in range(400)]
    records = [
        record(n, facility_code=code, og_services=f"S{n}")
        for n, code in enumerate(codes)
    ]
    write_rows(data_dir, "facility_records", records)
    assert_same_rows(
        fact_personnel(spark, data_dir, output_dir), run_named_query(FACT, data_dir)
    )
    assert_stored_in_key_order(f"{output_dir}/{FACT}.parquet")


def test_data_model_is_visible_to_other_sessions(
    spark, odd_rows, odd_dir, data_dir, tmp_path
):
    write_rows(tmp_path / "none", "csv_files", [])
    empty_stats = collect_dicts(
        data_model_publish(spark, str(tmp_path / "none"), str(tmp_path), "analysts")
    )
    assert [row["row_count"] for row in empty_stats] == [0] * 64

    data_dictionary = collect_tuples(
        data_model_publish(spark, odd_dir, str(tmp_path), "analysts")
    )
    write_listings(data_dir, parse_uploaded_records(odd_rows["csv_files"]))
    column_metadata = {row[:2]: row[2:] for row in data_dictionary}
    days_table = "dim_days_of_operation"
    ts_type = "timestamp without time zone"
    for table, column, published_column, dtype, referenced_table in [
        (FACT, "do_key", (FACT, "DO_Key"), "integer", days_table),
        (FACT, "number_of_nm", (FACT, "Number_of_N/M"), "integer", None),
        (FACT, "number_of_jchew", (FACT, "Number_of_JCHEW"), "integer", None),
        ("dim_operational_day", "day", (days_table, "Days"), "text", None),
        (
            "dim_location",
            "latitude",
            ("dim_location", "Latitude"),
            "double precision",
            None,
        ),
        (
            "dim_institutions",
            "start_date",
            ("dim_institutions", "Start_Date"),
            ts_type,
            None,
        ),
    ]:
        values = [row[column] for row in run_named_query(table, data_dir)]
        counts = len(values), values.count(None), len(set(values) - {None})
        assert column_metadata[published_column] == (dtype, referenced_table, *counts)
    assert column_metadata["dim_specialized_services", "Service_Type"][-1] is None

    report_df = spark.newSession().sql(DOCTORS_REPORT.format(database="analysts"))
    expected = run_named_query("report_facilities_with_doctors", data_dir)
    assert collect_tuples(report_df) == [tuple(row.values()) for row in expected]


def test_hash_keyed_fact_matches_rank_keyed_fact_after_key_mapping(
    spark, odd_dir, output_dir
):
    fact_df = hash_keyed_fact(spark, odd_dir, output_dir)
    expected = run_named_query(FACT, odd_dir)
    for dim in REGISTER_STAR.dimensions:
        order_by = ", ".join(f"{name} NULLS FIRST" for name in dim.columns)
        members = run_sql(
            f"FROM {dim.table} ORDER BY {order_by}", f"{output_dir}/hash_keyed"
        )
        for row in expected:
            row[dim.key] = members[row[dim.key] - 1][dim.key]
    assert_same_rows(fact_df, expected)
