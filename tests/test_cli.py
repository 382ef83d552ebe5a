"""End-to-end CLI tests, from raw files to reports, using synthetic facilities."""

import pytest

from starloom import catalog
from starloom.cli import main
from starloom.register.fields import DOCTORS
from starloom.sources.tables import read_table
from tests.odd_tables import csv_text
from tests.support import assert_same_rows, run_named_query

LISTINGS = [
    {"facility_code": "F1", "facility_name": "Hope", DOCTORS: "0", "number_of_nm": "5"},
    {
        "facility_code": "F2",
        "facility_name": "Grace",
        DOCTORS: "2",
        "days_of_operation": "a, b",
    },
    {},
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    uploads_dir = tmp_path_factory.mktemp("uploads")
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    (uploads_dir / "first.csv").write_text(csv_text(LISTINGS[:2]))
    (uploads_dir / "second.csv").write_text(csv_text(LISTINGS[1:]) + "cut,off")
    main(["load", f"{uploads_dir}/*.csv", str(warehouse_dir), "--source", "files"])
    return str(warehouse_dir)


def test_load_quarantines_bad_records(spark, warehouse):
    bad_records_df = read_table(spark, warehouse, "bad_records")
    assert_same_rows(
        bad_records_df.select("record_no", "record_text"), [(3, "cut,off")]
    )


def test_check(warehouse, capsys):
    main(["check", warehouse])
    assert "|institution_key|3|0|0|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_report(spark, warehouse, output_dir):
    main(["report", warehouse, "--save", output_dir])
    assert_same_rows(spark.read.parquet(output_dir), [(3, "Grace")])


def test_sql_accepts_data_model_names(warehouse, capsys):
    statement = """
        SELECT "Facility_Name", "Number_of_N/M" FROM fact_personnel NATURAL JOIN dim_institutions
        WHERE "Facility_Key" = 2"""
    main(["sql", warehouse, statement])
    assert "|Hope|5|" in capsys.readouterr().out.replace(" ", "")


def test_run_writes_job_result(spark, odd_dir, output_dir):
    main(["run", "search_page_urls", odd_dir, output_dir])
    result_df = read_table(spark, f"{output_dir}/results", "search_page_urls")
    assert_same_rows(result_df, run_named_query("search_page_urls", odd_dir))
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nothing", odd_dir, output_dir])


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.jobs())
    assert all(line.endswith(".") for line in lines)
