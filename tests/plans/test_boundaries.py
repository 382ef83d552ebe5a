"""Boundary tests for the jobs' business rules, with hand-computed expected results."""

from datetime import datetime, timedelta

from starloom.plans.history.crawls import late_rows_restatement
from starloom.plans.history.timelines import status_transitions
from starloom.plans.ingest.uploads import infer_column_types
from starloom.plans.reports.opening_hours import weekly_opening_hours
from starloom.plans.reports.workforce import staffing_outliers
from starloom.register.fields import BEDS, DOCTORS, FIELDS
from tests.odd_tables import csv_text
from tests.support import assert_same_rows, record, write_rows


def write_facilities(data_dir, facilities):
    records = [
        record(i, facility_code=f"F{i}", **fields)
        for i, fields in enumerate(facilities)
    ]
    write_rows(data_dir, "facility_records", records)


def test_opening_hours(spark, data_dir):
    cases = [
        ("24 HRS", "Monday, MONDAY, Sunday", 24.0, 2, 48.0),
        ("12am - 12pm", "Friday", 12.0, 1, 12.0),
        ("10:30pm to 6am", "Friday", 7.5, 1, 7.5),
        ("08:00-08:00", "Mon - Fri", 24.0, 0, None),
        ("08:00-24:00", "Friday", None, 1, None),
        ("0am-1pm", None, None, 0, None),
    ]
    fields = ("hours_of_operation", "days_of_operation")
    write_facilities(data_dir, [dict(zip(fields, case)) for case in cases])
    expected = [(f"F{i}", *case[2:]) for i, case in enumerate(cases)]
    assert_same_rows(weekly_opening_hours(spark, data_dir), expected)


def test_count_at_upper_limit_is_not_an_outlier(spark, data_dir):
    # The upper limit is 12 for doctors (Q1 = Q3 = 2) and 28.75 for beds (Q1 = 1.25, Q3 = 3.75).
    doctors = [2, 2, 2, 2, 2, 2, 2, 12, 13]
    beds = [0, 1, 2, 3, 4, 29, -5, "two", ""]
    write_facilities(
        data_dir, [{DOCTORS: str(d), BEDS: str(b)} for d, b in zip(doctors, beds)]
    )
    expected = [("F8", DOCTORS, None, 13, 12.0), ("F5", BEDS, None, 29, 28.75)]
    assert_same_rows(staffing_outliers(spark, data_dir), expected)


def test_record_arriving_exactly_at_cutoff_is_late(spark, data_dir):
    cutoff = datetime(2024, 2, 1)
    before_cutoff = datetime(2024, 1, 31, 23, 59, 59, 999_999)
    records = [
        record(1, facility_code="A", state="North", number_of_doctors="3"),
        record(
            2, facility_code="A", state="South", number_of_doctors="4", landed_at=cutoff
        ),
        record(3, facility_code="B", number_of_doctors="-1", landed_at=before_cutoff),
    ]
    write_rows(data_dir, "facility_records", records)
    assert_same_rows(
        late_rows_restatement(spark, data_dir),
        [
            (1, "North", 1, 0, 3, 0, True),
            (1, "South", 0, 1, 0, 4, True),
            (1, None, 1, 1, 0, 0, False),
        ],
    )


def test_status_duration_spans_repeated_and_null_statuses(spark, data_dir):
    status_by_day = {0: "Open", 1: None, 2: "Open", 4.5: "Shut", 5: "Open", 6.5: "Shut"}
    start = datetime(2024, 1, 1)
    records = [
        record(
            i,
            facility_code="A",
            scraped_at=start + timedelta(days),
            operation_status=status,
        )
        for i, (days, status) in enumerate(status_by_day.items())
    ]
    write_rows(data_dir, "facility_records", records[::-1] * 2)
    expected = [("Open", "Shut", 2, 1, 3.0), ("Shut", "Open", 1, 1, 0.5)]
    assert_same_rows(status_transitions(spark, data_dir).drop("field_name"), expected)


def test_inferred_types(spark, data_dir):
    cases = [
        ("2147483647", "-2147483648", "int", False),
        ("2147483648", "0", "bigint", False),
        ("9223372036854775808", "+1", "double", True),
        ("0.5", "007", "double", True),
        ("2024-02-29", "0001-01-01", "date", False),
        ("2023-02-29", "", "string", False),
        (" 1", "01", "string", False),
        ("", "", "empty", False),
    ]
    listings = [
        {name: case[row] for name, case in zip(FIELDS, cases)} for row in (0, 1)
    ]
    write_rows(data_dir, "csv_files", [{"file_id": 1, "csv_text": csv_text(listings)}])
    result_df = infer_column_types(spark, data_dir).where(f"field_no <= {len(cases)}")
    assert_same_rows(
        result_df, [(1, field_no, *case[2:]) for field_no, case in enumerate(cases, 1)]
    )
