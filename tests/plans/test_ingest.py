"""Test upload parsing against Python's CSV reader, and merging of the three ingest channels."""

import pytest

from starloom.plans.ingest.channels import current_register, search_yield
from starloom.plans.ingest.uploads import csv_typed_ingest
from starloom.register.fields import CLEAN_TYPES
from starloom.sources.tables import read_table
from tests.brute_force import (
    deduplicate_rows,
    extract_slot_records,
    parse_uploaded_records,
)
from tests.support import (
    assert_same_rows,
    record,
    run_named_query,
    write_listings,
    write_rows,
)


def clean_listings_with_sql(listings, data_dir):
    write_listings(data_dir, listings)
    return sorted(
        run_named_query("clean_records", data_dir), key=lambda row: row["record_id"]
    )


@pytest.fixture(scope="module")
def listings(odd_rows, tmp_path_factory):
    """Return all cleaned listings with their channel and search metadata, oldest first."""
    uploads = sorted(
        parse_uploaded_records(odd_rows["csv_files"]), key=lambda row: row["file_id"]
    )
    channels = {
        "records": deduplicate_rows(odd_rows["facility_records"], "record_id"),
        "uploads": uploads,
        "pages": extract_slot_records(odd_rows, planned=False),
    }
    raw = [
        {**row, "channel": channel}
        for channel, rows in channels.items()
        for row in rows
    ]
    searches = {search["search_id"]: search for search in odd_rows["crawl_searches"]}
    raw.sort(key=lambda row: (row["search_id"] in searches, row["search_id"]))
    return [
        {
            **cleaned,
            "search_id": row["search_id"],
            "round_no": searches.get(row["search_id"], {}).get("round_no"),
            "channel": row["channel"],
        }
        for row, cleaned in zip(
            raw, clean_listings_with_sql(raw, tmp_path_factory.mktemp("listings"))
        )
    ]


def test_casts_valid_records_and_quarantines_malformed_records(
    spark, odd_rows, odd_dir, tmp_path
):
    records = list(parse_uploaded_records(odd_rows["csv_files"]))
    non_string_columns = [
        name for name, dtype in CLEAN_TYPES.items() if dtype != "string"
    ]
    expected = []
    for raw, cleaned in zip(records, clean_listings_with_sql(records, tmp_path)):
        expected.append({**raw, **{name: cleaned[name] for name in non_string_columns}})
        # Staging does not null out placeholders, so this value is still cast to a number.
        if raw["state_unique_id"] == "+23401":
            expected[-1]["state_unique_id"] = 23401
    staged_df = csv_typed_ingest(spark, odd_dir, str(tmp_path))
    assert dict(staged_df.dtypes) == {
        "file_id": "bigint",
        "record_no": "int",
        **CLEAN_TYPES,
    }
    assert_same_rows(staged_df, expected)

    assert_same_rows(
        read_table(spark, tmp_path, "bad_records").select(
            "file_name", "record_no", "reason"
        ),
        [
            ("uneven.csv", 13, "too_few_fields"),
            ("uneven.csv", 14, "too_many_fields"),
            ("cut_off.csv", 13, "ends_inside_quotes"),
        ],
    )


def test_keeps_listing_from_latest_search_across_channels(spark, odd_dir, listings):
    expected = deduplicate_rows(
        [row for row in listings if row["facility_code"]], "facility_code"
    )
    assert {row["channel"] for row in expected} == {"records", "uploads", "pages"}
    assert_same_rows(current_register(spark, odd_dir), expected)


def test_search_yield_matches_ingested_listing_counts(
    spark, odd_rows, odd_dir, listings
):
    expected = []
    for search in odd_rows["crawl_searches"]:
        search_listings = [
            row for row in listings if row["search_id"] == search["search_id"]
        ]
        usable_count = sum(row["facility_code"] is not None for row in search_listings)
        expected.append(
            (
                search["search_id"],
                search["round_no"],
                len(search_listings),
                usable_count,
            )
        )
    actual_df = search_yield(spark, odd_dir).select(
        "search_id", "round_no", "listings", "usable"
    )
    assert_same_rows(actual_df, expected)


def test_search_yield_counts_only_captured_slots_and_caps_ratio_at_one(
    spark, odd_rows, data_dir
):
    page_counts = {1: 1, 7: 2, 8: 1, 9: None}
    capture = {"capture_id": 1, "search_id": 7, "page_no": 1, "slot_no": 3}
    tables = {
        "field_rules": odd_rows["field_rules"],
        "crawl_searches": [
            {"search_id": key, "page_count": n} for key, n in page_counts.items()
        ],
        "detail_pages": [{**capture, "html": '<div id="unique_id">F1</div>'}] * 2,
        "facility_records": [
            record(0),
            *(record(n, facility_code="F2") for n in range(1, 23)),
        ],
        "csv_files": [],
    }
    for table, rows in tables.items():
        write_rows(data_dir, table, rows)
    assert_same_rows(
        search_yield(spark, data_dir).drop("round_no"),
        [
            (1, 20, 23, 22, 3, 1.0),
            (7, 40, 1, 1, 0, 0.025),
            (8, 20, 0, 0, 0, 0.0),
            (9, 0, 0, 0, 0, None),
        ],
    )
