"""Test extraction from edge-case pages against Python's built-in HTML parser."""

from collections import defaultdict
from pathlib import Path

import pytest

from starloom.functions.markup import Selector
from starloom.operators.extraction import Items, Text
from starloom.plans.crawl.fields import (
    extract_any_site_fields,
    extract_scalar_fields,
    extract_service_lists,
    extraction_rule_coverage,
)
from starloom.plans.crawl.listings import (
    listing_detail_mismatches,
    listing_rows,
    refetch_queue,
)
from starloom.plans.crawl.scrape import RAW_CSV, scrape_to_raw_csv
from starloom.register.fields import SERVICE_LISTS
from starloom.sources.csv_files import read_csv
from starloom.sources.tables import RAW_RECORD_SCHEMA, read_table
from tests.brute_force import (
    find_rule_elements,
    extract_listing_cells,
    deduplicate_rows,
    extract_slot_records,
    extract_span_texts,
    text_of,
)
from tests.support import assert_same_rows, run_named_query, write_rows


def get_page_key(row):
    return row["search_id"], row["page_no"]


@pytest.fixture(scope="module")
def captures(odd_rows):
    """Return deduplicated captures with the ``elements`` matched by the field rules."""
    return [
        {
            **capture,
            "elements": find_rule_elements(capture["html"], odd_rows["field_rules"]),
        }
        for capture in deduplicate_rows(odd_rows["detail_pages"], "capture_id")
    ]


@pytest.fixture(scope="module")
def fetches(odd_rows):
    """Return successful fetches with their parsed ``listings``, oldest first."""
    successful_fetches = [
        {**fetch, "listings": extract_listing_cells(fetch["html"])}
        for fetch in deduplicate_rows(odd_rows["listing_pages"], "fetch_id")
        if fetch["http_status"] == 200 and fetch["html"] is not None
    ]
    return sorted(
        successful_fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )


def test_scalar_fields(spark, odd_dir, captures):
    expected = [
        (capture["capture_id"], name, text_of(element))
        for capture in captures
        for name, element in capture["elements"].items()
        if name not in SERVICE_LISTS
    ]
    assert_same_rows(extract_scalar_fields(spark, odd_dir), expected)


def test_service_lists(spark, odd_dir, captures):
    expected = [
        (capture["capture_id"], name, *item)
        for capture in captures
        for name in SERVICE_LISTS
        if (element := capture["elements"][name]) is not None
        for item in list(enumerate(extract_span_texts(element), 1)) or [(0, None)]
    ]
    assert_same_rows(extract_service_lists(spark, odd_dir), expected)


def test_rule_coverage(spark, odd_dir, captures):
    texts_by_date_and_field = defaultdict(list)
    for capture in captures:
        if any(element is not None for element in capture["elements"].values()):
            for name, element in capture["elements"].items():
                texts_by_date_and_field[capture["captured_at"].date(), name].append(
                    text_of(element)
                )
    expected = []
    for key, texts in texts_by_date_and_field.items():
        match_count = len(texts) - texts.count(None)
        coverage = match_count / len(texts)
        expected.append(
            (*key, len(texts), match_count, texts.count(""), coverage, coverage < 0.5)
        )
    assert_same_rows(extraction_rule_coverage(spark, odd_dir), expected)


def test_new_field_rule_requires_no_code_change(spark, odd_rows, data_dir):
    rule = {"field_name": "beds/ward.no", "tag_name": "EM", "element_id": "it's"}
    write_rows(data_dir, "field_rules", [{**odd_rows["field_rules"][0], **rule}])
    capture = {"capture_id": 5, "html": '<em id="it&#39;s">12</em>'}
    write_rows(data_dir, "detail_pages", [{**odd_rows["detail_pages"][0], **capture}])
    assert_same_rows(
        extract_scalar_fields(spark, data_dir), [(5, "beds/ward.no", "12")]
    )
    assert_same_rows(extract_service_lists(spark, data_dir), [])


def test_all_planned_slots_round_trip_through_raw_csv(
    spark, odd_rows, odd_dir, output_dir
):
    expected = list(extract_slot_records(odd_rows))
    assert_same_rows(scrape_to_raw_csv(spark, odd_dir, output_dir), expected)
    assert_same_rows(
        read_csv(spark, f"{output_dir}/{RAW_CSV}", RAW_RECORD_SCHEMA), expected
    )
    header = ",".join(rule["csv_name"] for rule in odd_rows["field_rules"]).encode()
    part_files = Path(output_dir, RAW_CSV).glob("*.csv")
    assert {path.read_bytes().splitlines()[0] for path in part_files} == {header}


def test_extracts_listings_from_result_pages(spark, odd_dir, fetches):
    expected = [
        (fetch["fetch_id"], slot_no, *get_page_key(fetch), *cells)
        for fetch in fetches
        for slot_no, cells in fetch["listings"].items()
    ]
    assert_same_rows(listing_rows(spark, odd_dir), expected)


def test_refetch_queue(spark, odd_dir, output_dir, fetches, captures):
    listings = {get_page_key(fetch): fetch["listings"] for fetch in fetches}
    valid_captures = [
        capture for capture in captures if "view_details" in (capture["html"] or "")
    ]
    captured = {
        (get_page_key(capture), capture["slot_no"]) for capture in valid_captures
    }
    expected = []
    for planned_page in run_named_query("search_page_urls", odd_dir):
        key = get_page_key(planned_page)
        missing = ",".join(
            str(slot) for slot in listings.get(key, ()) if (key, slot) not in captured
        )
        if planned_page["round_no"] == 7 and (missing or key not in listings):
            reason = "slots_missing" if missing else "page_missing"
            expected.append((*key, planned_page["url"], reason, missing or None))
    assert {row[3] for row in expected} == {"page_missing", "slots_missing"}
    assert_same_rows(refetch_queue(spark, odd_dir, output_dir), expected)
    assert_same_rows(read_table(spark, output_dir, "refetch_queue"), expected)


def test_detects_listing_and_detail_code_mismatches(spark, odd_dir, fetches, captures):
    expected = []
    for capture in captures:
        page_fetches = [
            fetch for fetch in fetches if get_page_key(fetch) == get_page_key(capture)
        ]
        earlier = [
            fetch
            for fetch in page_fetches
            if fetch["fetched_at"] <= capture["captured_at"]
        ]
        cells = earlier and earlier[-1]["listings"].get(capture["slot_no"])
        detail_code = text_of(capture["elements"]["facility_code"])
        if cells and detail_code and cells[3] not in (None, detail_code):
            expected.append(
                (capture["capture_id"], earlier[-1]["fetch_id"], cells[3], detail_code)
            )
    assert expected
    assert_same_rows(listing_detail_mismatches(spark, odd_dir), expected)


def test_any_site_extraction_with_default_and_custom_rules(spark, data_dir):
    pages = [
        "<title>T &amp; C</title><h1></h1><nav><a>x</a><a></a><p><a>x</a></nav>"
        "<div class='big ad'>buy</div><div id=contact> us </div><footer>end",
        "<nav>nothing</nav>",
        None,
    ]
    write_rows(
        data_dir,
        "pages",
        [{"page_id": i, "html": html} for i, html in enumerate(pages)],
    )
    expected = [
        (0, "T & C", None, "end", "buy", " us ", 3, "x||x"),
        (1, *[None] * 5, 0, ""),
        (2, *[None] * 7),
    ]
    assert_same_rows(extract_any_site_fields(spark, data_dir), expected)

    rules = [
        Text("first.link", Selector("a")),
        Items("notes", Selector("nav"), item_tag="P"),
    ]
    expected = [(0, "x", 1, "x"), (1, None, 0, ""), (2, None, None, None)]
    assert_same_rows(extract_any_site_fields(spark, data_dir, rules), expected)
    with pytest.raises(ValueError, match="named differently"):
        extract_any_site_fields(spark, data_dir, [Text("Page_Id", Selector("a"))])
