"""Tests that streaming jobs match batch results despite out-of-order input and a simulated crash."""

import random
from pathlib import Path

import pytest

from starloom.register.fields import SERVICE_LISTS
from starloom.streaming.captures import (
    DIGEST_FIELDS,
    stream_crawl_health,
    stream_crawl_sessions,
    stream_listing_capture_join,
    stream_page_extraction,
)
from starloom.streaming.records import stream_area_staffing, stream_license_alerts
from starloom.streaming.uploads import stream_csv_to_star
from tests.brute_force import (
    find_rule_elements,
    deduplicate_rows,
    extract_span_texts,
    text_of,
)
from tests.support import assert_same_rows, run_named_query, write_rows

STREAMING_INPUTS = ("facility_records", "detail_pages", "listing_pages", "csv_files")


@pytest.fixture
def run_in_two_parts(spark, odd_rows, data_dir, output_dir):
    """Run a job on half the rows, delete its commits to simulate a crash, add the rest and restart."""
    rng = random.Random(4)
    shuffled = {
        table: rng.sample(odd_rows[table], len(odd_rows[table]))
        for table in STREAMING_INPUTS
    }
    write_rows(data_dir, "field_rules", odd_rows["field_rules"])

    def write_input_half(offset):
        for table, rows in shuffled.items():
            write_rows(data_dir, table, rows[offset::2])

    def run(job):
        write_input_half(0)
        job(spark, data_dir, output_dir)
        (commits_dir,) = Path(output_dir).glob("*/checkpoint/commits")
        for commit_file in commits_dir.iterdir():
            commit_file.unlink()
        write_input_half(1)
        return job(spark, data_dir, output_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    "job",
    [
        stream_area_staffing,
        stream_license_alerts,
        stream_crawl_health,
        stream_crawl_sessions,
        stream_listing_capture_join,
        stream_csv_to_star,
    ],
)
def test_stream_matches_batch_sql(run_in_two_parts, odd_dir, job):
    expected = run_named_query(job.__name__, odd_dir)
    assert expected
    assert_same_rows(run_in_two_parts(job), expected)


def test_each_capture_is_extracted_exactly_once(run_in_two_parts, odd_rows):
    expected = []
    for capture in deduplicate_rows(odd_rows["detail_pages"], "capture_id"):
        elements = find_rule_elements(capture["html"], odd_rows["field_rules"])
        matched_fields = [
            name for name, element in elements.items() if element is not None
        ]
        service_count = sum(
            len(extract_span_texts(elements[name]))
            for name in matched_fields
            if name in SERVICE_LISTS
        )
        digest_values = [text_of(elements[name]) or None for name in DIGEST_FIELDS]
        expected.append(
            (
                capture["capture_id"],
                capture["captured_at"],
                *digest_values,
                len(matched_fields),
                service_count,
            )
        )
    assert_same_rows(run_in_two_parts(stream_page_extraction), expected)
