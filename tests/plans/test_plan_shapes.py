"""Check physical plans for column pruning, predicate pushdown, shuffles and Python UDFs."""

import re

from starloom.plans.crawl.fields import extract_scalar_fields
from starloom.plans.crawl.listings import listing_rows, search_page_urls
from starloom.plans.quality.cleaning import first_normal_form
from starloom.plans.reports.oversight import license_compliance
from starloom.plans.warehouse.tables import build_records_star
from starloom.register.fields import DOCTORS, STATUSES
from starloom.register.star import CONTACTS, OPERATING_DAYS, REGISTER_STAR
from starloom.storage import files
from tests.support import get_executed_plan


def find_shuffles(plan):
    return re.findall(r"\bExchange .*", plan)


def test_first_normal_form_uses_one_shuffle_and_no_python_udfs(spark, odd_dir):
    plan = get_executed_plan(first_normal_form(spark, odd_dir))
    assert len(find_shuffles(plan)) == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_search_page_urls_require_no_shuffle(spark, odd_dir):
    assert not find_shuffles(get_executed_plan(search_page_urls(spark, odd_dir)))


def test_report_scan_prunes_unused_columns(spark, odd_dir):
    scan = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(license_compliance(spark, odd_dir)),
    )
    expected = {"record_id", "scraped_at", "facility_code", "state", "lga", *STATUSES}
    assert set(re.findall(r"(\w+)#", scan[1])) == expected


def test_http_status_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(http_status,200)" in get_executed_plan(listing_rows(spark, odd_dir))


def test_large_html_table_is_not_shuffled_before_extraction(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(files, "size_in_bytes", lambda *_: 10**12)
    _, pre_extraction_plan = get_executed_plan(
        extract_scalar_fields(spark, odd_dir)
    ).split("MapInArrow")
    assert not find_shuffles(pre_extraction_plan)


def test_exploded_fact_rows_are_not_shuffled_even_when_sorted(spark, odd_dir):
    schema = REGISTER_STAR.narrowed([CONTACTS, OPERATING_DAYS], [DOCTORS])
    star = build_records_star(spark, odd_dir, schema)
    for ordered in (False, True):
        post_explode_plan, _ = get_executed_plan(star.fact(ordered)).split("Generate ")
        assert "HashAggregate" in post_explode_plan and not find_shuffles(
            post_explode_plan
        )
    assert get_executed_plan(star.normalized_rows()).count("Join") == 2
    assert get_executed_plan(star.keyed_once().normalized_rows()).count("Join") == 1
