"""Build search result page URLs, extract their listings and reconcile them with captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, size

from starloom.functions.markup import Selector
from starloom.operators.extraction import (
    TableCells,
    Text,
    extract_fields,
    extract_fields_deduplicated,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key, with_previous_value
from starloom.plans.crawl.rules import read_captures
from starloom.register.fields import AREA, LISTINGS_PER_PAGE
from starloom.sources.tables import read_table, repartition_if_small, write_table

PAGE_KEY = ["search_id", "page_no"]
RESULT_TABLE = TableCells("listings", Selector("table", id="hosp"))
# A listing's cells are a row number, these fields, and the button that opens its details.
LISTED_FIELDS = (*AREA, "facility_code", "facility_name", "facility_level", "ownership")
CELLS_PER_LISTING = len(LISTED_FIELDS) + 2
CAPTURED_CODE = Text("captured_code", Selector("div", id="unique_id"))
HAS_DETAILS_EXPR = "coalesce(contains(html, 'view_details'), false)"


def build_planned_pages(searches: DataFrame) -> DataFrame:
    """Return one row per result page of each search, with its URL."""
    return (
        searches.where("page_count > 0")
        .withColumn("page_no", expr("explode(sequence(1, page_count))"))
        .selectExpr(*PAGE_KEY, "round_no", "concat(base_link, page_no, '#') AS url")
    )


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every result page that the planned searches will fetch."""
    return build_planned_pages(read_table(spark, data_dir, "crawl_searches"))


def _read_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = read_table(spark, data_dir, "listing_pages")
    successful = fetches.where("http_status = 200 AND html IS NOT NULL").drop(
        "http_status"
    )
    return repartition_if_small(successful, data_dir, "listing_pages")


def _extract_listed_codes(fetches: DataFrame) -> DataFrame:
    """Extract each fetch's facility codes in slot order, with null for non-listing rows."""
    code_expr = f"cells[{LISTED_FIELDS.index('facility_code') + 1}]"
    codes_expr = (
        f"transform(slice(coalesce(listings, array()), 1, {LISTINGS_PER_PAGE}),"
        f" cells -> if(size(cells) >= {CELLS_PER_LISTING}, {code_expr}, NULL)) AS codes"
    )
    extracted = extract_fields(fetches, [RESULT_TABLE], "fetch_id")
    return extracted.selectExpr(*PAGE_KEY, "fetched_at", "fetch_id", codes_expr)


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listings from the 20 slots of each successfully fetched result page."""
    fetches = _read_successful_fetches(spark, data_dir).drop("fetched_at")
    field_exprs = [
        f"nullif(cells[{i}], '') AS {name}" for i, name in enumerate(LISTED_FIELDS, 1)
    ]
    return (
        extract_fields_deduplicated(fetches, [RESULT_TABLE], "fetch_id")
        .selectExpr(
            "*",
            f"posexplode(slice(listings, 1, {LISTINGS_PER_PAGE})) AS (place, cells)",
        )
        .where(size("cells") >= CELLS_PER_LISTING)
        .selectExpr("fetch_id", "place + 1 AS slot_no", *PAGE_KEY, *field_exprs)
    )


def refetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest crawl's pages that have no successful fetch or have uncaptured listings."""
    searches = read_table(spark, data_dir, "crawl_searches")
    latest_round, min_search_id = searches.selectExpr(
        "max(round_no)", "min_by(search_id, struct(-bigint(round_no), search_id))"
    ).first()
    searches = searches.where(col("round_no") == latest_round)
    # Predicate pushdown lets the scans skip files that contain only earlier crawls' HTML.
    pushdown_filter = col("search_id") >= min_search_id
    fetches = _read_successful_fetches(spark, data_dir).where(pushdown_filter)
    search_ids = searches.select("search_id")
    fetches = lookup_join(
        fetches, search_ids, ["search_id"], "left_semi", keys_from=fetches
    )
    listed_codes = get_latest_per_key(
        _extract_listed_codes(fetches), PAGE_KEY, ["fetched_at", "fetch_id"]
    )
    captured_slots = (
        read_table(spark, data_dir, "detail_pages")
        .where(pushdown_filter)
        .where(f"slot_no BETWEEN 1 AND {LISTINGS_PER_PAGE} AND {HAS_DETAILS_EXPR}")
        .groupBy(*PAGE_KEY)
        .agg(collect_set("slot_no").alias("done"))
    )
    expected_slots = (
        "array_compact(transform(codes, (code, place) -> nvl2(code, place + 1, NULL)))"
    )
    queue = (
        build_planned_pages(searches)
        .join(listed_codes, PAGE_KEY, "left")
        .join(captured_slots, PAGE_KEY, "left")
        .withColumn(
            "missing", expr(f"array_except({expected_slots}, coalesce(done, array()))")
        )
        .where("fetch_id IS NULL OR array_size(missing) > 0")
        .selectExpr(
            *PAGE_KEY,
            "url",
            "if(fetch_id IS NULL, 'page_missing', 'slots_missing') AS reason",
            "array_join(CAST(missing AS array<string>), ',') AS missing_slots",
        )
    )
    return write_table(queue, output_dir, "refetch_queue")


def listing_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures whose facility code differs from the listing in the page's preceding fetch.

    This as-of join unions fetches and captures into one timeline per page and forward-fills each
    fetch, which avoids joining a capture to every fetch of its page.
    """
    fetches = _extract_listed_codes(
        _read_successful_fetches(spark, data_dir)
    ).selectExpr(
        *PAGE_KEY,
        "fetched_at AS moment",
        "false AS is_capture",
        "fetch_id AS id",
        "struct(fetch_id, codes) AS fetch",
    )
    pages = read_captures(spark, data_dir, [*PAGE_KEY, "slot_no", "captured_at"])
    captures = (
        extract_fields(pages, [CAPTURED_CODE], "capture_id")
        .where("captured_code <> '' AND slot_no >= 1")
        .withColumnsRenamed({"captured_at": "moment", "capture_id": "id"})
        .withColumn("is_capture", lit(True))
    )
    timeline = fetches.unionByName(captures, allowMissingColumns=True).distinct()
    return (
        with_previous_value(
            timeline, PAGE_KEY, ["moment", "is_capture", "id"], "fetch", "last_fetch"
        )
        .where("is_capture")
        .selectExpr(
            "id AS capture_id",
            "last_fetch.fetch_id",
            "get(last_fetch.codes, slot_no - 1) AS listed_code",
            "captured_code",
        )
        .where("listed_code NOT IN ('', captured_code)")
    )
