"""The register across all three ingestion channels: records, uploads and pages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key
from starloom.plans.crawl.rules import read_field_rules
from starloom.plans.crawl.scrape import extract_captured_records
from starloom.plans.ingest.records import RECORD_ID, good_records, read_upload_records
from starloom.register.fields import DOCTORS, LISTINGS_PER_PAGE
from starloom.register.records import apply_cleaning_rules, read_raw_records
from starloom.sources.tables import read_table

REGISTER_FIELDS = (
    "facility_code",
    "facility_name",
    "state",
    "lga",
    "operation_status",
    DOCTORS,
)


def read_delivered_listings(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read the cleaned ``fields``, search_id and channel of all listings, including failed ones.

    ``place`` is the sort key for listings within one channel and search.
    """
    records = read_raw_records(spark, data_dir, ["search_id", *fields])
    uploads = read_upload_records(spark, data_dir, latest_only=True, keep=["search_id"])
    uploads = good_records(uploads, ["search_id", *RECORD_ID])
    rules = [
        rule for rule in read_field_rules(spark, data_dir) if rule.field_name in fields
    ]
    channels = {
        "records": (records, ["record_id"]),
        "uploads": (uploads, RECORD_ID),
        "pages": (
            extract_captured_records(spark, data_dir, rules),
            ["page_no", "slot_no"],
        ),
    }
    listings = [
        df.select(
            "search_id",
            lit(channel).alias("channel"),
            array(*order_columns).cast("array<bigint>").alias("place"),
            *fields,
        )
        for channel, (df, order_columns) in channels.items()
    ]
    return apply_cleaning_rules(reduce(DataFrame.union, listings))


def current_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's listing from its latest search, across all channels.

    Reports based only on scraped records miss crawls that still exist only as uploads or pages.
    """
    listings = read_delivered_listings(spark, data_dir, REGISTER_FIELDS)
    searches = read_table(spark, data_dir, "crawl_searches").drop(
        "base_link", "page_count"
    )
    enriched_listings = lookup_join(
        listings.where("facility_code IS NOT NULL"), searches, ["search_id"], "left"
    )
    recency_columns = ["round_no", "started_at", "search_id", "channel", "place"]
    latest_listings = get_latest_per_key(
        enriched_listings, ["facility_code"], recency_columns
    )
    return latest_listings.select(*REGISTER_FIELDS, "round_no", "search_id", "channel")


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per planned search to identify searches that never ran or mostly failed.

    Uncaptured slots contribute no listings. A listing is usable if it has a facility code.
    ``usable_share`` is the fraction of planned slots filled by usable listings, and
    ``beyond_plan`` counts listings in excess of the planned slots.
    """
    listing_counts = (
        read_delivered_listings(spark, data_dir, ["facility_code"])
        .groupBy("search_id")
        .agg(expr("count(*) AS listings"), expr("count(facility_code) AS usable"))
    )
    return (
        read_table(spark, data_dir, "crawl_searches")
        .join(listing_counts, "search_id", "left")
        .fillna(0, ["listings", "usable"])
        .selectExpr(
            "search_id",
            "round_no",
            f"greatest(page_count, 0) * {LISTINGS_PER_PAGE}L AS planned_slots",
            "listings",
            "usable",
            "greatest(listings - planned_slots, 0) AS beyond_plan",
            "try_divide(least(usable, planned_slots), planned_slots) AS usable_share",
        )
    )
