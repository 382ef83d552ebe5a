"""Extract one raw record per planned listing slot from captured pages."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.extraction import ItemsLiteral, Text, extract_fields
from starloom.operators.ordering import get_latest_per_key
from starloom.plans.crawl.listings import PAGE_KEY, build_planned_pages
from starloom.plans.crawl.rules import FieldRule, read_captures, read_field_rules
from starloom.register.fields import FIELDS, LISTINGS_PER_PAGE
from starloom.sources.csv_files import write_csv
from starloom.sources.tables import read_table
from starloom.storage.scratch import create_scratch_folder, materialize

log = logging.getLogger(__name__)

SLOT_KEY = [*PAGE_KEY, "slot_no"]
RAW_CSV = "raw_csv"


def extract_slot_records(
    slots: DataFrame, captures: DataFrame, rules: Sequence[FieldRule]
) -> DataFrame:
    """Extract the 56 raw fields for each slot from its latest capture with non-empty HTML.

    Slots with no such capture keep a row with all fields null, so failed listings can be counted.
    """
    extractors = [
        (ItemsLiteral if rule.is_list else Text)(rule.field_name, rule.element)
        for rule in rules
        if rule.field_name in FIELDS
    ]
    field_exprs = dict.fromkeys(FIELDS, "string(NULL)")
    field_exprs.update(
        {extractor.name: f"nullif({extractor.name}, '')" for extractor in extractors}
    )
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    records = extract_fields(
        captures.where("html <> ''"), extractors, "capture_id"
    ).selectExpr(
        *SLOT_KEY, "captured_at", "capture_id", f"struct({struct_fields}) AS record"
    )
    # Records are already sorted by slot, and a sort-merge join keeps them distributed across tasks.
    latest = get_latest_per_key(records, SLOT_KEY, ["captured_at", "capture_id"]).hint(
        "merge"
    )
    return slots.join(latest, SLOT_KEY, "left").select(
        *SLOT_KEY, "capture_id", "record.*"
    )


def extract_planned_records(
    spark: SparkSession, data_dir: str, rules: Sequence[FieldRule]
) -> DataFrame:
    """Run `extract_slot_records` on all planned slots of searches with at least one capture."""
    started = read_table(spark, data_dir, "detail_pages").select("search_id").distinct()
    searches = read_table(spark, data_dir, "crawl_searches").join(
        started, "search_id", "left_semi"
    )
    slots = build_planned_pages(searches).select(
        *PAGE_KEY, F.expr(f"explode(sequence(1, {LISTINGS_PER_PAGE})) AS slot_no")
    )
    return extract_slot_records(
        slots, read_captures(spark, data_dir, [*SLOT_KEY, "captured_at"]), rules
    )


def extract_captured_records(
    spark: SparkSession, data_dir: str, rules: Sequence[FieldRule]
) -> DataFrame:
    """Run `extract_slot_records` on all slots that have a capture, planned or not."""
    slots = read_table(spark, data_dir, "detail_pages").select(*SLOT_KEY).distinct()
    return extract_slot_records(
        slots, read_captures(spark, data_dir, [*SLOT_KEY, "captured_at"]), rules
    )


def scrape_to_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the records of every search that has been started, and write them as the raw CSV."""
    started_at = time.monotonic()
    rules = read_field_rules(spark, data_dir)
    records = materialize(extract_planned_records(spark, data_dir, rules))

    headers = {rule.field_name: rule.csv_name for rule in rules}
    output_path = f"{output_dir or create_scratch_folder(spark)}/{RAW_CSV}"
    fields = records.drop(*SLOT_KEY, "capture_id")
    write_csv(fields.toDF(*[headers.get(name, name) for name in FIELDS]), output_path)
    log.info(
        "wrote the raw CSV to %s in %.1f s", output_path, time.monotonic() - started_at
    )
    return records
