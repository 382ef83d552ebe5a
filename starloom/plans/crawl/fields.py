"""Extract fields from captured pages and monitor extraction rule coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, expr, lit, nullif

from starloom.functions.columns import quoted
from starloom.functions.markup import Selector
from starloom.operators.extraction import (
    Items,
    Text,
    extract_field_rows,
    extract_fields,
)
from starloom.plans.crawl.rules import read_captures, read_field_rules
from starloom.sources.tables import read_table, repartition_if_small

PAGE_OUTLINE = (
    Text("title", Selector("title")),
    Text("heading", Selector("h1")),
    Text("footer", Selector("footer")),
    Text("advert", Selector("div", css_class="ad")),
    Text("contact", Selector("div", id="contact")),
    Items("menu", Selector("nav"), item_tag="a"),
)


def extract_scalar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the untrimmed text of each scalar field per capture. Missing fields are null."""
    rules = read_field_rules(spark, data_dir)
    extractors = [
        Text(rule.field_name, rule.element) for rule in rules if not rule.is_list
    ]
    rows = extract_field_rows(
        read_captures(spark, data_dir, []), extractors, "capture_id"
    )
    return rows.selectExpr("capture_id", "field_name", "value AS field_text")


def extract_service_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per list item. Empty lists yield item 0; missing lists yield no rows."""
    rules = read_field_rules(spark, data_dir)
    extractors = [
        Items(rule.field_name, rule.element) for rule in rules if rule.is_list
    ]
    captures = read_captures(spark, data_dir, [])
    return (
        extract_field_rows(captures, extractors, "capture_id", "array<string>")
        .where("value IS NOT NULL")
        .selectExpr(
            "capture_id", "field_name", "posexplode_outer(value) AS (place, item_text)"
        )
        .selectExpr(
            "capture_id", "field_name", "coalesce(place + 1, 0) AS item_no", "item_text"
        )
    )


def extraction_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's daily match rate to detect site layout changes.

    Captures that match no rule are treated as failed and excluded. A rule is flagged as broken
    when it matches fewer than half of that day's remaining captures.
    """
    extractors = [
        Text(rule.field_name, rule.element)
        for rule in read_field_rules(spark, data_dir)
    ]
    return (
        extract_field_rows(
            read_captures(spark, data_dir, ["captured_at"]), extractors, "capture_id"
        )
        .where("is_readable")
        .groupBy(col("captured_at").cast("date").alias("capture_date"), "field_name")
        .agg(
            expr("count(*) AS captures"),
            expr("count(value) AS found_count"),
            expr("count_if(value = '') AS empty_count"),
        )
        .selectExpr(
            "*",
            "found_count / captures AS found_share",
            "2 * found_count < captures AS is_broken",
        )
    )


def extract_any_site_fields(
    spark: SparkSession, data_dir: str, rules: Sequence[Text | Items] = PAGE_OUTLINE
) -> DataFrame:
    """Apply the given rules to arbitrary web pages, returning one flat row per page.

    Empty text becomes null. Each list yields an item count and a '|'-delimited string.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    columns = []
    for rule in rules:
        value = col(quoted(rule.name))
        if isinstance(rule, Items):
            columns.append(array_size(value).alias(f"{rule.name}_items"))
            columns.append(array_join(value, "|").alias(rule.name))
        else:
            columns.append(nullif(value, lit("")).alias(rule.name))
    extracted = extract_fields(repartition_if_small(pages, data_dir, "pages"), rules)
    return extracted.select("page_id", *columns)
