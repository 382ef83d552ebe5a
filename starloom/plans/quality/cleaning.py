"""Clean scraped records, parse their list fields and convert them to first normal form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.operators.cleaning import rule_hits
from starloom.operators.normalize import parse_sources, to_first_normal_form
from starloom.register.fields import DOCTORS, FIELDS, LIST_FIELDS
from starloom.register.records import (
    CLEANING_RULES,
    MULTI_VALUED_FIELDS,
    apply_cleaning_rules,
    read_raw_records,
)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, with placeholders nulled, phones formatted and numbers cast."""
    return apply_cleaning_rules(
        read_raw_records(spark, data_dir, ["round_no", "scraped_at", *FIELDS])
    )


def parse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's seven list fields into numbered items. Empty lists yield item 0."""
    return (
        parse_sources(
            apply_cleaning_rules(read_raw_records(spark, data_dir, LIST_FIELDS)),
            MULTI_VALUED_FIELDS,
        )
        .unpivot("record_id", list(LIST_FIELDS), "field_name", "items")
        .selectExpr(
            "record_id", "field_name", "posexplode_outer(items) AS (place, item)"
        )
        .selectExpr(
            "record_id",
            "field_name",
            "coalesce(place + 1, 0) AS item_no",
            "nullif(item, '') AS item_text",
        )
    )


def first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, operating day and typed service. Empty lists yield null items."""
    records = apply_cleaning_rules(
        read_raw_records(spark, data_dir, ["facility_code", DOCTORS, *LIST_FIELDS])
    )
    return to_first_normal_form(records, MULTI_VALUED_FIELDS).select(
        "record_id", "facility_code", "day", "service_type", "service_name", DOCTORS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cleaning rule's changes per crawl and field to surface silent data loss."""
    records = read_raw_records(spark, data_dir, ["round_no", *FIELDS])
    group_keys = ["round_no", "field_name", "rule_name"]
    return (
        rule_hits(records, CLEANING_RULES, ["round_no"])
        .groupBy(*group_keys, "raw_value")
        .agg(expr("count(*) AS records"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(records) AS hits"),
            expr("count(*) AS distinct_values"),
            expr("min(raw_value) AS example_value"),
        )
    )
