"""Comparisons between consecutive crawls."""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, lead, max_by, struct, when

from starloom.functions.columns import int_map_literal
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import count_rows_by_period, add_group_row_numbers
from starloom.register.fields import DOCTORS, FIELDS
from starloom.register.records import (
    RECENCY_COLUMNS,
    apply_cleaning_rules,
    sum_counts,
    get_latest_records,
)
from starloom.register.star import INSTITUTIONS
from starloom.sources.tables import read_table


def compare_consecutive_crawls(
    df: DataFrame, crawls: Collection[int], key_columns: Sequence[str]
) -> DataFrame:
    """Turn (round_no, key, value) into (round_no, key, before, after) for all crawls but the first.

    ``before`` is the key's value in the previous crawl in ``crawls``. Either side is null if the key
    is absent from that crawl. A key has at most one row per crawl, so window partitions stay small.
    """
    next_crawl_map = int_map_literal(dict(pairwise(crawls)), "int")
    crawl, value = col("round_no"), col("value")
    key_window = Window.partitionBy(*key_columns).orderBy("round_no")
    is_in_previous = next_crawl_map[lag(crawl).over(key_window)] == crawl
    is_in_next = next_crawl_map[crawl].eqNullSafe(lead(crawl).over(key_window))
    return (
        df.select(
            *key_columns,
            crawl,
            value,
            when(is_in_previous, lag(value).over(key_window)).alias("last_value"),
            when(~is_in_next, next_crawl_map[crawl]).alias("gone_in"),
        )
        .selectExpr(
            *key_columns,
            "stack(2, round_no, last_value, value, gone_in, value, NULL)"
            " AS (round_no, before, after)",
        )
        .where(col("round_no") > min(crawls, default=0))
    )


def round_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities added, removed or changed in each crawl, with the changed fields."""
    records = read_table(spark, data_dir, "facility_records")
    fields = [name for name in FIELDS if name != "facility_code"]
    snapshots = get_latest_records(records, fields, within=["round_no"]).select(
        "round_no", "facility_code", struct(*fields).alias("value")
    )
    changed_fields_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in fields
    )
    return (
        compare_consecutive_crawls(
            snapshots, count_rows_by_period(records, "round_no"), ["facility_code"]
        )
        .where("NOT before <=> after")
        .selectExpr(
            "round_no",
            "facility_code",
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_type",
            f"if(change_type = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        )
    )


def key_remap_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old to new institution keys, as a full reload per crawl shifts rank-based keys."""
    records = read_table(spark, data_dir, "facility_records")
    columns = INSTITUTIONS.columns
    members = apply_cleaning_rules(records.select("round_no", *columns)).distinct()
    keyed_members = add_group_row_numbers(members, ["round_no"], columns, "value")
    return compare_consecutive_crawls(
        keyed_members, count_rows_by_period(records, "round_no"), columns
    ).selectExpr(
        "round_no",
        "int(before) AS old_key",
        "int(after) AS new_key",
        "facility_code",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'dropped'"
        " WHEN before = after THEN 'kept' ELSE 'shifted' END AS outcome",
    )


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's state totals at month close and restated with late-arriving records."""
    records = read_table(spark, data_dir, "facility_records")
    cutoff_dates = records.groupBy("round_no").agg(
        expr("add_months(trunc(date(min(scraped_at)), 'month'), 1) AS closed_on")
    )
    valid_records = apply_cleaning_rules(
        records.select(
            "round_no", "facility_code", "landed_at", *RECENCY_COLUMNS, "state", DOCTORS
        )
    ).where("facility_code IS NOT NULL")
    report_values = struct("state", sum_counts(DOCTORS).alias("doctors"))
    recency = struct(*RECENCY_COLUMNS)
    is_on_time = expr("date(landed_at) < closed_on")
    return (
        lookup_join(valid_records, cutoff_dates, ["round_no"], keys_from=records)
        .groupBy("round_no", "facility_code")
        .agg(
            max_by(report_values, when(is_on_time, recency)).alias("reported"),
            max_by(report_values, recency).alias("final"),
        )
        .selectExpr(
            "round_no", "stack(2, false, reported, true, final) AS (is_final, figures)"
        )
        .where("figures IS NOT NULL")
        .groupBy("round_no", "figures.state")
        .agg(
            expr("count_if(NOT is_final) AS reported_facilities"),
            expr("count_if(is_final) AS final_facilities"),
            expr("sum(if(is_final, 0, figures.doctors)) AS reported_doctors"),
            expr("sum(if(is_final, figures.doctors, 0)) AS final_doctors"),
        )
        .selectExpr(
            "*",
            "reported_facilities <> final_facilities OR reported_doctors <> final_doctors"
            " AS is_restated",
        )
    )
