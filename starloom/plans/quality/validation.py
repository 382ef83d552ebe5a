"""Validate records against the register's basic rules and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    expr,
    lit,
    size,
    when,
)

from starloom.functions.geo import is_located
from starloom.functions.lists import parse_list
from starloom.operators.joins import lookup_join
from starloom.register.areas import area_key
from starloom.register.fields import AREA, COUNT_FIELDS, FIELDS, WEEKDAYS
from starloom.register.records import apply_cleaning_rules, read_raw_records
from starloom.sources.tables import read_table, write_tables
from starloom.storage.scratch import materialize

IS_FAILED_LISTING = (
    f"coalesce({', '.join(f'string({name})' for name in FIELDS)}) IS NULL"
)


def _build_violation_conditions() -> dict[str, Column]:
    has_coordinate = expr("longitude IS NOT NULL OR latitude IS NOT NULL")
    unknown_days = array_except(
        parse_list(col("days_of_operation")), lit(["", *WEEKDAYS])
    )
    return {
        "missing_code": expr("facility_code IS NULL"),
        "missing_name": expr("facility_name IS NULL"),
        "negative_count": expr(f"least({', '.join(COUNT_FIELDS)}) < 0"),
        "bad_coordinates": has_coordinate
        & ~is_located(col("longitude"), col("latitude")),
        "future_start": expr("start_date > scraped_at"),
        "unknown_day": size(unknown_days) > 0,
        "unknown_area": concat(*AREA).isNotNull() & col("_is_official").isNull(),
    }


def with_rule_violations(records: DataFrame, wards: DataFrame) -> DataFrame:
    """Add ``broken_rules`` to cleaned records. Failed listings only report ``failed_listing``."""
    official_areas = wards.select(
        area_key(*AREA), lit(True).alias("_is_official")
    ).distinct()
    keyed_records = records.select("*", area_key(*AREA))
    violations = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in _build_violation_conditions().items()
            ]
        )
    )
    broken_rules = when(expr(IS_FAILED_LISTING), lit(["failed_listing"])).otherwise(
        violations
    )
    return (
        lookup_join(keyed_records, official_areas, ["area_key"], "left")
        .withColumn("broken_rules", broken_rules)
        .drop("area_key", "_is_official")
    )


def record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid records to separate tables and return one row per rule violation."""
    records = apply_cleaning_rules(
        read_raw_records(spark, data_dir, ["round_no", "scraped_at", *FIELDS])
    )
    validated = materialize(
        with_rule_violations(records, read_table(spark, data_dir, "wards"))
    )
    is_valid = size("broken_rules") == 0
    tables = {
        "accepted_records": validated.where(is_valid).drop("broken_rules"),
        "quarantined_records": validated.where(~is_valid),
    }
    return write_tables(tables, output_dir)["quarantined_records"].selectExpr(
        "record_id", "explode(broken_rules) AS rule_name", "facility_code"
    )
