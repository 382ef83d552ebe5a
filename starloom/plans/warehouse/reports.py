"""Reports computed from the fact and dimension tables.

Each report takes the star schema's tables, persisted or not. The jobs at the end of this module
build those tables from the input, with only the keys and measures that their report needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower

from starloom.plans.warehouse.load import uploads_star
from starloom.plans.warehouse.tables import build_records_star
from starloom.register.fields import AREA, BEDS, COUNT_FIELDS, DOCTORS, STAFF, WEEKDAYS
from starloom.register.records import sum_counts
from starloom.register.star import (
    INSTITUTIONS,
    LISTING_DIMENSIONS,
    LOCATIONS,
    OPERATING_DAYS,
    REGISTER_STAR,
    SPECIALIZED_SERVICES,
    Dimensions,
    with_attributes,
)
from starloom.storage.scratch import materialize_as_table

VIEW_ATTRIBUTES = (
    "facility_code",
    "facility_name",
    "facility_level",
    *AREA,
    "phone_number",
    "day",
    "in_patient_services",
    "service_name",
)


def get_institutions_with_doctors(
    fact: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Return the key and name of each institution with a doctor in any fact row, sorted by key.

    Fact table keys are deduplicated first, so the join is one-to-one and cannot be skewed.
    """
    keys_with_doctors = (
        fact.where(col(DOCTORS) > 0).select("institution_key").distinct()
    )
    institution_names = institutions.select("institution_key", "facility_name")
    return institution_names.join(
        keys_with_doctors, "institution_key", "left_semi"
    ).orderBy("institution_key")


def build_reporting_view(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize the fact table with attributes from all six dimensions."""
    denormalized_df = with_attributes(fact, dimensions, VIEW_ATTRIBUTES)
    return denormalized_df.select("institution_key", *VIEW_ATTRIBUTES, BEDS, DOCTORS)


def aggregate_headcount_by_owner(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Sum beds and staff by state and ownership, deduplicating listings across days and services."""
    listings = fact.drop("do_key", "ss_key").distinct()
    return (
        with_attributes(listings, dimensions, ["state", "ownership"])
        .groupBy("state", "ownership")
        .agg(
            count("*").alias("entries"),
            F.sum(sum_counts(BEDS)).alias("beds"),
            F.sum(sum_counts(DOCTORS)).alias("doctors"),
            F.sum(sum_counts(*STAFF)).alias("all_staff"),
        )
    )


def compute_weekday_coverage(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count institutions with a doctor by state and service, in total and for each weekday.

    Pre-aggregating to one row per institution with a flag per day avoids eight distinct counts.
    """
    days = [day.lower() for day in WEEKDAYS]
    with_doctors_df = fact.where(col(DOCTORS) > 0)
    return (
        with_attributes(with_doctors_df, dimensions, ["state", "day", "service_name"])
        .where("service_name IS NOT NULL")
        .withColumn("day", lower("day"))
        .groupBy("state", "service_name", "institution_key")
        .agg(*[expr(f"bool_or(day = '{day}') AS {day}") for day in days])
        .groupBy("state", "service_name")
        .agg(
            count("*").alias("institutions"),
            *[count_if(day).alias(day) for day in days],
        )
    )


def report_facilities_with_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring report of institutions with at least one doctor on all scraped records."""
    star = build_records_star(
        spark, data_dir, REGISTER_STAR.narrowed([INSTITUTIONS], [DOCTORS])
    )
    return get_institutions_with_doctors(
        star.fact(), star.dimension(INSTITUTIONS.table)
    )


def star_reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the uploads' star schema into one wide table for analysts."""
    star = uploads_star(spark, data_dir)
    fact = materialize_as_table(star.fact().select(*REGISTER_STAR.keys, BEDS, DOCTORS))
    return build_reporting_view(fact, star.members)


def star_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum beds and staff by state and ownership from the uploads' star schema."""
    star = uploads_star(
        spark, data_dir, REGISTER_STAR.narrowed(LISTING_DIMENSIONS, COUNT_FIELDS)
    )
    return aggregate_headcount_by_owner(materialize_as_table(star.fact()), star.members)


def star_weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday doctor coverage by state and service from the uploads' star schema."""
    dimensions = [INSTITUTIONS, LOCATIONS, OPERATING_DAYS, SPECIALIZED_SERVICES]
    star = uploads_star(spark, data_dir, REGISTER_STAR.narrowed(dimensions, [DOCTORS]))
    return compute_weekday_coverage(materialize_as_table(star.fact()), star.members)
