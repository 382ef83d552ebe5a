"""Build individual star schema tables from all scraped records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.copies import deduplicate_by_digest
from starloom.operators.star import (
    Dimension,
    Star,
    StarSchema,
    build_star,
    distinct_members,
    number_members,
)
from starloom.register import star as model
from starloom.register.fields import DOCTORS, FIELDS
from starloom.register.records import apply_cleaning_rules, read_raw_records
from starloom.register.star import FACT, REGISTER_STAR
from starloom.sources.tables import read_table, write_table

ITEM_COLUMNS = ("day", "service_type", "service_name")
DOCTORS_EXTRACT = "doctors"
# The extract is wide and unsorted, so min/max statistics slow writes and allow little data skipping.
EXTRACT_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# The fact table is sorted by its keys, so only their min/max statistics allow data skipping.
FACT_OPTIONS = {
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in REGISTER_STAR.measures
    },
    "parquet.size.statistics.enabled": "false",
}


def build_records_star(
    spark: SparkSession, data_dir: str, schema: StarSchema = REGISTER_STAR
) -> Star:
    """Build the star schema from ``facility_records``.

    Most listings are unchanged between crawls. Duplicates do not affect any output table, so they
    are dropped before cleaning, parsing and key lookups.
    """
    records = read_table(spark, data_dir, "facility_records")
    return build_star(
        apply_cleaning_rules(deduplicate_by_digest(records, schema.input_columns)),
        schema,
    )


def _build_star_by_record(
    spark: SparkSession, data_dir: str, schema: StarSchema = REGISTER_STAR
) -> Star:
    fields = [name for name in FIELDS if name in schema.input_columns]
    return build_star(
        apply_cleaning_rules(read_raw_records(spark, data_dir, fields)), schema
    )


def get_rows_with_doctors(star: Star) -> DataFrame:
    """Return normalized rows for listings with a doctor, using the full star schema's keys."""
    has_doctor = col(DOCTORS) > 0
    if star.keyed is None:
        # Filter early: large dimension lookups run as separate jobs, which blocks predicate pushdown.
        star = replace(star, parsed=star.parsed.where(has_doctor))
    return star.normalized_rows().where(has_doctor)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in first normal form with their six gap-free surrogate keys."""
    schema_without_measures = REGISTER_STAR.narrowed(REGISTER_STAR.dimensions)
    normalized_df = _build_star_by_record(
        spark, data_dir, schema_without_measures
    ).normalized_rows()
    return normalized_df.select("record_id", *ITEM_COLUMNS, *REGISTER_STAR.keys)


def doctors_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``doctors.parquet`` with all fields and keys of the listings that have a doctor."""
    with_doctors_df = get_rows_with_doctors(_build_star_by_record(spark, data_dir))
    return write_table(
        with_doctors_df, output_dir, DOCTORS_EXTRACT, EXTRACT_OPTIONS
    ).select(
        "record_id",
        "facility_code",
        "facility_name",
        *ITEM_COLUMNS,
        DOCTORS,
        *REGISTER_STAR.keys,
    )


def fact_personnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table of bed and staff counts, writing and returning it sorted by key."""
    fact = build_records_star(spark, data_dir).fact(in_order=True)
    write_table(fact, output_dir, FACT, FACT_OPTIONS)
    # Scans do not guarantee file order, and recomputing the explode is cheaper than re-sorting.
    return fact


def _replace_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, output_dir: str | None
) -> DataFrame:
    """Build one dimension from only the columns it needs, write it and return it sorted by key."""
    columns = REGISTER_STAR.narrowed([dimension]).input_columns
    records = apply_cleaning_rules(
        read_table(spark, data_dir, "facility_records").select(*columns)
    )
    members = number_members(
        distinct_members(records, REGISTER_STAR, dimension), dimension
    )
    write_table(members.frame, output_dir, dimension.table)
    return members.frame


def dim_institutions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the institutions dimension: identity, ownership, level and status."""
    return _replace_dimension(spark, data_dir, model.INSTITUTIONS, output_dir)


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the location dimension: areas, addresses and coordinates."""
    return _replace_dimension(spark, data_dir, model.LOCATIONS, output_dir)


def dim_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the contacts dimension: phone numbers, email addresses and websites."""
    return _replace_dimension(spark, data_dir, model.CONTACTS, output_dir)


def dim_operational_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the operating days dimension, preserving each day's source spelling."""
    return _replace_dimension(spark, data_dir, model.OPERATING_DAYS, output_dir)


def dim_common_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the common services dimension: the observed combinations of yes/no flags."""
    return _replace_dimension(spark, data_dir, model.COMMON_SERVICES, output_dir)


def dim_specialized_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the specialized services dimension. A name with several types keeps the first."""
    return _replace_dimension(spark, data_dir, model.SPECIALIZED_SERVICES, output_dir)
