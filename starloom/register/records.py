"""Cleaning rules, multi-valued fields and latest-record selection for scraped records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, expr, lit, lower, struct, transform

from starloom.functions.cleaning import (
    hyphenate_phone,
    to_double,
    to_integer,
    to_midnight,
)
from starloom.functions.lists import distinct_items
from starloom.operators.cleaning import Convert, Placeholders, Rewrite, clean
from starloom.operators.copies import reduce_repeated_keys
from starloom.operators.normalize import MultiValued, parse_sources
from starloom.operators.ordering import get_latest_per_key
from starloom.register.fields import (
    COORDINATES,
    COUNT_FIELDS,
    FIELDS,
    INTEGER_FIELDS,
    SERVICE_LISTS,
    SERVICE_TYPES,
    WEEKDAYS,
)
from starloom.sources.tables import has_full_scan_parallelism, read_table

TYPING_RULES = (
    Convert("unreadable", INTEGER_FIELDS, to_integer),
    Convert("unreadable", COORDINATES, to_double),
    Convert("unreadable", ("start_date",), to_midnight),
)
CLEANING_RULES = (
    Placeholders("empty_text", FIELDS, ("",)),
    Rewrite("phone_format", ("phone_number",), hyphenate_phone),
    # Sentinel values that the site shows when these two fields are missing.
    Placeholders(
        "sentinel", ("state_unique_id", "postal_address"), ("LAGOS", "+23401")
    ),
    Placeholders("empty_list", FIELDS, ("[]",)),
    *TYPING_RULES,
)

DAYS = MultiValued("day", ("days_of_operation",))
SERVICES = MultiValued(
    "service_name",
    SERVICE_LISTS,
    tag="service_type",
    labels=tuple(SERVICE_TYPES.values()),
)
MULTI_VALUED_FIELDS = (SERVICES, DAYS)

RECENCY_COLUMNS = ("scraped_at", "record_id")
IS_OPERATING = "operation_status = 'Operational'"


def apply_cleaning_rules(records: DataFrame) -> DataFrame:
    """Clean and cast any of the 56 register fields present in ``records``."""
    return clean(records, CLEANING_RULES)


def read_raw_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``record_id`` and the given columns, deduplicating redelivered records.

    For a large table, only the duplicated records are shuffled. A small table is shuffled in full,
    which also distributes it across all cores.
    """
    records = read_table(spark, data_dir, "facility_records").select(
        "record_id", *columns
    )
    if has_full_scan_parallelism(spark, data_dir, "facility_records"):
        return reduce_repeated_keys(records, ["record_id"], lambda df: df.distinct())
    return records.distinct()


def get_latest_records(
    records: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned latest record for each facility in each ``within`` group.

    Only the facility code is cleaned before deduplication, so superseded records skip the rest.
    """
    key = [*within, "facility_code"]
    dedup_columns = list(dict.fromkeys([*key, *RECENCY_COLUMNS]))
    keyed = apply_cleaning_rules(
        records.select(*dedup_columns, struct(*fields).alias("_raw"))
    )
    latest = get_latest_per_key(
        keyed.where("facility_code IS NOT NULL"), key, RECENCY_COLUMNS
    )
    return apply_cleaning_rules(latest.select(*dedup_columns, "_raw.*"))


def read_current_facilities(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read the given fields from the latest record per facility code, with list fields parsed."""
    records = read_table(spark, data_dir, "facility_records")
    return parse_sources(get_latest_records(records, fields), MULTI_VALUED_FIELDS)


def nullify_negative_counts(facilities: DataFrame) -> DataFrame:
    """Replace negative bed and staff counts with null, treating them as not reported."""
    count_columns = [name for name in facilities.columns if name in COUNT_FIELDS]
    replacements = {
        name: expr(f"if({name} < 0, NULL, {name})") for name in count_columns
    }
    return facilities.withColumns(replacements)


def sum_counts(*columns: str) -> Column:
    """Sum count columns row-wise as a bigint, treating null and negative values as zero."""
    return expr(" + ".join(f"greatest(bigint({name}), 0L)" for name in columns))


def offered_services() -> Column:
    """Return the distinct specialized services across a row's parsed service lists."""
    return distinct_items(*SERVICE_LISTS)


def open_weekdays() -> Column:
    """Return the distinct full weekday names in the parsed ``days_of_operation``, lowercased."""
    lowercase_days = transform("days_of_operation", lambda day: lower(day))
    return array_intersect(lowercase_days, lit([day.lower() for day in WEEKDAYS]))


def non_empty_service_lists() -> Column:
    """Return the names of a row's parsed service lists that contain at least one service."""
    names_sql = ", ".join(
        f"if(array_max({name}) <> '', '{name}', NULL)" for name in SERVICE_LISTS
    )
    return expr(f"array_compact(array({names_sql}))")
