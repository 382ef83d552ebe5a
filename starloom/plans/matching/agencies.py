"""Record linkage between other agencies' facility lists and the master list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, trim

from starloom.functions.text import digits, name_key
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import lookup_join
from starloom.plans.matching.networks import MIN_PHONE_DIGITS
from starloom.register.areas import area_key
from starloom.register.records import read_current_facilities
from starloom.sources.tables import read_table, write_table
from starloom.storage.scratch import materialize

MAX_NAME_EDIT_DISTANCE = 2
MATCH_COLUMNS = ["facility_name", "state", "lga", "phone_number"]
HAS_NAME_AND_AREA = "area_key IS NOT NULL AND text <> ''"


def _select_match_keys(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return df.select(
        *passthrough_columns,
        digits("phone_number").alias("phone"),
        area_key("state", "lga"),
        name_key("facility_name").alias("text"),
    )


def link_entries(entries: DataFrame, facilities: DataFrame) -> DataFrame:
    """Match each entry by code, then by a phone number unique to one facility, then by name.

    Fuzzy name matching is blocked by LGA and only runs on entries left unmatched by the two
    cheaper exact-match rules.
    """
    facilities = materialize(_select_match_keys(facilities, "facility_code"))
    code_lookup = facilities.selectExpr(
        "facility_code AS code", "facility_code AS by_code"
    )
    phone_lookup = (
        facilities.where(length("phone") >= MIN_PHONE_DIGITS)
        .groupBy("phone")
        .agg(expr("if(count(*) = 1, min(facility_code), NULL) AS by_phone"))
    )
    entries = entries.withColumn("code", trim("facility_code"))
    entries = _select_match_keys(entries, "entry_id", "list_name", "code")
    linked = lookup_join(
        entries.distinct(), code_lookup, ["code"], "left", keys_from=entries
    )
    linked = materialize(
        lookup_join(linked, phone_lookup, ["phone"], "left", keys_from=entries)
    )

    unmatched = linked.where(
        f"coalesce(by_code, by_phone) IS NULL AND {HAS_NAME_AND_AREA}"
    )
    candidates = facilities.where(HAS_NAME_AND_AREA)
    min_code_per_name = candidates.groupBy(
        "area_key", col("text").alias("right_text")
    ).agg(F.min("facility_code").alias("code"))
    fuzzy_matches = edit_distance_join(
        unmatched, candidates, ["area_key"], MAX_NAME_EDIT_DISTANCE
    )
    name_lookup = (
        lookup_join(fuzzy_matches, min_code_per_name, ["area_key", "right_text"])
        .groupBy("area_key", col("left_text").alias("text"))
        .agg(expr("min(struct(edits, code)).code AS by_name"))
    )
    return lookup_join(
        linked, name_lookup, ["area_key", "text"], "left", keys_from=linked
    ).selectExpr(
        "entry_id",
        "list_name",
        "coalesce(by_code, by_phone, by_name) AS matched_code",
        "coalesce(nvl2(by_code, 'code', NULL), nvl2(by_phone, 'phone', NULL),"
        " nvl2(by_name, 'name', 'none')) AS matched_by",
    )


def agency_list_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cross-reference from every agency entry to its registered facility, if any."""
    entries = read_table(spark, data_dir, "agency_entries")
    links = link_entries(
        entries, read_current_facilities(spark, data_dir, MATCH_COLUMNS)
    )
    return write_table(links, output_dir, "agency_links")
