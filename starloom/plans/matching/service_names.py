"""Derive canonical names for specialized services from the spellings that facilities use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    regexp_replace,
    replace,
    struct,
    trim,
)

from starloom.functions.text import name_key, without_accents
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import lookup_join
from starloom.operators.normalize import parse_sources
from starloom.register.fields import SERVICE_LISTS
from starloom.register.records import SERVICES, apply_cleaning_rules, offered_services
from starloom.sources.tables import read_table
from starloom.storage.scratch import measure, materialize

# A vocabulary term needs this many facilities, and this share of the most frequent term's count.
MIN_FACILITY_COUNT = 5
MIN_FACILITY_SHARE = 0.002
CHARS_PER_EDIT = 6
MAX_EDIT_DISTANCE = 2


def _normalize_whitespace(name: Column) -> Column:
    return trim(regexp_replace(name, r"\p{IsWhite_Space}+", " "))


def _normalize_term(name: Column) -> Column:
    """Build a match key that ignores case, accents, whitespace and punctuation."""
    return name_key(replace(without_accents(name), lit("&"), lit("and")))


def resolve_canonical_names(spellings: DataFrame) -> DataFrame:
    """Map (service_name, facilities) to a ``canonical_name``, with the rule in ``matched_by``.

    - 'same' or 'spelling': the name is a vocabulary term or a spelling variant of one.
    - 'remark': it matches a term after removing text in parentheses.
    - 'typo': it fuzzy-matches a term, allowing one edit per six characters and at most two.
    - 'free_text': no match. Its spelling variants are merged, but it remains a separate service.
    """
    name = col("service_name")
    spellings = materialize(
        spellings.withColumns(
            {
                "text": coalesce(nullif(_normalize_term(name), lit("")), name),
                "bare": _normalize_term(regexp_replace(name, r"\([^()]*\)", "")),
            }
        )
    )
    terms = materialize(
        spellings.groupBy("text").agg(
            F.sum("facilities").alias("users"),
            min_by(_normalize_whitespace(name), struct(-col("facilities"), name)).alias(
                "label"
            ),
        )
    )
    max_frequency = terms.agg(F.max("users")).first()[0] or 0
    is_frequent = col("users") >= max(
        MIN_FACILITY_COUNT, MIN_FACILITY_SHARE * max_frequency
    )
    vocabulary = measure(terms.where(is_frequent))

    fuzzy_matches = edit_distance_join(
        terms.where(~is_frequent), vocabulary.frame, [], MAX_EDIT_DISTANCE
    )
    fuzzy_matches = fuzzy_matches.where(
        f"edits <= length(right_text) div {CHARS_PER_EDIT}"
    )
    typo_lookup = (
        lookup_join(
            fuzzy_matches.withColumnRenamed("right_text", "text"), vocabulary, ["text"]
        )
        .groupBy(col("left_text").alias("text"))
        .agg(expr("min_by(label, struct(edits, -users, label)) AS by_typo"))
    )
    remark_lookup = vocabulary.select(
        col("text").alias("bare"), col("label").alias("by_remark")
    )
    terms = terms.withColumn("known", is_frequent)
    joined = lookup_join(spellings, terms, ["text"], keys_from=spellings)
    joined = lookup_join(joined, remark_lookup, ["bare"], "left", keys_from=spellings)
    return lookup_join(
        joined, typo_lookup, ["text"], "left", keys_from=spellings
    ).selectExpr(
        "service_name",
        "if(known, label, coalesce(by_remark, by_typo, label)) AS canonical_name",
        "CASE WHEN known THEN if(service_name = label, 'same', 'spelling')"
        " WHEN by_remark IS NOT NULL THEN 'remark' WHEN by_typo IS NOT NULL THEN 'typo'"
        " ELSE 'free_text' END AS matched_by",
        "facilities",
    )


def canonical_service_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every service name ever listed to its canonical name for reporting.

    Spellings are weighted by distinct facility count, not by how often a facility was scraped.
    """
    records = read_table(spark, data_dir, "facility_records")
    facility_services = records.select("facility_code", *SERVICE_LISTS).distinct()
    spellings = (
        parse_sources(apply_cleaning_rules(facility_services), [SERVICES])
        .select("facility_code", explode(offered_services()).alias("service_name"))
        .groupBy("service_name")
        .agg(count_distinct("facility_code").alias("facilities"))
    )
    return resolve_canonical_names(spellings)
