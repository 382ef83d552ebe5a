"""Data profiling: column completeness and functional dependency checks.

Both use map-side partial aggregation to count values, so a heavily skewed value is shuffled only
once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.register.fields import DOCTORS, FIELDS
from starloom.register.records import apply_cleaning_rules, read_raw_records

# (determinant, dependent): functional dependencies assumed by a normalized model of the register.
ASSUMED_DEPENDENCIES = (
    ("facility_code", "facility_name"),
    ("facility_code", DOCTORS),
    ("registration_no", "facility_code"),
    ("phone_number", "facility_code"),
    ("ward", "lga"),
    ("lga", "state"),
    ("ownership_type", "ownership"),
)


def profile_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile string columns per group: null, blank and distinct counts, max length and mode."""
    return (
        df.unpivot(list(by), list(columns), "field_name", "value")
        .groupBy(*by, "field_name", "value")
        .agg(expr("count(*) AS uses"))
        .groupBy(*by, "field_name")
        .agg(
            expr("sum(uses) AS records"),
            expr("sum(if(value IS NULL, uses, 0)) AS null_count"),
            expr("sum(if(value IN ('', '[]'), uses, 0)) AS blank_count"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr("min_by(value, nvl2(value, struct(-uses, value), NULL)) AS top_value"),
            expr("max(nvl2(value, uses, 0)) AS top_count"),
        )
    )


def check_dependencies(
    df: DataFrame, by: Sequence[str], dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count violations of each (determinant, dependent) functional dependency, per group.

    ``records_to_fix`` is the minimum number of records that must change for the dependency to
    hold. Records with a null on either side are ignored.
    """
    stack_args = ", ".join(
        f"'{determinant}', '{dependent}', nvl2({dependent}, string({determinant}), NULL),"
        f" nvl2({determinant}, string({dependent}), NULL)"
        for determinant, dependent in dependencies
    )
    group_keys = [*by, "determinant", "dependent"]
    return (
        df.selectExpr(
            *by,
            f"stack({len(dependencies)}, {stack_args}) AS (determinant, dependent, lhs, rhs)",
        )
        .groupBy(*group_keys, "lhs", "rhs")
        .agg(expr("count(*) AS records"))
        .groupBy(*group_keys, "lhs")
        .agg(expr("sum(records) - max(records) AS outvoted"))
        .groupBy(*group_keys)
        .agg(
            expr("count(lhs) AS determinant_values"),
            expr("count_if(outvoted > 0) AS violating_values"),
            expr("sum(outvoted) AS records_to_fix"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of every raw field, per crawl."""
    records = read_raw_records(spark, data_dir, ["round_no", *FIELDS])
    return profile_columns(records, ["round_no"], FIELDS)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's violations of the functional dependencies a normalized model assumes."""
    columns = sorted(
        {name for dependency in ASSUMED_DEPENDENCIES for name in dependency}
    )
    records = apply_cleaning_rules(
        read_raw_records(spark, data_dir, ["round_no", *columns])
    )
    return check_dependencies(records, ["round_no"], ASSUMED_DEPENDENCIES)
