"""Bed and staffing reports: totals, shares, rankings and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
    try_divide,
)

from starloom.operators.joins import lookup_join
from starloom.register.areas import area_key
from starloom.register.fields import AREA, BEDS, COUNT_FIELDS, DOCTORS, STAFF
from starloom.register.records import (
    IS_OPERATING,
    read_current_facilities,
    sum_counts,
    nullify_negative_counts,
)
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize

NURSING_STAFF = ("number_of_nurses", "number_of_midwifes", "number_of_nm")
TOP_N_FACILITIES = 10
OUTLIER_IQR_MULTIPLIER = 10


def _with_placeholder_row(facilities: DataFrame) -> DataFrame:
    """Add a null row that affects no aggregate, as Spark omits the grand total on empty input."""
    placeholder_df = facilities.sparkSession.range(0, 1, 1, 1).drop("id")
    return facilities.unionByName(placeholder_df, allowMissingColumns=True)


def staff_by_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up facility, bed and staff counts by ward, LGA and state, with a grand total."""
    level_expr = "elt(bit_count(grouping_id()) + 1, 'ward', 'lga', 'state', 'all')"
    measures = {
        "facilities": expr("int(facility_code IS NOT NULL)"),
        "beds": sum_counts(BEDS),
        "doctors": sum_counts(DOCTORS),
        "nurses": sum_counts("number_of_nurses"),
        "all_staff": sum_counts(*STAFF),
    }
    return (
        _with_placeholder_row(
            read_current_facilities(spark, data_dir, [*AREA, *COUNT_FIELDS])
        )
        .withColumns(measures)
        .rollup(*AREA)
        .agg(
            expr(level_expr).alias("area_level"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .where("facilities > 0 OR area_level = 'all'")
        .select("area_level", *AREA, *measures)
    )


def ownership_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facilities by state, ownership, level and status, with all subtotals.

    The bits of ``rolled_up`` (8, 4, 2, 1) distinguish a rolled-up column from a null in the data.
    """
    cube_cols = ["state", "ownership", "facility_level", "operation_status"]
    facilities = read_current_facilities(spark, data_dir, [*cube_cols, BEDS, DOCTORS])
    return (
        _with_placeholder_row(nullify_negative_counts(facilities))
        .cube(*cube_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("facility_code").alias("facilities"),
            count_if(col(DOCTORS) > 0).alias("with_doctor"),
            F.sum(sum_counts(BEDS)).alias("beds"),
            avg(DOCTORS).alias("mean_doctors"),
        )
        .where(f"facilities > 0 OR bit_count(rolled_up) = {len(cube_cols)}")
        .select(
            "rolled_up", *cube_cols, "facilities", "with_doctor", "beds", "mean_doctors"
        )
    )


def cadre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profession's share of the workforce by state and level."""
    group_cols = ["state", "facility_level"]
    total_staff = F.sum("staff").over(Window.partitionBy(*group_cols))
    return (
        read_current_facilities(spark, data_dir, [*group_cols, *STAFF])
        .unpivot(group_cols, list(STAFF), "cadre", "stated")
        .groupBy(*group_cols, "cadre")
        .agg(
            expr("count_if(stated >= 0) AS reporting"),
            expr("count_if(stated > 0) AS staffed"),
            F.sum(sum_counts("stated")).alias("staff"),
        )
        .withColumn("staff_share", try_divide("staff", total_staff))
    )


def top_facilities_by_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten facilities by doctor count, with their share of the state total.

    Spark applies the limit on ``place`` in every task before shuffling, so no single task has to
    process all of a state's facilities.
    """
    facilities = read_current_facilities(
        spark, data_dir, ["state", "facility_name", DOCTORS]
    )
    with_doctors_df = materialize(facilities.where(col(DOCTORS) > 0))
    rank_window = Window.partitionBy("state").orderBy(desc(DOCTORS), "facility_code")
    ranked_df = with_doctors_df.withColumn("place", row_number().over(rank_window))
    top_facilities = ranked_df.where(col("place") <= TOP_N_FACILITIES)
    state_totals = with_doctors_df.groupBy("state").agg(
        F.sum(DOCTORS).alias("state_doctors")
    )
    return lookup_join(
        top_facilities, state_totals, ["state"], skewed=False
    ).selectExpr(
        "state",
        "place",
        "facility_code",
        "facility_name",
        DOCTORS,
        f"{DOCTORS} / state_doctors AS state_share",
    )


def workforce_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute doctors, nursing staff and beds at operating facilities per 10,000 people, by LGA."""
    measures = {
        "doctors": sum_counts(DOCTORS),
        "nurses": sum_counts(*NURSING_STAFF),
        "beds": sum_counts(BEDS),
    }
    fields = ["state", "lga", "operation_status", DOCTORS, *NURSING_STAFF, BEDS]
    lga_totals = (
        read_current_facilities(spark, data_dir, fields)
        .where(IS_OPERATING)
        .groupBy(area_key("state", "lga"))
        .agg(
            count("*").alias("facilities"),
            *[F.sum(measures[name]).alias(name) for name in measures],
        )
    )
    return (
        read_table(spark, data_dir, "wards")
        .groupBy("state", "lga")
        .agg(F.sum(sum_counts("population")).alias("population"))
        .select("*", area_key("state", "lga"))
        .join(lga_totals, "area_key", "left")
        .selectExpr(
            "state",
            "lga",
            "population",
            "nvl(facilities, 0) AS facilities",
            *[
                f"try_divide(1e4 * nvl({name}, 0), population) AS {name}_per_10k"
                for name in measures
            ],
        )
    )


def unpivot_reported_counts(facilities: DataFrame) -> DataFrame:
    """Unpivot to one row per facility and non-negative count, keeping the facility level."""
    unpivoted_df = facilities.unpivot(
        ["facility_code", "facility_level"],
        list(COUNT_FIELDS),
        "field_name",
        "stated_count",
    )
    return unpivoted_df.where("stated_count >= 0")


def staffing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts more than ten IQRs above the upper quartile for the facility's level.

    Exact quartiles are computed from a histogram, whose size scales with the number of distinct
    values rather than the number of facilities.
    """
    group_cols = ["facility_level", "field_name"]
    counts = unpivot_reported_counts(
        materialize(
            read_current_facilities(spark, data_dir, ["facility_level", *COUNT_FIELDS])
        )
    )
    thresholds = (
        counts.groupBy(*group_cols, "stated_count")
        .count()
        .groupBy(*group_cols)
        .agg(expr("percentile(stated_count, array(0.25, 0.75), count) AS q"))
        .selectExpr(
            *group_cols,
            f"q[1] + {OUTLIER_IQR_MULTIPLIER} * greatest(q[1] - q[0], 1) AS upper_limit",
        )
    )
    return (
        lookup_join(counts, thresholds, group_cols, keys_from=counts)
        .where("stated_count > upper_limit")
        .select(
            "facility_code",
            "field_name",
            "facility_level",
            "stated_count",
            "upper_limit",
        )
    )
