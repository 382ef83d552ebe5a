"""Ministry oversight reports: license compliance, growth, the public directory and audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    count,
    desc,
    expr,
    rank,
    sort_array,
    year,
)

from starloom.operators.ordering import add_group_row_numbers
from starloom.register.fields import LISTINGS_PER_PAGE, SERVICE_LISTS, STATUSES
from starloom.register.records import (
    IS_OPERATING,
    read_current_facilities,
    offered_services,
)
from starloom.sources.csv_files import write_csv
from starloom.storage.scratch import create_scratch_folder

IS_REGISTERED = "registration_status <=> 'Registered'"
IS_LICENSED = "license_status <=> 'Licensed'"
FACILITIES_PER_VISIT = 20


def license_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's LGAs by their count of unregistered or unlicensed operating facilities."""
    rank_window = Window.partitionBy("state").orderBy(desc("in_breach"))
    return (
        read_current_facilities(spark, data_dir, ["state", "lga", *STATUSES])
        .where(IS_OPERATING)
        .groupBy("state", "lga")
        .agg(
            expr("count(*) AS operating"),
            expr(f"count_if(NOT {IS_REGISTERED}) AS unregistered"),
            expr(f"count_if(NOT {IS_LICENSED}) AS unlicensed"),
            expr(f"count_if(NOT ({IS_REGISTERED} AND {IS_LICENSED})) AS in_breach"),
        )
        .withColumn("breach_share", expr("in_breach / operating"))
        .withColumn("place_in_state", rank().over(rank_window))
    )


def openings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings by state, ownership and year, with cumulative and rolling five-year totals."""
    year_window = Window.partitionBy("state", "ownership").orderBy("start_year")
    return (
        read_current_facilities(spark, data_dir, ["state", "ownership", "start_date"])
        .where("start_date <= scraped_at")
        .groupBy("state", "ownership", year("start_date").alias("start_year"))
        .agg(count("*").alias("opened"))
        .withColumn("opened_so_far", F.sum("opened").over(year_window))
        .withColumn(
            "opened_last_5_years", F.sum("opened").over(year_window.rangeBetween(-4, 0))
        )
    )


def licensed_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each state's operating, registered and licensed facilities to CSV, 20 per page."""
    display_cols = ["facility_name", "lga", "phone_number"]
    services = array_join(sort_array(offered_services()), "; ")
    entries = (
        read_current_facilities(
            spark, data_dir, ["state", *display_cols, *STATUSES, *SERVICE_LISTS]
        )
        .where(f"{IS_OPERATING} AND {IS_REGISTERED} AND {IS_LICENSED}")
        .select("facility_code", "state", *display_cols, services.alias("services"))
    )
    sort_cols = [asc_nulls_last("facility_name"), "facility_code"]
    directory = add_group_row_numbers(
        entries, ["state"], sort_cols, "place"
    ).selectExpr(
        "facility_code",
        "state",
        f"int((place - 1) div {LISTINGS_PER_PAGE}) + 1 AS page_no",
        f"int((place - 1) % {LISTINGS_PER_PAGE}) + 1 AS slot_no",
        *display_cols,
        "nullif(services, '') AS services",
    )
    sorted_df = directory.sortWithinPartitions("state", "page_no", "slot_no")
    write_csv(
        sorted_df,
        f"{output_dir or create_scratch_folder(spark)}/directory",
        partition_by=["state"],
    )
    return directory


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one in twenty facilities for verification visits, stratified by state and level.

    Rows are ordered by the SHA-256 of 'visit:' plus the facility code, so an auditor can reproduce
    the sample. The sampling weights sum to the number of facilities.
    """
    stratum_cols = ["state", "facility_level"]
    facilities = read_current_facilities(spark, data_dir, stratum_cols).selectExpr(
        "facility_code",
        *stratum_cols,
        "sha2(concat('visit:', facility_code), 256) AS lot",
    )
    return (
        add_group_row_numbers(facilities, stratum_cols, ["lot"], "place")
        .withColumn("drawn", expr(f"(group_size - 1) div {FACILITIES_PER_VISIT} + 1"))
        .where("place <= drawn")
        .selectExpr(
            "facility_code",
            *stratum_cols,
            "group_size AS stratum_size",
            "group_size / drawn AS weight",
        )
    )
