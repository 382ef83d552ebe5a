"""Facility history over time: versions, status transitions and month-end totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
)

from starloom.functions.times import seconds_between
from starloom.operators.ordering import (
    count_rows_by_period,
    add_group_row_numbers,
    with_previous_value,
)
from starloom.register.fields import BEDS, DOCTORS, STATUSES
from starloom.register.records import (
    RECENCY_COLUMNS,
    apply_cleaning_rules,
    sum_counts,
    get_latest_records,
    read_raw_records,
)
from starloom.register.star import INSTITUTIONS
from starloom.sources.tables import read_table, write_table

SECONDS_PER_DAY = 86_400


def get_value_changes(
    df: DataFrame, key_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return each key's first record and later ones that change the non-null ``value_column``."""
    lagged_df = with_previous_value(
        df, key_columns, RECENCY_COLUMNS, value_column, "_before"
    )
    return lagged_df.where(f"NOT {value_column} <=> _before").drop("_before")


def institution_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 history of identity and status, with each version's validity period.

    Versions are ordered by scrape time, so late-arriving records are sequenced correctly.
    """
    records = read_table(spark, data_dir, "facility_records")
    tracked_columns = [name for name in INSTITUTIONS.columns if name != "facility_code"]
    snapshots = get_latest_records(
        records, tracked_columns, within=["scraped_at"]
    ).select("facility_code", *RECENCY_COLUMNS, struct(*tracked_columns).alias("state"))
    version_starts = get_value_changes(snapshots, ["facility_code"], "state")
    versions = add_group_row_numbers(
        version_starts, ["facility_code"], ["scraped_at"], "version_no"
    )
    version_ends = versions.where("version_no > 1").selectExpr(
        "facility_code", "version_no - 1 AS version_no", "scraped_at AS valid_to"
    )
    history = versions.join(
        version_ends, ["facility_code", "version_no"], "left"
    ).selectExpr(
        "facility_code",
        "int(version_no)",
        "scraped_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "state.*",
    )
    return write_table(history, output_dir, "institution_history")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the mean days spent in the previous status."""
    key_columns = ["facility_code", "field_name"]
    statuses = (
        apply_cleaning_rules(
            read_raw_records(
                spark, data_dir, ["scraped_at", "facility_code", *STATUSES]
            )
        )
        .unpivot(
            ["facility_code", *RECENCY_COLUMNS], list(STATUSES), "field_name", "status"
        )
        .where("facility_code IS NOT NULL AND status IS NOT NULL")
    )
    status_runs = get_value_changes(statuses, key_columns, "status").withColumn(
        "run", struct("status", "scraped_at")
    )
    duration_days = (
        seconds_between("last_run.scraped_at", "scraped_at") / SECONDS_PER_DAY
    )
    return (
        with_previous_value(
            status_runs, key_columns, RECENCY_COLUMNS, "run", "last_run"
        )
        .where("last_run IS NOT NULL")
        .withColumns(
            {"from_status": col("last_run.status"), "to_status": col("status")}
        )
        .groupBy("field_name", "from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("facility_code").alias("facilities"),
            avg(duration_days).alias("mean_stay_days"),
        )
    )


def staffing_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of facility, doctor and bed counts per state.

    A facility's values are forward-filled until its next record. Records are first deduplicated
    to one row per facility and month, then aggregated before the forward fill.
    """
    records = read_table(spark, data_dir, "facility_records").withColumn(
        "seen_in", expr("trunc(date(scraped_at), 'month')")
    )
    months = lit(
        [str(month) for month in count_rows_by_period(records, "seen_in")]
    ).cast("array<date>")
    next_seen_month = lead("seen_in").over(
        Window.partitionBy("facility_code").orderBy("seen_in")
    )
    previous_doctors = lag("doctors").over(
        Window.partitionBy("state").orderBy("month_start")
    )
    return (
        get_latest_records(records, ["state", DOCTORS, BEDS], within=["seen_in"])
        .withColumn("seen_again", next_seen_month)
        .groupBy("state", "seen_in", "seen_again")
        .agg(
            count("*").alias("facilities"),
            F.sum(sum_counts(DOCTORS)).alias("doctors"),
            F.sum(sum_counts(BEDS)).alias("beds"),
        )
        .withColumn("month_start", explode(months))
        .where(
            "seen_in <= month_start AND (seen_again IS NULL OR month_start < seen_again)"
        )
        .groupBy("month_start", "state")
        .agg(
            *[F.sum(name).alias(name) for name in ("facilities", "doctors", "beds")],
            expr("sum(if(seen_in < month_start, facilities, 0)) AS carried_forward"),
        )
        .withColumn("doctors_change", col("doctors") - previous_doctors)
    )
