"""Streaming aggregates and alerts, updated incrementally from scraped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_date, when

from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key, with_previous_value
from starloom.register.fields import BEDS, DOCTORS
from starloom.register.records import (
    IS_OPERATING,
    RECENCY_COLUMNS,
    apply_cleaning_rules,
    sum_counts,
)
from starloom.sources.tables import read_stream
from starloom.storage.scratch import measure, create_scratch_folder, materialize
from starloom.streaming.runner import LiveTable, LiveTables, compute_upserts

METRIC_COLUMNS = ("facilities", "doctors", "beds")
_TOTALS_SCHEMA = (
    "state string, lga string, facilities bigint, doctors bigint, beds bigint"
)
_FACILITY_SNAPSHOT_SCHEMA = f"facility_code string, scraped_at timestamp_ntz, record_id bigint, {_TOTALS_SCHEMA}"
_LICENSE_SCHEMA = (
    "facility_code string, scraped_at timestamp_ntz, record_id bigint, operation_status string,"
    " license_status string"
)
_SORT_COLUMNS = ("facility_code", "scraped_at")

AREA_TOTALS = LiveTable("area_totals", _TOTALS_SCHEMA, key=("state", "lga"))
FACILITY_SNAPSHOT = LiveTable(
    "standing", _FACILITY_SNAPSHOT_SCHEMA, key=("facility_code",)
)
LICENSES = LiveTable("licenses", _LICENSE_SCHEMA, sorted_by=_SORT_COLUMNS)
END_OF_DAY_LICENSES = LiveTable(
    "day_ends", f"{_LICENSE_SCHEMA}, day date", ("facility_code", "day"), _SORT_COLUMNS
)
ALERTS = LiveTable(
    "alerts",
    "record_id bigint, facility_code string, scraped_at timestamp_ntz, license_status string,"
    " last_licensed_at timestamp_ntz",
    key=("record_id",),
    sorted_by=_SORT_COLUMNS,
)


def stream_area_staffing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate operating facilities, doctors and beds per LGA from each facility's latest record.

    Each facility's contribution is stored by facility code so that a newer record can retract it.
    A micro-batch writes only the updated facilities and the totals of their old and new areas.
    """
    folder = f"{output_dir or create_scratch_folder(spark)}/area_staffing"
    live_tables = LiveTables(spark, folder, [FACILITY_SNAPSHOT, AREA_TOTALS])
    area_key = AREA_TOTALS.key
    metrics = (lit(1).cast("bigint"), sum_counts(DOCTORS), sum_counts(BEDS))
    contribution_columns = [
        when(expr(IS_OPERATING), metric).otherwise(0).alias(name)
        for name, metric in zip(METRIC_COLUMNS, metrics)
    ]

    def sum_by_area(df: DataFrame) -> DataFrame:
        return df.groupBy(*area_key).agg(
            *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
        )

    def compute_changes(batch_df: DataFrame) -> dict[LiveTable, DataFrame]:
        latest = measure(
            get_latest_per_key(batch_df, FACILITY_SNAPSHOT.key, RECENCY_COLUMNS)
        )
        snapshot_df = live_tables.read(
            FACILITY_SNAPSHOT, only=latest.select(*FACILITY_SNAPSHOT.key)
        )
        previous_df = snapshot_df.select(
            *FACILITY_SNAPSHOT.key, struct("*").alias("former")
        )
        updated_df = lookup_join(
            latest.frame, previous_df, FACILITY_SNAPSHOT.key, "left", skewed=False
        ).where(
            "former IS NULL OR (scraped_at, record_id) > (former.scraped_at, former.record_id)"
        )
        retractions_df = updated_df.where("former IS NOT NULL").select("former.*")
        retractions_df = retractions_df.withColumns(
            {name: -col(name) for name in METRIC_COLUMNS}
        )
        upserts_df = updated_df.drop("former")
        deltas = measure(sum_by_area(upserts_df.unionByName(retractions_df)))
        totals_df = sum_by_area(
            deltas.frame.unionByName(
                live_tables.read(AREA_TOTALS, only=deltas.select(*area_key))
            )
        )
        return {
            FACILITY_SNAPSHOT: upserts_df,
            AREA_TOTALS: totals_df.withColumn("is_deleted", col("facilities") == 0),
        }

    records_df = read_stream(spark, data_dir, "facility_records", files_per_batch)
    contributions_df = (
        apply_cleaning_rules(
            records_df.select(
                "facility_code",
                *RECENCY_COLUMNS,
                *area_key,
                "operation_status",
                DOCTORS,
                BEDS,
            )
        )
        .where("facility_code IS NOT NULL")
        .select("facility_code", *RECENCY_COLUMNS, *area_key, *contribution_columns)
    )
    live_tables.follow(contributions_df, compute_changes)
    return live_tables.read(AREA_TOTALS)


def detect_license_losses(records_df: DataFrame) -> DataFrame:
    """Return unlicensed records of operating facilities whose previous record was licensed."""
    status_df = records_df.withColumn("seen", struct("license_status", "scraped_at"))
    return (
        with_previous_value(
            status_df, ["facility_code"], RECENCY_COLUMNS, "seen", "before"
        )
        .where(f"{IS_OPERATING} AND license_status <> 'Licensed'")
        .where("before.license_status = 'Licensed'")
        .selectExpr(
            "record_id",
            "facility_code",
            "scraped_at",
            "license_status",
            "before.scraped_at AS last_licensed_at",
        )
    )


def stream_license_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever the records show an operating facility losing its license.

    A late-arriving record can add, correct or retract an alert, so a facility's alerts are
    recomputed from the day of its earliest record in the micro-batch. Only the latest record
    before that day is needed from the older history.
    """
    folder = f"{output_dir or create_scratch_folder(spark)}/license_alerts"
    live_tables = LiveTables(spark, folder, [LICENSES, END_OF_DAY_LICENSES, ALERTS])

    def compute_changes(batch_df: DataFrame) -> dict[LiveTable, DataFrame]:
        batch_df = materialize(batch_df.distinct())
        cutoff_column = expr("CAST(date(min(scraped_at)) AS timestamp_ntz) AS since")
        facility_cutoffs = measure(batch_df.groupBy("facility_code").agg(cutoff_column))
        min_cutoff = lit(
            facility_cutoffs.frame.selectExpr("date(min(since))").first()[0]
        )

        def read_affected_facilities(table: LiveTable) -> DataFrame:
            df = live_tables.read(table, only=facility_cutoffs.select("facility_code"))
            return lookup_join(df, facility_cutoffs, ["facility_code"])

        def read_since_cutoff(table: LiveTable) -> DataFrame:
            # The first bound is the same for all facilities, so it can be pushed down to the scan.
            df = read_affected_facilities(table).where(
                col("scraped_at") >= min_cutoff.cast("timestamp_ntz")
            )
            return df.where("scraped_at >= since").drop("since")

        recent_df = materialize(
            batch_df.unionByName(read_since_cutoff(LICENSES)).distinct()
        )
        prior_days_df = (
            read_affected_facilities(END_OF_DAY_LICENSES)
            .where("scraped_at < since")
            .drop("day", "since")
        )
        history_df = recent_df.unionByName(
            get_latest_per_key(prior_days_df, ["facility_code"], RECENCY_COLUMNS)
        )
        dated_df = recent_df.withColumn("day", to_date("scraped_at"))
        return {
            LICENSES: batch_df,
            END_OF_DAY_LICENSES: get_latest_per_key(
                dated_df, END_OF_DAY_LICENSES.key, RECENCY_COLUMNS
            ),
            ALERTS: compute_upserts(
                read_since_cutoff(ALERTS), detect_license_losses(history_df), ALERTS.key
            ),
        }

    records_df = read_stream(spark, data_dir, "facility_records", files_per_batch)
    status_columns = ["operation_status", "license_status"]
    records_df = apply_cleaning_rules(
        records_df.select("facility_code", *RECENCY_COLUMNS, *status_columns)
    )
    live_tables.follow(
        records_df.where("facility_code IS NOT NULL AND license_status IS NOT NULL"),
        compute_changes,
    )
    return live_tables.read(ALERTS)
