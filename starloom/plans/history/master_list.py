"""The master facility list, upserted in batches to keep each facility's latest scraped record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from starloom.functions.columns import struct_of
from starloom.operators.arrivals import landed
from starloom.register.fields import DOCTORS, FIELDS
from starloom.register.records import RECENCY_COLUMNS, apply_cleaning_rules
from starloom.sources.tables import read_table
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import create_scratch_folder, materialize

CRAWLS_UNTIL_DELISTED = 2
DETAIL_COLUMNS = (
    *RECENCY_COLUMNS,
    *(name for name in FIELDS if name != "facility_code"),
)
DISPLAY_COLUMNS = (
    "record_id",
    "scraped_at",
    "facility_name",
    "state",
    "lga",
    "operation_status",
    DOCTORS,
)
AGGREGATE_COLUMNS = ("first_seen_at", "last_round_no", "sightings_by_month")
LANDING_MONTH = "string(trunc(date(landed_at), 'month'))"
MONTHS_PER_COMPACTION = 12


def aggregate_monthly_batches(records: DataFrame) -> DataFrame:
    """Aggregate raw records into one master list entry per landing month and facility code.

    ``record`` holds the latest cleaned record. ``sightings_by_month`` keys record counts by month,
    so merging a month again replaces its count instead of double-counting.
    """
    key_columns = ["month", "facility_code"]
    month = expr(LANDING_MONTH).alias("month")
    raw_struct = struct_of(DETAIL_COLUMNS).alias("raw")
    valid_records = apply_cleaning_rules(
        records.select(month, "facility_code", "round_no", *RECENCY_COLUMNS, raw_struct)
    )
    valid_records = valid_records.where("facility_code IS NOT NULL")
    latest_records = valid_records.groupBy(*key_columns).agg(
        max_by("raw", struct_of(RECENCY_COLUMNS)).alias("raw")
    )
    latest_records = apply_cleaning_rules(
        latest_records.select(*key_columns, "raw.*")
    ).select(*key_columns, struct_of(DETAIL_COLUMNS).alias("record"))
    scrape_stats = valid_records.groupBy(*key_columns).agg(
        expr("min(scraped_at) AS first_seen_at"),
        expr("max(round_no) AS last_round_no"),
        expr("map(month, count(DISTINCT record_id)) AS sightings_by_month"),
    )
    return latest_records.join(scrape_stats, key_columns)


def merge_batch_entries(entries: DataFrame) -> DataFrame:
    """Merge batch entries into one row per facility code, regardless of order or duplicates."""
    monthly_counts_sql = """aggregate(
        collect_list(sightings_by_month),
        CAST(map() AS map<string, bigint>),
        (so_far, more) -> map_zip_with(so_far, more, (month, a, b) -> greatest(a, b)))"""
    merged = entries.groupBy("facility_code").agg(
        max_by(struct_of(DETAIL_COLUMNS), struct_of(RECENCY_COLUMNS)).alias("record"),
        expr("min(first_seen_at) AS first_seen_at"),
        expr("max(last_round_no) AS last_round_no"),
        expr(f"{monthly_counts_sql} AS sightings_by_month"),
    )
    return merged.selectExpr("facility_code", "record.*", *AGGREGATE_COLUMNS)


class MasterList:
    """One row per facility code with its latest record's 56 cleaned fields, stored in ``folder``.

    Each batch writes only the codes it contains, and batches are periodically compacted into one
    table. Merges are idempotent and order-independent. Batches are published atomically, so an
    interrupted run leaves the previous list readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._batches = BatchStore(spark, folder)

    def read(self) -> DataFrame | None:
        entries = self._batches.accumulated("master")
        return None if entries is None else merge_batch_entries(entries)

    def merged_labels(self) -> list[str]:
        return [batch.label for batch in self._batches.published()]

    def merge(self, entries: DataFrame, label: str) -> None:
        """Upsert one batch from `aggregate_monthly_batches` by facility code."""
        if len(self._batches.since_compaction()) >= MONTHS_PER_COMPACTION:
            self._batches.compact({"master": self.read()})
        batch = self._batches.begin(label)
        batch.write(
            "master",
            entries.selectExpr("facility_code", "record.*", *AGGREGATE_COLUMNS),
        )
        batch.publish()


def master_list_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each landing month's records into the master list, oldest month first.

    Incremental runs merge any month that is new or has new records, however old. Rows are never
    deleted: a facility missing from the last two crawls is only flagged as delisted.
    """
    master = MasterList(
        spark, f"{output_dir or create_scratch_folder(spark)}/master_list"
    )
    records = read_table(spark, data_dir, "facility_records")
    month_labels = landed(records, expr(LANDING_MONTH))
    merged_labels = master.merged_labels()
    pending = [
        month for month, label in month_labels.items() if label not in merged_labels
    ]
    batches = materialize(
        aggregate_monthly_batches(records.where(expr(LANDING_MONTH).isin(pending)))
    )
    for month in pending:
        master.merge(batches.where(col("month") == month), month_labels[month])
    if not pending and not merged_labels:
        master.merge(batches, "empty")

    latest_crawl = records.agg(F.max("round_no")).first()[0] or 0
    return master.read().selectExpr(
        "facility_code",
        *DISPLAY_COLUMNS,
        "first_seen_at",
        "aggregate(map_values(sightings_by_month), 0L, (total, more) -> total + more) AS sightings",
        f"{latest_crawl}L - last_round_no >= {CRAWLS_UNTIL_DELISTED} AS is_delisted",
    )
