"""A star schema of each facility's current state, stored as per-crawl deltas.

Each table is a changelog of (row, round_no, uses), where ``uses`` is that crawl's change in the
number of fact rows referencing the row. A row is current while its total reference count is
positive. Logs are append-only: late-arriving records add corrections, so a replica can stay in
sync by summing all batches.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    nvl,
)

from starloom.functions.columns import named, struct_of
from starloom.operators.arrivals import landed
from starloom.operators.copies import reduce_repeated_keys
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key
from starloom.operators.star import Dimension, extend_star
from starloom.register.fields import FIELDS
from starloom.register.records import RECENCY_COLUMNS, apply_cleaning_rules
from starloom.register.star import FACT, REGISTER_STAR, get_declared_types
from starloom.session import FACT_ROWS_PER_TASK, run_concurrently, compute_task_count
from starloom.sources.tables import read_table, create_small_dataframe
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import (
    create_scratch_folder,
    materialize,
    materialize_wide,
)

COUNTS_SCHEMA = "round_no int, table_name string, inserted bigint, deleted bigint"
# Sorting this many full records takes about 150 MB.
RECORDS_PER_TASK = 100_000
# To limit skew, a facility with more records than this in one crawl is deduplicated to its latest
# record before repartitioning.
LOW_SIGHTING_THRESHOLD = 8


class CurrentStar:
    """The seven changelogs in one folder, published atomically for referential integrity."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = BatchStore(spark, f"{folder}/current_star")

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension tables as of the latest crawl."""
        logs = self._store.all_accumulated(REGISTER_STAR.tables)
        return {
            table: _compute_net_changes(log.drop("round_no")).drop("uses")
            for table, log in logs.items()
        }

    def changes(self, table: str) -> DataFrame:
        """Return the rows inserted (``is_insert``) or deleted by each crawl (``round_no``)."""
        log = self._store.accumulated(table)
        if table == FACT:
            # A fact row belongs to one facility, which has one state at a time, so its reference
            # count never exceeds one.
            changed_rows = self._net_fact_log(log).withColumn(
                "is_insert", col("uses") > 0
            )
        else:
            cumulative_window = Window.partitionBy(*get_declared_types(table)).orderBy(
                "round_no"
            )
            changed_rows = (
                _compute_net_changes(_repartition_by_first_key(log, table, log.count()))
                .withColumn("uses_after", F.sum("uses").over(cumulative_window))
                .where("uses_after = uses OR uses_after = 0")
                .withColumn("is_insert", col("uses_after") > 0)
            )
        return changed_rows.select(*get_declared_types(table), "round_no", "is_insert")

    def _net_fact_log(self, log: DataFrame) -> DataFrame:
        """Reduce the fact changelog to at most one net change per row and crawl.

        Each batch already holds net changes, so only crawls corrected by a later batch
        are shuffled and re-aggregated.
        """
        batch_entries = [
            batch.read(FACT).selectExpr("round_no", f"{batch.number} AS batch")
            for batch in self._store.since_compaction()
        ]
        corrected_crawls = materialize(
            reduce(DataFrame.union, batch_entries)
            .groupBy("round_no")
            .agg(
                expr("count(*) AS entries"),
                expr("min(batch) < max(batch) AS is_corrected"),
            )
            .where("is_corrected")
        )
        entry_count = corrected_crawls.agg(F.sum("entries")).first()[0] or 0
        # Safe to broadcast: at most one row per crawl, regardless of the log's size.
        crawls = broadcast(corrected_crawls.select("round_no"))
        unchanged_log, corrected_log = (
            log.join(crawls, "round_no", how) for how in ("left_anti", "left_semi")
        )
        return unchanged_log.unionByName(
            _compute_net_changes(
                _repartition_by_first_key(corrected_log, FACT, entry_count)
            )
        )

    def applied_labels(self) -> set[str]:
        return self._store.everything_written()

    def refresh(self, records: DataFrame, start_round: int, labels: list[str]) -> None:
        """Append the deltas for crawls from ``start_round`` onward, minus those already logged."""
        logs = self._store.all_accumulated(REGISTER_STAR.tables)
        known_members = {
            table: materialize_wide(log.drop("round_no", "uses").distinct())
            for table, log in logs.items()
            if table != FACT
        }
        star, new_members = extend_star(
            _find_changed_states(records, start_round), REGISTER_STAR, known_members
        )
        deltas = star.fact(keep=["round_no", "until"]).selectExpr(
            *get_declared_types(FACT),
            "stack(2, round_no, 1L, until, -1L) AS (round_no, uses)",
        )
        if logs:
            deltas = deltas.unionByName(logs[FACT].withColumn("uses", -col("uses")))
        batch = self._store.begin_for(labels)
        batch.write(
            FACT, _compute_net_changes(deltas.where(col("round_no") >= start_round))
        )

        def write_dimension(dimension: Dimension) -> None:
            table, key = dimension.table, dimension.key
            refcount_deltas = _compute_net_changes(
                batch.read(FACT).select(key, "round_no", "uses")
            )
            members = (
                new_members[table].frame.unionByName(known_members[table])
                if known_members
                else new_members[table].frame
            )
            # Use the narrow deltas (three numbers each) as the build side and stream the wide members.
            dimension_log = lookup_join(members, refcount_deltas, [key], skewed=False)
            batch.write(
                table,
                dimension_log.select(*named(refcount_deltas.columns, members.columns)),
            )

        run_concurrently(self._store.spark, write_dimension, REGISTER_STAR.dimensions)
        batch.publish()


def _find_changed_states(records: DataFrame, start_round: int) -> DataFrame:
    """Return the states that begin (``round_no``) or end (``until``) at or after ``start_round``.

    Earlier crawls are collapsed into one baseline. Facilities unchanged since then are omitted.
    """
    fields = [name for name in FIELDS if name != "facility_code"]
    records = records.withColumn("round_no", greatest("round_no", lit(start_round - 1)))
    key_columns = ["round_no", "facility_code"]
    valid_records = apply_cleaning_rules(
        records.select(*key_columns, *RECENCY_COLUMNS, struct_of(fields).alias("_raw"))
    )
    valid_records = valid_records.where("facility_code IS NOT NULL").select(
        *key_columns, *RECENCY_COLUMNS, "_raw.*"
    )
    reduced_records = reduce_repeated_keys(
        valid_records,
        key_columns,
        lambda df: get_latest_per_key(df, key_columns, RECENCY_COLUMNS),
        LOW_SIGHTING_THRESHOLD,
    )
    num_partitions = compute_task_count(
        records.sparkSession, records.count(), RECORDS_PER_TASK
    )
    facility_window = Window.partitionBy("_code").orderBy(
        "round_no", *map(desc, RECENCY_COLUMNS)
    )
    recency = struct_of(RECENCY_COLUMNS)
    state = struct_of(fields)
    max_prior_recency = F.max(recency).over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        apply_cleaning_rules(
            reduced_records.withColumnRenamed("facility_code", "_code").repartition(
                num_partitions, "_code"
            )
        )
        .withColumn("is_newest", nvl(recency > max_prior_recency, lit(True)))
        .where("is_newest")
        .withColumn("is_unchanged", state.eqNullSafe(lag(state).over(facility_window)))
        .where("NOT is_unchanged")
        .withColumn("until", lead("round_no").over(facility_window))
        .withColumnRenamed("_code", "facility_code")
        .select(*FIELDS, "round_no", "until")
        .where(f"round_no >= {start_round} OR until IS NOT NULL")
    )


def _repartition_by_first_key(
    log: DataFrame, table: str, entry_count: int
) -> DataFrame:
    """Shuffle once for all per-row aggregations, co-locating similar rows for compression."""
    num_partitions = compute_task_count(
        log.sparkSession, entry_count, FACT_ROWS_PER_TASK
    )
    return log.repartition(num_partitions, next(iter(get_declared_types(table))))


def _compute_net_changes(log: DataFrame) -> DataFrame:
    totals = log.groupBy(*log.drop("uses").columns).agg(F.sum("uses").alias("uses"))
    return totals.where("uses <> 0")


def current_star_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the current-state star schema and return insert and delete counts per crawl.

    Incremental runs start from the earliest crawl that is new or has new records.
    """
    star = CurrentStar(spark, output_dir or create_scratch_folder(spark))
    records = read_table(spark, data_dir, "facility_records")
    crawl_labels = landed(records, "round_no")
    applied_labels = star.applied_labels()
    pending = {
        round_no: label
        for round_no, label in crawl_labels.items()
        if label not in applied_labels
    }
    if pending or not applied_labels:
        star.refresh(records, min(pending, default=0), list(pending.values()))

    zero_counts = [
        (round_no, table, 0, 0)
        for round_no in crawl_labels
        for table in REGISTER_STAR.tables
    ]
    flags = ["bigint(is_insert)", "bigint(NOT is_insert)"]
    change_dfs = [
        star.changes(t).selectExpr("round_no", f"'{t}'", *flags)
        for t in REGISTER_STAR.tables
    ]
    cumulative_window = Window.partitionBy("table_name").orderBy("round_no")
    return (
        reduce(
            DataFrame.union,
            change_dfs,
            create_small_dataframe(spark, zero_counts, COUNTS_SCHEMA),
        )
        .groupBy("round_no", "table_name")
        .agg(F.sum("inserted").alias("inserted"), F.sum("deleted").alias("deleted"))
        .withColumn(
            "row_count", F.sum(col("inserted") - col("deleted")).over(cumulative_window)
        )
    )
