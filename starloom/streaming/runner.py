"""Run streams with the availableNow trigger and maintain tables from their micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.joins import lookup_join
from starloom.operators.ordering import get_latest_per_key
from starloom.session import session_settings, run_concurrently
from starloom.sources.tables import create_small_dataframe
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import Measured

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
BATCHES_PER_COMPACTION = 50
# Tables are sorted and written in small Parquet pages, so scans skip pages with no matching key.
ROWS_PER_PAGE = 500
MAX_PUSHDOWN_KEYS = 1000
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


def process_available_data(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all data that has arrived since the checkpoint in ``folder``."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    state_store = spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    with session_settings(spark, {STATE_STORE_SETTING: state_store}):
        query = writer.start()
    query.awaitTermination()


def append_to_table(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the full table."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    process_available_data(
        spark, stream_df.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(stream_df.schema).parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A table that micro-batches append to or, if it has a ``key``, upsert into.

    An upserted row with ``is_deleted`` set to true is a tombstone for its key. Rows are sorted by
    ``sorted_by`` (default: the first column), and lookups are fastest on the leading sort column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return self.sorted_by or (self.schema.split()[0],)


class LiveTables:
    """A group of stored tables that is updated atomically, once per micro-batch.

    A micro-batch writes only its changes. When replayed after a restart, it is skipped if already
    published; otherwise it overwrites its own partial output.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[LiveTable]):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        write_options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        self.batches = BatchStore(spark, f"{folder}/tables", write_options)

    def read(self, table: LiveTable, only: Measured | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally semi-joined on all columns of ``only``."""
        df = self.batches.accumulated(table.name)
        if df is None:
            return create_small_dataframe(self.spark, [], table.schema)
        if only is not None:
            df = df.where(build_pushdown_filter(only))
            df = lookup_join(df, only, only.frame.columns, "left_semi", keys_from=df)
        if not table.key:
            return df
        snapshot_df = get_latest_per_key(df, table.key, ["batch_no"]).where(
            "NOT is_deleted"
        )
        return snapshot_df.select(*df.drop("batch_no", "is_deleted").columns)

    def follow(
        self,
        stream_df: DataFrame,
        compute_changes: Callable[[DataFrame], Mapping[LiveTable, DataFrame]],
        output_mode: str = "append",
    ) -> None:
        """Call ``compute_changes`` on each micro-batch and write the changes for every table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"stream{batch_id}"
            if self.batches.is_published(label):
                # Upstream stateful operators commit their state only once their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            if len(self.batches.since_compaction()) >= BATCHES_PER_COMPACTION:
                self.batches.compact(
                    {table.name: self._in_order(table) for table in self.tables}
                )
            changes = compute_changes(batch_df)
            batch = self.batches.begin(label)

            def write_table(table: LiveTable) -> None:
                df = self._stamped(table, changes[table], batch.number)
                batch.write(table.name, df.sortWithinPartitions(*table.order))

            run_concurrently(self.spark, write_table, self.tables)
            batch.publish()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        with session_settings(
            self.spark, {IN_FILTER_THRESHOLD_SETTING: str(MAX_PUSHDOWN_KEYS)}
        ):
            process_available_data(self.spark, writer, self.folder)

    def _in_order(self, table: LiveTable) -> DataFrame:
        """Return the full table, sorted so that each output file covers a narrow key range."""
        df = self.read(table)
        return self._stamped(table, df, batch_no=0).orderBy(*table.order, *df.columns)

    @staticmethod
    def _stamped(table: LiveTable, df: DataFrame, batch_no: int) -> DataFrame:
        if not table.key:
            return df
        is_deleted = col("is_deleted") if "is_deleted" in df.columns else lit(False)
        return df.withColumns({"is_deleted": is_deleted, "batch_no": lit(batch_no)})


def build_pushdown_filter(keys: Measured) -> Column:
    """Build a predicate on the first column of ``keys`` that every key satisfies.

    Unlike a join, it can be pushed down to the scan. It uses an IN list for small key sets and a
    min/max range otherwise.
    """
    leading_column = col(keys.frame.columns[0])
    if keys.rows > MAX_PUSHDOWN_KEYS:
        min_value, max_value = keys.frame.agg(
            F.min(leading_column), F.max(leading_column)
        ).first()
        return leading_column.between(min_value, max_value) | leading_column.isNull()
    values = {value for (value,) in keys.frame.select(leading_column).collect()}
    return leading_column.isin(list(values - {None})) | (
        leading_column.isNull() & lit(None in values)
    )


def compute_upserts(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the upserts and tombstones that turn ``old_df`` into ``new_df``."""
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    latest_df = get_latest_per_key(combined_df, key, ["is_new"])
    return latest_df.select(*old_df.columns, expr("NOT is_new AS is_deleted"))
