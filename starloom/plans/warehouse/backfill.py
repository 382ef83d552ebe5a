"""Backfill scheduled loads by building a separate star schema for each crawl in a single pass."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.functions.columns import int_map_literal
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import count_rows_by_period, add_row_numbers_to_all
from starloom.operators.star import build_star
from starloom.plans.warehouse.load import OnTable, log_table
from starloom.plans.warehouse.tables import EXTRACT_OPTIONS, get_rows_with_doctors
from starloom.register.fields import FIELDS
from starloom.register.records import apply_cleaning_rules, read_raw_records
from starloom.register.star import LISTING_DIMENSIONS, REGISTER_STAR
from starloom.session import session_settings, run_concurrently
from starloom.sources.tables import read_table, create_small_dataframe
from starloom.storage.batches import Batch, BatchStore
from starloom.storage.scratch import create_scratch_folder, materialize_wide

OUTPUT_TABLES = (*REGISTER_STAR.tables, "doctors_extract")
LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = "round_no int, table_name string, row_count bigint"
# Let each task keep one file open per crawl. Otherwise Spark first sorts all exploded rows by crawl.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Listing dimension members are wide and mostly shared across crawls, so they are sorted only once.
# The small multi-valued dimensions are keyed per crawl because their attributes vary by crawl.
BACKFILL_STAR = replace(
    REGISTER_STAR,
    dimensions=tuple(
        replace(
            dim,
            columns=(
                dim.columns if dim in LISTING_DIMENSIONS else ("round_no", *dim.columns)
            ),
            key_type="bigint",
        )
        for dim in REGISTER_STAR.dimensions
    ),
    measures=(*REGISTER_STAR.measures, "round_no"),
)


def build_outputs_per_crawl(records: DataFrame) -> dict[str, DataFrame]:
    """Build the seven tables and the doctors extract, with keys starting at 1 per ``round_no``."""
    star = build_star(apply_cleaning_rules(records), BACKFILL_STAR)
    keyed_df = star.keyed_rows()
    shared_keys = [dim.key for dim in LISTING_DIMENSIONS]
    crawl_keys_df = materialize_wide(
        keyed_df.select("round_no", *shared_keys), sized_like=star.parsed
    )
    # Rank by crawl and then by shared key, so each crawl gets a contiguous key range.
    ranked_keys = add_row_numbers_to_all(
        [crawl_keys_df.select("round_no", key).distinct() for key in shared_keys],
        "_rank",
    )
    dimensions = {table: star.dimension(table) for table in star.members}
    for dim, ranks in zip(LISTING_DIMENSIONS, ranked_keys):
        members = lookup_join(
            ranks.frame, star.members[dim.table], [dim.key], skewed=False
        )
        columns = [f"_rank AS {dim.key}", "round_no", *dim.columns]
        dimensions[dim.table] = members.selectExpr(*columns)
        keyed_df = _replace_key_with_rank(keyed_df, ranks.frame, dim.key, crawl_keys_df)
    star = replace(star, keyed=materialize_wide(keyed_df, sized_like=star.parsed))
    rebased_keys = _rebase_keys_per_crawl(dimensions)
    outputs = [star.fact(), *dimensions.values(), get_rows_with_doctors(star)]
    return {
        name: df.withColumns(
            {key: rebased_keys[key] for key in df.columns if key in rebased_keys}
        )
        for name, df in zip(OUTPUT_TABLES, outputs)
    }


def _replace_key_with_rank(
    df: DataFrame, ranks: DataFrame, key: str, crawl_keys_df: DataFrame
) -> DataFrame:
    """Replace a shared ``key`` with the rank of the row's (crawl, key) pair.

    The lookup table stores blocks of 64 keys as a maximum rank and a bitmap of the crawl's keys.
    It can still be broadcast when a table with one row per key would require a shuffle join.
    """
    block_col = {"_block": expr(f"{key} div 64")}
    bit_offset = f"int({key} % 64)"
    join_keys = ["round_no", "_block"]
    block_aggs = expr("max(_rank) AS _last"), expr(
        f"bit_or(shiftleft(1L, {bit_offset})) AS _bits"
    )
    blocks = ranks.withColumns(block_col).groupBy(*join_keys).agg(*block_aggs)
    return (
        lookup_join(
            df.withColumns(block_col),
            blocks,
            join_keys,
            keys_from=crawl_keys_df.withColumns(block_col),
        )
        .withColumn(
            key, expr(f"_last + 1 - bit_count(shiftrightunsigned(_bits, {bit_offset}))")
        )
        .select(*df.columns)
    )


def _rebase_keys_per_crawl(dimensions: Mapping[str, DataFrame]) -> dict[str, Column]:
    """Return expressions that subtract earlier crawls' member counts from each dimension key."""
    member_dfs = [
        dimensions[dim.table].select(lit(dim.key).alias("key"), "round_no")
        for dim in REGISTER_STAR.dimensions
    ]
    # Collects only one row per dimension and crawl.
    member_counts = sorted(
        reduce(DataFrame.union, member_dfs).groupBy("key", "round_no").count().collect()
    )
    rebased_keys = {}
    for dim in REGISTER_STAR.dimensions:
        counts_by_crawl = {
            round_no: count for key, round_no, count in member_counts if key == dim.key
        }
        dim.require_room_for(max(counts_by_crawl.values(), default=0))
        offsets = int_map_literal(
            dict(zip(counts_by_crawl, accumulate(counts_by_crawl.values(), initial=0)))
        )
        rebased_keys[dim.key] = (col(dim.key) - offsets[col("round_no")]).cast(
            dim.key_type
        )
    return rebased_keys


@dataclass(frozen=True)
class LoadedCrawl:
    """The batch that contains a crawl, and the crawl's source row count at load time."""

    batch: Batch
    landed: int


class CrawlArchive:
    """Storage for per-crawl outputs. A crawl is read from the latest published batch containing it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._loads = BatchStore(spark, f"{folder}/crawls")

    def loaded(self) -> dict[int, LoadedCrawl]:
        """Return the fully loaded crawls, keyed by ``round_no``."""
        return {
            int(match[1]): LoadedCrawl(batch, int(match[2]))
            for batch in self._loads.published()
            for marker in batch.written()
            if (match := re.fullmatch("crawl=(.+),landed=(.+)", marker))
        }

    def read(self, round_no: int, table: str) -> DataFrame:
        df = self.loaded()[round_no].batch.read(table)
        return df.where(col("round_no") == round_no).drop("round_no")

    def load_log(self) -> DataFrame:
        """Return the row count of each output table for every fully loaded crawl."""
        crawls_by_batch = {}
        for round_no, crawl in self.loaded().items():
            crawls_by_batch.setdefault(crawl.batch, []).append(round_no)
        logs = [
            batch.read(LOAD_LOG).where(col("round_no").isin(crawls))
            for batch, crawls in crawls_by_batch.items()
        ]
        return reduce(
            DataFrame.union,
            logs,
            create_small_dataframe(self.spark, [], LOAD_LOG_SCHEMA),
        )

    def load(
        self, records: DataFrame, source_counts: Mapping[int, int], on_table: OnTable
    ) -> None:
        """Rebuild crawls from raw records; ``source_counts`` maps each one to its row count.

        An interrupted load reuses its completed tables, unless more rows have arrived since.
        """
        crawls = sorted(source_counts)
        load_id = hashlib.sha256(
            repr(sorted(source_counts.items())).encode()
        ).hexdigest()[:16]
        batch = self._loads.begin(load_id)
        outputs = build_outputs_per_crawl(records.where(col("round_no").isin(*crawls)))
        completed_tables = batch.written()

        def write_output(table: str) -> None:
            options = None if table in REGISTER_STAR.tables else EXTRACT_OPTIONS
            on_table(table, batch.write(table, outputs[table], ["round_no"], options))

        with session_settings(self.spark, CONCURRENT_WRITER_SETTINGS):
            run_concurrently(
                self.spark,
                write_output,
                [table for table in outputs if table not in completed_tables],
            )
        batch.write(
            LOAD_LOG,
            self._sizes({table: batch.read(table) for table in outputs}, crawls),
        )
        for round_no in crawls:
            batch.mark_written(f"crawl={round_no},landed={source_counts[round_no]}")
        batch.publish()

    def _sizes(
        self, tables: Mapping[str, DataFrame], crawls: Sequence[int]
    ) -> DataFrame:
        zero_counts = [(round_no, table, 0) for round_no in crawls for table in tables]
        unit_count_dfs = [
            tables[table].selectExpr("round_no", f"'{table}'", "1L") for table in tables
        ]
        counts = reduce(
            DataFrame.union,
            unit_count_dfs,
            create_small_dataframe(self.spark, zero_counts, LOAD_LOG_SCHEMA),
        )
        return counts.groupBy("round_no", "table_name").agg(
            F.sum("row_count").alias("row_count")
        )


def scheduled_round_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: Sequence[int] = (),
    on_table: OnTable = log_table,
) -> DataFrame:
    """Load crawls that are new, incomplete or have late-arriving records, and return the load log.

    Crawls in ``reload`` are always reloaded, for example after the cleaning rules change.
    """
    archive = CrawlArchive(spark, output_dir or create_scratch_folder(spark))
    loaded_counts = {
        round_no: crawl.landed for round_no, crawl in archive.loaded().items()
    }
    source_counts = count_rows_by_period(
        read_table(spark, data_dir, "facility_records"), "round_no"
    )
    pending = {
        round_no: row_count
        for round_no, row_count in source_counts.items()
        if row_count != loaded_counts.get(round_no) or round_no in reload
    }
    if pending:
        archive.load(
            read_raw_records(spark, data_dir, ["round_no", *FIELDS]), pending, on_table
        )
    return archive.load_log()
