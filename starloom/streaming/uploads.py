"""Incrementally load CSV uploads into an append-only star schema with stable surrogate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starloom.functions.columns import content_hash
from starloom.operators.star import Dimension, extend_star
from starloom.plans.ingest.records import (
    RECORD_ID,
    bad_records,
    checked_once,
    good_records,
    upload_records,
)
from starloom.register.records import apply_cleaning_rules
from starloom.register.star import (
    FACT,
    INSTITUTIONS,
    REGISTER_STAR,
    get_declared_types,
    with_attributes,
)
from starloom.sources.tables import (
    read_stream,
    create_small_dataframe,
    repartition_if_small,
)
from starloom.storage.scratch import create_scratch_folder
from starloom.streaming.runner import LiveTable, LiveTables, build_pushdown_filter

_SCHEMAS = {
    table: ", ".join(map(" ".join, get_declared_types(table).items()))
    for table in REGISTER_STAR.tables
}
# Each dimension member is stored with a hash of its values, which micro-batches use for lookups.
STAR_TABLES = {
    table: LiveTable(
        table, schema if table == FACT else f"member_hash bigint, {schema}"
    )
    for table, schema in _SCHEMAS.items()
}
MAX_SURROGATE_KEYS = LiveTable(
    "greatest_keys", "table_name string, greatest bigint", ("table_name",)
)
BAD_RECORDS = LiveTable(
    "bad_records",
    "file_id bigint, file_name string, record_no int, record_text string, reason string",
)
COUNTED_KEYS = {
    "institutions": "institution_key",
    "locations": "loc_key",
    "days": "do_key",
    "services": "ss_key",
}


def live_star(spark: SparkSession, output_dir: str) -> LiveTables:
    """Return the stored star schema. New members and their fact rows are published atomically."""
    tables = [*STAR_TABLES.values(), MAX_SURROGATE_KEYS, BAD_RECORDS]
    return LiveTables(spark, f"{output_dir}/live_star", tables)


def get_new_star_rows(
    live_tables: LiveTables, records_df: DataFrame
) -> dict[LiveTable, DataFrame]:
    """Return the dimension members and fact rows in the CSV records that are not yet stored."""
    records_df = checked_once(records_df)
    existing_dimensions = live_tables.batches.all_accumulated(
        [dimension.table for dimension in REGISTER_STAR.dimensions]
    )
    max_keys = dict(live_tables.read(MAX_SURROGATE_KEYS).collect())
    star, new_members = extend_star(
        apply_cleaning_rules(good_records(records_df)),
        REGISTER_STAR,
        existing_dimensions,
        greatest_keys=max_keys,
        narrowing=lambda dimension, candidates: build_pushdown_filter(
            candidates.select(_member_hash(dimension))
        ),
    )
    fact_df = star.fact()
    if existing_dimensions:
        institution_keys = star.members[INSTITUTIONS.table].select(INSTITUTIONS.key)
        fact_df = fact_df.subtract(
            live_tables.read(STAR_TABLES[FACT], only=institution_keys).select(
                *fact_df.columns
            )
        )
    dimension_inserts = {
        STAR_TABLES[dimension.table]: new_members[dimension.table].frame.select(
            _member_hash(dimension), "*"
        )
        for dimension in REGISTER_STAR.dimensions
    }
    updated_max_keys = [
        (table, max_keys.get(table, 0) + members.rows)
        for table, members in new_members.items()
    ]
    return {
        **dimension_inserts,
        STAR_TABLES[FACT]: fact_df,
        MAX_SURROGATE_KEYS: create_small_dataframe(
            live_tables.spark, updated_max_keys, MAX_SURROGATE_KEYS.schema
        ),
        BAD_RECORDS: bad_records(records_df),
    }


def _member_hash(dimension: Dimension) -> Column:
    return content_hash(dimension.columns).alias("member_hash")


def stream_csv_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new uploads into the star schema and return member and fact row counts per facility."""
    live_tables = live_star(spark, output_dir or create_scratch_folder(spark))
    uploads_df = read_stream(spark, data_dir, "csv_files", files_per_batch)
    records_df = repartition_if_small(
        upload_records(uploads_df), data_dir, "csv_files", RECORD_ID
    )
    live_tables.follow(
        records_df, lambda batch_df: get_new_star_rows(live_tables, batch_df)
    )

    # The fact table is read first, so the dimensions read after it hold every member it references.
    tables = {name: live_tables.read(table) for name, table in STAR_TABLES.items()}
    return (
        with_attributes(tables[FACT], tables, ["facility_code"])
        .groupBy("facility_code")
        .agg(
            *[count_distinct(key).alias(name) for name, key in COUNTED_KEYS.items()],
            count("*").alias("fact_rows"),
        )
    )
