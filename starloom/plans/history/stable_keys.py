"""Append-only dimensions whose surrogate keys stay stable for downstream reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.star import extend_star
from starloom.register.records import apply_cleaning_rules, read_raw_records
from starloom.register.star import LISTING_DIMENSIONS, REGISTER_STAR
from starloom.session import run_concurrently
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import create_scratch_folder

# Each member is stored with the crawl in which it first appeared.
INCREMENTAL_STAR = replace(
    REGISTER_STAR,
    dimensions=tuple(
        replace(dim, attributes=("round_no",)) for dim in LISTING_DIMENSIONS
    ),
    measures=(),
    lists=(),
)


def append_members(records: DataFrame, store: BatchStore) -> DataFrame:
    """Append new members from cleaned ``records`` to ``store`` and return the records with keys.

    Keys are assigned by first crawl and then in sort order, so backfilling many crawls in one call
    produces the same keys as one call per crawl. All dimensions are published atomically, so an
    interrupted run assigns no keys.
    """
    known_members = store.all_accumulated(
        [dim.table for dim in INCREMENTAL_STAR.dimensions]
    )
    star, new_members = extend_star(
        records, INCREMENTAL_STAR, known_members, first_by=["round_no"]
    )
    batch = store.begin("members")
    run_concurrently(
        store.spark,
        lambda table: batch.write(table, new_members[table].frame),
        new_members,
    )
    batch.publish()
    return star.keyed_rows()


def stable_dimension_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the four stored dimensions and return each record's stable surrogate keys."""
    store = BatchStore(
        spark, f"{output_dir or create_scratch_folder(spark)}/dimensions"
    )
    records = apply_cleaning_rules(
        read_raw_records(spark, data_dir, INCREMENTAL_STAR.input_columns)
    )
    return append_members(records, store).select(
        "record_id", "round_no", *INCREMENTAL_STAR.keys
    )
