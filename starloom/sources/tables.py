"""I/O for input tables (a Parquet file or folder at ``<data_dir>/<name>.parquet``) and job outputs.

Explicit schemas avoid the cost of schema inference and keep jobs stable as the data changes.
"""

import os
import shutil
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.register.fields import FIELDS
from starloom.session import run_concurrently
from starloom.storage import files
from starloom.storage.scratch import create_scratch_folder

RAW_RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

SCHEMAS = {
    "facility_records": (
        "record_id bigint, search_id bigint, round_no int, scraped_at timestamp_ntz,"
        f" landed_at timestamp_ntz, {RAW_RECORD_SCHEMA}"
    ),
    "crawl_searches": (
        "search_id bigint, round_no int, base_link string, page_count int, started_at timestamp_ntz"
    ),
    "listing_pages": (
        "fetch_id bigint, search_id bigint, page_no int, fetched_at timestamp_ntz,"
        " http_status int, html string"
    ),
    "detail_pages": (
        "capture_id bigint, search_id bigint, page_no int, slot_no int,"
        " captured_at timestamp_ntz, html string"
    ),
    "csv_files": (
        "file_id bigint, search_id bigint, file_name string, landed_at timestamp_ntz,"
        " csv_text string"
    ),
    "field_rules": (
        "field_name string, field_no int, csv_name string, tag_name string, element_id string,"
        " is_list boolean"
    ),
    "wards": (
        "ward_id bigint, state string, lga string, ward string, population bigint,"
        " longitude double, latitude double"
    ),
    "agency_entries": (
        "entry_id bigint, list_name string, facility_code string, facility_name string,"
        " state string, lga string, phone_number string, longitude double, latitude double"
    ),
    "match_reviews": (
        "review_id bigint, entry_id bigint, facility_code string, is_same boolean,"
        " reviewed_at timestamp_ntz"
    ),
    "pages": "page_id bigint, url string, html string",
}

# Approximate minimum number of compressed bytes that Spark assigns to a scan task.
_BYTES_PER_SCAN_TASK = 16 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema in the Parquet files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def has_full_scan_parallelism(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is large enough to give every core a scan task."""
    cores = spark.sparkContext.defaultParallelism
    return (
        files.size_in_bytes(spark, table_path(data_dir, name))
        >= cores * _BYTES_PER_SCAN_TASK
    )


def repartition_if_small(
    df: DataFrame,
    data_dir: str,
    name: str,
    hash_columns: Sequence[str] = ("_metadata.row_index",),
) -> DataFrame:
    """Repartition ``df`` if its source table is too small to give every core a scan task.

    Call this before expensive per-row work. Rows from a large table are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if has_full_scan_parallelism(spark, data_dir, name):
        return df
    return (
        df.withColumn("_lot", F.hash(*hash_columns))
        .repartition(cores, "_lot")
        .drop("_lot")
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source requires a folder or a glob, so match a single file with a glob.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching any tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def write_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``<output_dir>/<name>.parquet`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = table_path(output_dir or create_scratch_folder(spark), name)
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str | None,
    options: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, DataFrame]:
    """Write tables to one folder concurrently via `write_table`, with ``options`` by table name."""
    spark = next(iter(tables.values())).sparkSession
    folder = output_dir or create_scratch_folder(spark)

    def write(name: str) -> DataFrame:
        return write_table(tables[name], folder, name, (options or {}).get(name))

    return dict(zip(tables, run_concurrently(spark, write, tables)))


def copy_table(spark: SparkSession, folder: str, output_dir: str, name: str) -> bool:
    """Overwrite ``<output_dir>/<name>.parquet`` with the unpartitioned table in ``folder``.

    Tasks copy the part files unchanged to hidden paths that readers ignore, and the files are
    renamed once all copies finish. This requires a mounted file system; on any other, do nothing
    and return False.
    """
    path = table_path(output_dir, name)
    source = files.get_mounted_path(spark, folder)
    target = files.get_mounted_path(spark, path)
    if source is None or target is None:
        return False
    part_files = [
        part for part in files.list_folder(spark, folder) if part.startswith("part-")
    ]
    empty_writer = spark.read.parquet(folder).limit(0).write.mode("overwrite")
    empty_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)

    def copy_part(part: str) -> tuple[str, str]:
        tmp_path = f"{target}/.{part}.{TaskContext.get().taskAttemptId()}"
        return shutil.copyfile(f"{source}/{part}", tmp_path), f"{target}/{part}"

    for tmp_path, final_path in (
        spark.sparkContext.parallelize(part_files).map(copy_part).collect()
    ):
        os.rename(tmp_path, final_path)
    files.touch(spark, f"{path}/_SUCCESS")
    spark.catalog.refreshByPath(path)
    return True
