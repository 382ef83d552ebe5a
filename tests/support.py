"""Test helpers for writing input tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.checking_sql import build_validation_sql
from starloom.register.fields import FIELDS
from starloom.sources.tables import SCHEMAS, create_small_dataframe

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedInterruption(Exception):
    """Raised to simulate a failure that interrupts a job."""


def stop(*_):
    raise SimulatedInterruption


def record(record_id, crawl=1, **fields):
    """Build a record scraped in month ``crawl``, with unspecified facility fields set to null."""
    scraped_at = datetime(2024, crawl, 5) + timedelta(seconds=record_id)
    crawl_metadata = {"search_id": crawl, "round_no": crawl, "scraped_at": scraped_at}
    defaults = {**dict.fromkeys(FIELDS), "landed_at": scraped_at}
    return {"record_id": record_id, **defaults, **crawl_metadata, **fields}


def write_rows(data_dir, table, rows):
    """Append ``rows`` (dicts) to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = None
    if table in SCHEMAS:
        columns = [column.split() for column in SCHEMAS[table].split(",")]
        schema = pa.schema(
            [(name, ARROW_TYPES[data_type]) for name, data_type in columns]
        )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_listings(data_dir, listings):
    """Write the 56 fields of each listing as a scraped record, with IDs starting at 0."""
    rows = [{name: listing[name] for name in FIELDS} for listing in listings]
    write_rows(
        data_dir,
        "facility_records",
        [record(i, **fields) for i, fields in enumerate(rows)],
    )


def run_named_query(name, data_dir):
    """Run the named validation query in DuckDB and return its rows as dicts."""
    return run_sql(build_validation_sql(name), data_dir)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def create_partitioned_df(spark, rows, schema):
    """Create a multi-partition DataFrame from ``rows`` (tuples)."""
    return create_small_dataframe(spark, list(rows), schema).repartition(4)


def apply_column_function(spark, function, texts):
    """Apply a string column function to ``texts`` and return the results in input order."""
    frame = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_tuples(frame.select(function(frame["text"])))]


def collect_dicts(frame):
    return frame.toArrow().to_pylist()


def collect_tuples(frame):
    return [tuple(row.values()) for row in collect_dicts(frame)]


def assert_same_rows(frame, expected):
    """Assert that ``frame`` matches ``expected`` (tuples or dicts), ignoring row order.

    Duplicate counts must match, and floats are compared with a tolerance.
    """

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [_format_sort_key(value) for value in row])

    columns = frame.columns
    actual_rows = sort_rows(collect_tuples(frame))
    expected_rows = sort_rows(
        tuple(row[name] for name in columns) if isinstance(row, dict) else row
        for row in expected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _format_sort_key(value):
    return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right


def get_executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(frame):
    counts_df = frame.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    sizes = [size for _, size in counts_df.collect()]
    return max(sizes) / sum(sizes)
