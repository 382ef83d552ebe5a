"""Materialization of intermediate results so that they survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starloom.functions.columns import quoted
from starloom.session import is_single_process
from starloom.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark's size estimate uses the compressed input size; this is a few hundred thousand records.
MIN_PARQUET_STAGING_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its exact row count and uncompressed size."""

    frame: DataFrame
    rows: int
    size_in_bytes: int

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def union(self, other: "Measured") -> "Measured":
        df = self.frame.unionByName(other.frame)
        return Measured(
            df, self.rows + other.rows, self.size_in_bytes + other.size_in_bytes
        )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/starloom-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is removed when the application ends."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/starloom-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it is computed once and every read returns the same rows."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet: costlier to write, but the planner sees its true size."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_wide(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet to allow column pruning, or checkpoint it if small.

    Spark greatly overestimates join sizes, so for a join pass a similarly sized DataFrame as
    ``sized_like``.
    """
    reference_df = df if sized_like is None else sized_like
    estimate = reference_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        materialize_as_table(df)
        if int(str(estimate)) > MIN_PARQUET_STAGING_BYTES
        else materialize(df)
    )


def measure(df: DataFrame, as_table: bool = False) -> Measured:
    """Materialize ``df``, counting its rows and bytes in the same pass.

    Loops that join their own results should set ``as_table``. A checkpoint inherits the size
    estimate of its plan, which would grow without bound across iterations.
    """
    observation = Observation()
    observed = df.observe(observation, F.expr("count(*) AS row_count"), byte_count(df))
    materialized = materialize_as_table(observed) if as_table else materialize(observed)
    metrics = observation.get
    return Measured(materialized, metrics["row_count"], metrics["byte_count"])


def byte_count(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    size_exprs = [
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    ]
    return F.expr(f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0) AS byte_count")


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the size in bytes of ``expr`` within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}) + 16L, 8L)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        return f"if({expr} IS NULL, 8L, {' + '.join(['16L', *field_sizes])})"
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size}), 8L)"
    return "8L"
