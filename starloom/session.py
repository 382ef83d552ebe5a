"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
NARROW_ROWS_PER_TASK = 1_000_000
# Grouping and sorting this many rows of two dozen numeric columns takes about 250 MB.
FACT_ROWS_PER_TASK = 400_000
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile methods above this size, which codegen for 56 fields easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression takes seconds on wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Without ``master``, spark-submit sets it."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_process(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = NARROW_ROWS_PER_TASK
) -> int:
    """Size the task count to the data to avoid needless tasks; at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, row_count // rows_per_task)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
