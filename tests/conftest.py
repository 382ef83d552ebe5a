import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom.operators.joins import BROADCAST_CONF_KEY
from starloom.session import session_settings, start_session
from tests.odd_tables import make_edge_case_tables
from tests.support import get_executed_plan, write_rows

# Tests run many short-lived query plans, so the JVM's optimizing compiler would only add overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = start_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to exercise the large-input code paths."""
    settings = {
        BROADCAST_CONF_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame checkpointed or written to Parquet during the test."""
    plans = []

    def spy_on(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_executed_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


@pytest.fixture(params=["small", "as_if_large"])
def at_both_sizes(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample register, which is large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables as sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Return the edge-case register's rows, keyed by table name. Tests must not mutate them."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        write_rows(folder, table, rows)
    return str(folder)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def register_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_dir(tmp_path):
    """Return a fresh directory path for a single test's tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
