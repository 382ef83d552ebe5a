import pytest

from starloom.session import session_settings
from starloom.sources.tables import read_stream
from starloom.storage.scratch import measure
from starloom.streaming.runner import (
    MAX_PUSHDOWN_KEYS,
    IN_FILTER_THRESHOLD_SETTING,
    LiveTable,
    LiveTables,
)
from tests.support import stop, write_rows

LINKS = LiveTable("links", "page_id bigint, url string", key=("page_id",))
VISITS = LiveTable("visits", "page_id bigint")


def changes(pages_df):
    links_df = pages_df.selectExpr("page_id", "url", "url IS NULL AS is_deleted")
    return {LINKS: links_df, VISITS: pages_df.select("page_id")}


def test_sparse_key_lookup_scan_does_not_grow_with_history_size(
    spark, data_dir, tmp_path
):
    write_rows(data_dir, "pages", [{"page_id": 1}])
    settings = {
        IN_FILTER_THRESHOLD_SETTING: str(MAX_PUSHDOWN_KEYS),
        "spark.sql.adaptive.enabled": "false",
    }

    def count_scanned_rows(num_rows):
        live_tables = LiveTables(spark, str(tmp_path / str(num_rows)), [VISITS])
        history_df = spark.range(0, num_rows, 1, 1).selectExpr(
            f"id * 7919 % {num_rows} AS page_id"
        )
        live_tables.follow(
            read_stream(spark, data_dir, "pages"), lambda _: {VISITS: history_df}
        )
        with session_settings(spark, settings):
            keys = measure(spark.range(0, num_rows, num_rows // 20).toDF("page_id"))
            matched_df = live_tables.read(VISITS, only=keys)
            assert len(matched_df.collect()) == 20
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(1_000_000) <= 1.2 * count_scanned_rows(100_000) < 20_000
