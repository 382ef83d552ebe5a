"""Tests for surrogate keys and writes when backfilling crawls that share most of their facilities."""

import random

from starloom.plans.warehouse.backfill import CrawlArchive, scheduled_round_backfill
from starloom.register.star import FACT
from tests.support import assert_same_rows, record, run_named_query, write_rows


def test_backfill_writes_crawls_unsorted_with_contiguous_keys(
    spark, data_dir, output_dir, tmp_path
):
    rng = random.Random(2)
    for crawl in (1, 2):
        records = [
            record(
                1000 * crawl + n, crawl, facility_code=f"F{n}", number_of_doctors=str(n)
            )
            for n in rng.sample(range(300), 200)
        ]
        for directory in (data_dir, tmp_path / str(crawl)):
            write_rows(directory, "facility_records", records)
    writer_limits = []

    def capture_writer_limit(*_):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )

    scheduled_round_backfill(spark, data_dir, output_dir, on_table=capture_writer_limit)
    assert min(writer_limits) > 2
    archive = CrawlArchive(spark, output_dir)
    for crawl in (1, 2):
        for table in (FACT, "dim_institutions"):
            assert_same_rows(
                archive.read(crawl, table),
                run_named_query(table, tmp_path / str(crawl)),
            )
