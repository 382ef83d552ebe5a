"""End-to-end refresh from captured pages to the doctors report, as a single scheduled job."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.crawl.scrape import RAW_CSV, scrape_to_raw_csv
from starloom.plans.warehouse.load import Warehouse, load_raw_csv
from starloom.plans.warehouse.reports import get_institutions_with_doctors
from starloom.register.star import FACT, INSTITUTIONS
from starloom.sources.tables import read_table, table_path, write_table
from starloom.storage import files
from starloom.storage.batches import BatchStore
from starloom.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

INPUT_TABLES = ("crawl_searches", "detail_pages", "field_rules")
REPORT_TABLE = "facilities_with_doctors"


def log_stage(name: str) -> None:
    log.info("finished stage %s", name)


def pages_to_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_stage: Callable[[str], None] = log_stage,
) -> DataFrame:
    """Extract the captured pages, load them and report the institutions with a doctor.

    Each stage reads the previous stage's output. An interrupted run resumes from its first
    incomplete stage, provided the input is unchanged.
    """
    folder = output_dir or create_scratch_folder(spark)
    input_paths = [table_path(data_dir, name) for name in INPUT_TABLES]
    batch = BatchStore(spark, f"{folder}/refreshes").begin(
        files.fingerprint(spark, *input_paths)
    )
    warehouse = Warehouse(spark, folder)

    def extract() -> None:
        scrape_to_raw_csv(spark, data_dir, batch.folder)

    def load() -> None:
        load_raw_csv(warehouse, batch.path(RAW_CSV))

    def write_report() -> None:
        tables = warehouse.tables()
        report = get_institutions_with_doctors(tables[FACT], tables[INSTITUTIONS.table])
        write_table(report, folder, REPORT_TABLE)

    completed_stages = batch.written()
    for name, run_stage in {
        "extract": extract,
        "load": load,
        "report": write_report,
    }.items():
        if name not in completed_stages:
            run_stage()
            batch.mark_written(name)
            on_stage(name)
    batch.publish()
    return read_table(spark, folder, REPORT_TABLE).orderBy("institution_key")
