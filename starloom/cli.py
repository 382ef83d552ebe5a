"""From scraped register pages to a star-schema warehouse and its reports."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom import catalog
from starloom.operators.integrity import check_keys
from starloom.plans.crawl.scrape import scrape_to_raw_csv
from starloom.plans.warehouse.database import publish_star
from starloom.plans.warehouse.load import (
    Warehouse,
    load_csv_files,
    load_raw_csv,
    load_uploads,
)
from starloom.plans.warehouse.refresh import pages_to_report_refresh
from starloom.plans.warehouse.reports import get_institutions_with_doctors
from starloom.register.star import FACT, INSTITUTIONS, REGISTER_STAR
from starloom.register.views import create_views
from starloom.session import start_session
from starloom.sources.database import Database
from starloom.sources.tables import table_path, write_table
from starloom.storage.batches import BatchStore

log = logging.getLogger(__name__)

LOADERS = {"table": load_uploads, "files": load_csv_files, "scrape": load_raw_csv}
ARGUMENT_HELP = {
    "data_dir": "folder of the input tables, each named <table>.parquet",
    "output_dir": "folder to write to; use the same one again to resume or to replace",
    "warehouse": "the output folder of an earlier load or refresh",
    "input": "where the raw records are; see --source",
    "settings": "INI file with a [database] section",
    "statement": "a query over fact_personnel and the dim_* views",
    "store": "a folder of numbered batches, such as <warehouse>/star",
    "job": "a name that the jobs command lists",
}


def scrape(options: argparse.Namespace) -> None:
    """Extract one record per listing slot from the captured pages, and write the raw CSV."""
    scrape_to_raw_csv(_get_session(options), options.data_dir, options.output_dir)


def load(options: argparse.Namespace) -> None:
    """Clean raw CSV records, and replace the star and the doctors extract with them."""
    LOADERS[options.source](
        Warehouse(_get_session(options), options.output_dir), options.input
    )


def refresh(options: argparse.Namespace) -> None:
    """Scrape, load and report in one go, going on from where a stopped run left off."""
    pages_to_report_refresh(_get_session(options), options.data_dir, options.output_dir)


def check(options: argparse.Namespace) -> None:
    """Count the null, doubled, orphaned and unused keys of a loaded star."""
    check_keys(_read_star_tables(options), REGISTER_STAR).show(truncate=False)


def publish(options: argparse.Namespace) -> None:
    """Copy a loaded star into a relational database, and print control totals."""
    database = Database.from_file(options.settings)
    publish_star(_read_star_tables(options), database).show(truncate=False)


def report(options: argparse.Namespace) -> None:
    """List the institutions in a loaded star that have at least one doctor."""
    tables = _read_star_tables(options)
    _save_or_show(
        get_institutions_with_doctors(tables[FACT], tables[INSTITUTIONS.table]), options
    )


def sql(options: argparse.Namespace) -> None:
    """Query a loaded star under the data model's names. Double quotes enclose identifiers."""
    spark = _get_session(options).newSession()
    spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    create_views(Warehouse(spark, options.warehouse).tables())
    _save_or_show(spark.sql(options.statement), options)


def run(options: argparse.Namespace) -> None:
    """Run any job by name, and write what it returns to <output_dir>/results/<job>.parquet."""
    job = catalog.jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job!r}; the jobs command lists them"
        )
    outputs = {"output_dir": options.output_dir} if catalog.writes_outputs(job) else {}
    results = f"{options.output_dir}/results"
    write_table(
        job(_get_session(options), options.data_dir, **outputs), results, options.job
    )
    log.info("wrote %s", table_path(results, options.job))


def superseded(options: argparse.Namespace) -> None:
    """List the batches of a store that are beyond its retention, and may be deleted."""
    store = BatchStore(_get_session(options), options.store)
    for batch in store.superseded(options.keep):
        print(batch.folder)


def jobs(options: argparse.Namespace) -> None:
    """List every job with its purpose."""
    for name, job in catalog.jobs().items():
        print(f"{name:32}{catalog.get_job_summary(job)}")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return start_session(options.master, dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _read_star_tables(options: argparse.Namespace) -> dict[str, DataFrame]:
    return Warehouse(_get_session(options), options.warehouse).tables()


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        purpose = action.__doc__
        command = commands.add_parser(
            action.__name__, help=purpose, description=purpose
        )
        command.set_defaults(action=action)
        for name in arguments:
            command.add_argument(name, help=ARGUMENT_HELP[name])
        return command

    add(scrape, "data_dir", "output_dir")
    add(load, "input", "output_dir").add_argument(
        "--source",
        choices=LOADERS,
        default="table",
        help="table: a folder that holds csv_files.parquet (default); files: CSV files of any size,"
        " whose bad records are set aside; scrape: the CSV folder that the scrape command wrote",
    )
    add(refresh, "data_dir", "output_dir")
    add(check, "warehouse")
    add(publish, "warehouse", "settings")
    for query in (add(report, "warehouse"), add(sql, "warehouse", "statement")):
        query.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        query.add_argument(
            "--save", help="write all rows to this new Parquet folder instead"
        )
    add(run, "job", "data_dir", "output_dir")
    add(superseded, "store").add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many whole versions readers may still be using",
    )
    add(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    started_at = time.monotonic()
    options.action(options)
    log.info("%s took %.1f s", options.action.__name__, time.monotonic() - started_at)
