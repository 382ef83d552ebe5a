"""The register's extraction rules, stored in ``field_rules`` so adding one needs no code change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.markup import Selector
from starloom.sources.tables import read_table, repartition_if_small

# Rules are collected to the driver and sent to every task, so their number is capped.
MAX_RULES = 10_000


@dataclass(frozen=True)
class FieldRule:
    field_name: str
    csv_name: str
    element: Selector
    is_list: bool


def read_field_rules(spark: SparkSession, data_dir: str) -> list[FieldRule]:
    """Read the extraction rules in field order."""
    rows = read_table(spark, data_dir, "field_rules").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"field_rules holds more than {MAX_RULES} rules")
    return [
        FieldRule(
            row.field_name,
            row.csv_name,
            Selector(row.tag_name, row.element_id),
            row.is_list,
        )
        for row in sorted(rows, key=lambda row: (row.field_no, row.field_name))
    ]


def read_captures(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Read capture_id, html and the given columns from the captured detail pages."""
    captures = read_table(spark, data_dir, "detail_pages").select(
        "capture_id", *columns, "html"
    )
    return repartition_if_small(captures, data_dir, "detail_pages")
