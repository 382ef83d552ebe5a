"""Rule-driven extraction of fields from a column of HTML.

Each page is parsed once for all rules, in the task that scans it, so HTML is never shuffled. A
missing element or a null page yields null; no page can fail the job.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from starloom.functions.markup import Element, Page, Selector, parse_attributes
from starloom.operators.copies import deduplicate_batch


@dataclass(frozen=True)
class Text:
    """Rule that extracts the full text of an element."""

    name: str
    element: Selector
    arrow_type = pa.string()

    def read(self, page: Page, element: Element) -> str:
        return page.text(element)


@dataclass(frozen=True)
class Items:
    """Rule that extracts the text of every ``item_tag`` descendant of an element."""

    name: str
    element: Selector
    item_tag: str = "span"
    arrow_type = pa.list_(pa.string())

    def read(self, page: Page, element: Element) -> list[str]:
        return [
            page.text(item)
            for item in element.descendants_tagged(self.item_tag.lower())
        ]


@dataclass(frozen=True)
class ItemsLiteral(Items):
    """`Items` serialized as a list literal, matching the list format of the raw CSV."""

    arrow_type = pa.string()

    def read(self, page: Page, element: Element) -> str:
        return repr(Items.read(self, page, element))


@dataclass(frozen=True)
class TableCells:
    """Rule that extracts the cell text from each row of a table body."""

    name: str
    element: Selector
    arrow_type = pa.list_(pa.list_(pa.string()))

    def read(self, page: Page, element: Element) -> list[list[str]]:
        bodies = element.children_tagged("tbody")
        rows = bodies[0].children_tagged("tr") if bodies else []
        return [[page.text(cell) for cell in row.children_tagged("td")] for row in rows]


Rule = Text | Items | TableCells


def extract_fields(
    pages: DataFrame, rules: Sequence[Rule], page_id: str | None = None
) -> DataFrame:
    """Replace the ``html`` column with one column per rule.

    If ``page_id`` is given, pages are deduplicated within each Arrow batch before parsing.
    This is only an optimization: callers must still drop duplicates across batches.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    rule_fields = [
        StructField(rule.name, from_arrow_type(rule.arrow_type)) for rule in rules
    ]
    schema = StructType(passthrough_fields + rule_fields)
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError(
            f"rules and page columns must all be named differently: {schema.names}"
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_attributes_cached = lru_cache(maxsize=4096)(parse_attributes)
        for batch in batches:
            batch = deduplicate_batch(batch, page_id) if page_id else batch
            columns = [[] for _ in rules]
            for html in batch["html"]:
                page = Page(html.as_py() or "", parse_attributes_cached)
                for rule, values in zip(rules, columns):
                    element = page.find(rule.element)
                    values.append(None if element is None else rule.read(page, element))
            arrays = [batch[field.name] for field in passthrough_fields]
            arrays += [
                pa.array(values, rule.arrow_type)
                for rule, values in zip(rules, columns)
            ]
            yield pa.record_batch(arrays, names=schema.names)

    return pages.mapInArrow(extract_batches, schema)


def extract_fields_deduplicated(
    pages: DataFrame, rules: Sequence[Rule], page_id: str
) -> DataFrame:
    """Run `extract_fields`, keeping one row per ``page_id``. Rows sharing an id must be equal."""
    return extract_fields(pages, rules, page_id).distinct()


def extract_field_rows(
    pages: DataFrame, rules: Sequence[Rule], page_id: str, value_type: str = "string"
) -> DataFrame:
    """Return one row (page columns, field_name, value, is_readable) per page and rule.

    All rules must be of the same type. A page is readable if any rule matches an element.
    """
    indexed_rules = [replace(rule, name=f"_rule_{i}") for i, rule in enumerate(rules)]
    values = f"CAST(array({', '.join(rule.name for rule in indexed_rules)}) AS array<{value_type}>)"
    page_cols = [name for name in pages.columns if name != "html"]
    names = lit([rule.name for rule in rules]).cast("array<string>")
    return (
        extract_fields(pages, indexed_rules, page_id)
        .selectExpr(*page_cols, f"{values} AS _values")
        .distinct()
        .withColumn("is_readable", expr("exists(_values, value -> value IS NOT NULL)"))
        .select(
            *page_cols, "is_readable", posexplode("_values").alias("_place", "value")
        )
        .select(
            *page_cols, names[col("_place")].alias("field_name"), "value", "is_readable"
        )
    )
