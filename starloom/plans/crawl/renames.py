"""Detect renamed HTML element ids and recover the field values that extraction missed."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from starloom.functions.markup import Page, parse_attributes
from starloom.operators.extraction import ItemsLiteral, Text, extract_field_rows
from starloom.operators.joins import lookup_join
from starloom.plans.crawl.rules import FieldRule, read_captures, read_field_rules
from starloom.sources.tables import read_table
from starloom.storage.scratch import measure

# Evidence types: a capture is a gap for a rule, supports a candidate id, or rules one out.
GAP, SUPPORTS, RULES_OUT = range(3)


def detect_renamed_element_ids(
    captures: DataFrame, rules: Sequence[FieldRule]
) -> dict[FieldRule, str]:
    """Map each rule whose element appears renamed to its new id. Captures must be deduplicated.

    A gap is a capture where a rule does not match but its adjacent rules do. The new id must start
    between those elements in a majority of gaps and never co-occur with the original element.
    """

    def count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_attributes_cached = lru_cache(maxsize=4096)(parse_attributes)
        for batch in batches:
            pages = (
                Page(html.as_py() or "", parse_attributes_cached)
                for html in batch["html"]
            )
            if counts := Counter(
                evidence
                for page in pages
                for evidence in _iter_rename_evidence(page, rules)
            ):
                columns = map(pa.array, [*zip(*counts), list(counts.values())])
                yield pa.record_batch(list(columns), ["rule", "id", "sign", "captures"])

    candidates = (
        captures.mapInArrow(
            count_evidence, "rule bigint, id string, sign bigint, captures bigint"
        )
        .groupBy("rule", "id")
        .agg(
            expr(f"sum(if(sign = {GAP}, captures, 0)) AS gaps"),
            expr(f"sum(if(sign = {SUPPORTS}, captures, 0)) AS support"),
            expr(f"bool_or(sign = {RULES_OUT}) AS is_ruled_out"),
        )
    )
    best_candidates = (
        candidates.where("NOT is_ruled_out")
        .groupBy("rule")
        .agg(
            expr("min_by(id, (-support, id))"),
            expr("2 * max(support) > sum(gaps) AS wins"),
        )
    )
    return {
        rules[i]: new_id
        for i, new_id, has_majority in best_candidates.collect()
        if has_majority
    }


def _iter_rename_evidence(
    page: Page, rules: Sequence[FieldRule]
) -> Iterator[tuple[int, str, int]]:
    known_ids = {"", *(rule.element.id for rule in rules)}
    candidates = [
        element
        for element in page.identified()
        if element.attributes["id"] not in known_ids
    ]
    matches = [page.find(rule.element) for rule in rules]
    # Start offset of each rule's element, padded with sentinels for the page's start and end.
    offsets = [0, *(element and element.start for element in matches), float("inf")]
    for i, rule in enumerate(rules):
        prev_start, start, next_start = offsets[i : i + 3]
        if start is not None:
            yield from (
                (i, element.attributes["id"], RULES_OUT) for element in candidates
            )
        elif None not in (prev_start, next_start):
            yield i, "", GAP
            yield from {
                (i, element.attributes["id"], SUPPORTS)
                for element in candidates
                if element.tag == rule.element.tag.lower()
                and prev_start < element.start < next_start
            }


def renamed_element_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover field values from stored captures using each renamed element's new id."""
    captures = read_captures(spark, data_dir, [])
    # Deduplicate only captures with duplicate ids to avoid shuffling every page.
    capture_counts = (
        read_table(spark, data_dir, "detail_pages").groupBy("capture_id").count()
    )
    duplicate_ids = measure(capture_counts.where("count > 1").select("capture_id"))
    unique, duplicates = (
        lookup_join(captures, duplicate_ids, ["capture_id"], how, keys_from=captures)
        for how in ("left_anti", "left_semi")
    )
    renamed = detect_renamed_element_ids(
        unique.union(duplicates.distinct()), read_field_rules(spark, data_dir)
    )

    extractors = [
        (ItemsLiteral if rule.is_list else Text)(
            rule.field_name, replace(rule.element, id=new_id)
        )
        for rule, new_id in renamed.items()
    ]
    new_id = lit(None).cast("string")
    for extractor in extractors:
        new_id = when(
            col("field_name") == extractor.name, extractor.element.id
        ).otherwise(new_id)
    return (
        extract_field_rows(
            captures if extractors else captures.limit(0), extractors, "capture_id"
        )
        .where("value IS NOT NULL")
        .withColumns(
            {"new_element_id": new_id, "field_value": expr("nullif(value, '')")}
        )
        .select("capture_id", "field_name", "new_element_id", "field_value")
    )
