"""Jobs over the raw CSV uploads: validation, typed staging and type drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    size,
    when,
)

from starloom.functions.cleaning import (
    ISO_DATE_PATTERN,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from starloom.functions.csv_text import has_fields, split_fields, split_records
from starloom.operators.cleaning import clean
from starloom.plans.crawl.rules import read_field_rules
from starloom.plans.ingest.records import (
    RECORD_ID,
    bad_records,
    checked_once,
    good_records,
    only_good,
    read_upload_records,
    superseded_uploads,
)
from starloom.register.fields import FIELDS
from starloom.register.records import TYPING_RULES
from starloom.sources.tables import read_table, write_tables


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header, count valid and malformed records, and flag latest uploads."""
    uploads = read_table(spark, data_dir, "csv_files")
    expected_header = [
        rule.csv_name or None for rule in read_field_rules(spark, data_dir)
    ]
    header = get("records", 0)
    header_ok = has_fields(header, max(len(expected_header), 1)) & (
        split_fields(header) == lit(expected_header).cast("array<string>")
    )
    valid_records = F.filter(
        "records", lambda text, index: (index > 0) & has_fields(text, len(FIELDS))
    )
    validation_results = uploads.withColumn(
        "records", split_records(expr("nvl(csv_text, '')"))
    ).select(
        "file_id",
        "file_name",
        coalesce(header_ok, lit(False)).alias("header_ok"),
        size(valid_records).cast("bigint").alias("good_records"),
        expr("greatest(size(records) - 1, 0) AS all_records"),
    )
    superseded = superseded_uploads(uploads).withColumn("is_superseded", lit(True))
    return validation_results.join(superseded, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "header_ok",
        "good_records",
        "all_records - good_records AS bad_records",
        "is_superseded IS NULL AS is_latest",
    )


def csv_typed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage valid records from the latest uploads with declared types, and quarantine the rest.

    Only numbers and the date are converted. Text keeps its leading zeros, signs and spaces.
    """
    records = checked_once(read_upload_records(spark, data_dir, latest_only=True))
    tables = {
        "bad_records": bad_records(records),
        "staged_records": clean(good_records(records, RECORD_ID), TYPING_RULES),
    }
    return write_tables(tables, output_dir)["staged_records"]


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from their values.

    ``loses_text`` flags columns such as phone numbers, where a numeric type would drop a leading
    zero or plus sign. This is why ingestion uses an explicit schema.
    """
    value = col("value")
    fields = posexplode(split_fields(col("record_text"))).alias("place", "value")
    integer_type = (
        when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    value_type = (
        when(value.isNull(), "empty")
        .when(is_full_match(value, INTEGER_PATTERN), integer_type)
        .when(is_full_match(value, NUMBER_PATTERN), "double")
        .when(
            is_full_match(value, ISO_DATE_PATTERN) & value.try_cast("date").isNotNull(),
            "date",
        )
        .otherwise("string")
    )
    inferred_type = """
        CASE WHEN every(kind = 'empty') THEN 'empty'
             WHEN every(kind IN ('empty', 'int')) THEN 'int'
             WHEN every(kind IN ('empty', 'int', 'bigint')) THEN 'bigint'
             WHEN every(kind IN ('empty', 'int', 'bigint', 'double')) THEN 'double'
             WHEN every(kind IN ('empty', 'date')) THEN 'date'
             ELSE 'string' END AS inferred_type"""
    is_numeric = col("inferred_type").isin("int", "bigint", "double")
    return (
        only_good(read_upload_records(spark, data_dir, latest_only=False))
        .select("file_id", fields)
        .withColumn("kind", value_type)
        .groupBy("file_id", expr("place + 1 AS field_no"))
        .agg(
            expr(inferred_type),
            count_if(value.rlike(r"\A(?:\+|0[0-9])")).alias("padded"),
        )
        .withColumn("loses_text", is_numeric & (col("padded") > 0))
        .drop("padded")
    )
