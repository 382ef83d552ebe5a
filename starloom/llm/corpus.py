"""Corpus table I/O and helpers that add operator results while preserving other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from starloom.functions.columns import named
from starloom.operators.joins import lookup_join
from starloom.session import session_settings
from starloom.sources.tables import table_path
from starloom.storage.scratch import Measured, measure, materialize_as_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Composite document key. The version distinguishes different texts that share a doc_id.
DOC_KEY_EXPRS = {
    "doc_id": "bigint(doc_id) AS doc_id",
    "version": "xxhash64(text) AS version",
}

_MATERIALIZE_CONF = {
    # Without cleanup, shuffle files accumulate across steps until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held both off-heap and in Python, which only needs one chunk at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_as_table(df)


def materialize_with_stats(df: DataFrame) -> Measured:
    """Materialize ``df`` like `store`, collecting row and byte counts in the same pass."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return measure(df, as_table=True)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``struct_col`` into columns, evaluating it once regardless of downstream use."""
    fields = inline(array(struct_col))
    return df.select(*named(_columns_except(df, df.select(fields).columns)), fields)


def join_doc_results(docs: DataFrame, results: Measured) -> DataFrame:
    """Left join ``results``, which must be unique on doc_id (and version, if present).

    Document text is shuffled only if the measured size of ``results`` is too large to broadcast.
    """
    join_keys = [name for name in DOC_KEY_EXPRS if name in results.frame.columns]
    result_cols = [name for name in results.frame.columns if name not in join_keys]
    wrapped_df = docs.selectExpr(
        "struct(*) AS document", *(DOC_KEY_EXPRS[key] for key in join_keys)
    )
    joined_df = lookup_join(wrapped_df, results, join_keys, "left", skewed=False)
    doc_cols = [
        col("document")[name].alias(name) for name in _columns_except(docs, result_cols)
    ]
    return joined_df.select(*doc_cols, *result_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _columns_except(df: DataFrame, excluded_cols: list[str]) -> list[str]:
    return [name for name in df.columns if name.lower() not in excluded_cols]
