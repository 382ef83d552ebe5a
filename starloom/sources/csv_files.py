"""Lossless CSV I/O that preserves quotes, backslashes, line breaks and surrounding whitespace."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from starloom.functions.csv_text import ends_inside_quotes
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize_wide

# Escape quotes by doubling them, as spreadsheets expect. Spark defaults to a backslash.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``folder`` with CSV files, each with a header row."""
    df.write.mode("overwrite").partitionBy(*partition_by).options(**_DIALECT).csv(
        folder
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_csv` output, applying ``schema`` by position and failing on malformed records.

    Multiline CSV files are not splittable, so repartition when there are fewer files than cores.
    """
    df = (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    cores = spark.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= cores else df.repartition(cores)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_id, file_name, record_no, record_text) for each record, excluding headers.

    Handles files of any size and malformed records. Files are read in blocks of lines. A task
    cannot tell whether its block starts inside a quoted field, so it numbers records for both
    cases. Per-block summaries then resolve each block's actual starting state.
    """
    lines = materialize_wide(_number_lines_by_quote_state(spark, path))
    block_key = ["file_name", "block"]
    block_summaries = lines.groupBy(*block_key).agg(
        *[max_by(name, "place").alias(name) for name in ("ends_open", "begun")]
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    resolved_blocks = (
        block_summaries.withColumn(
            "open_after", _quote_state_after(file_window, at_first=0)
        )
        .withColumn("begins_open", lag("open_after", 1, 0).over(file_window))
        .withColumn("own", expr("begun[begins_open]"))
        .select(
            *block_key,
            "begins_open",
            (F.sum("own").over(file_window) - col("own")).alias("before")
        )
    )
    text = expr(
        r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n')"
    )
    return (
        lookup_join(lines, resolved_blocks, block_key, skewed=False)
        .where("in_record[begins_open]")
        .groupBy("file_name", expr("before + begun[begins_open] - 1 AS record_no"))
        .agg(regexp_replace(text, r"\r\z", "").alias("record_text"))
        .where("record_no > 0")
        .select(xxhash64("file_name").alias("file_id"), "*")
    )


def _number_lines_by_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and annotate them for both possible starting quote states of their block.

    Each annotation is an array indexed by that state (0 = outside quotes, 1 = inside).
    ``ends_open`` flags lines that end inside quotes, ``in_record`` flags lines that belong to a
    record, and ``begun`` is the running count of records started in the block.
    """
    line = col("value")
    end_states = [
        ends_inside_quotes(text).cast("int") for text in (line, concat(lit('"'), line))
    ]
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        array(*end_states).alias("ends_open"),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("place")
    start_states = (0, 1)
    is_non_empty = ~col("line").isin("", "\r")
    was_open = [
        lag(col("ends_open")[state], 1, state).over(block_window) == 1
        for state in start_states
    ]
    record_starts = [is_non_empty & ~col("was_open")[state] for state in start_states]
    return (
        lines.withColumn(
            "ends_open",
            array(*[_quote_state_after(block_window, state) for state in start_states]),
        )
        .withColumn("was_open", array(*was_open))
        .withColumn(
            "in_record",
            array(*[is_non_empty | col("was_open")[state] for state in start_states]),
        )
        .withColumn(
            "begun",
            array(
                *[count_if(is_start).over(block_window) for is_start in record_starts]
            ),
        )
        .drop("was_open")
    )


def _quote_state_after(window: WindowSpec, at_first: int) -> Column:
    """Return the running quote state after each chunk (line or block): 1 inside quotes, else 0.

    ``ends_open`` holds a chunk's end state for each start state, so a chunk either resets the state
    to a fixed value, preserves it or toggles it. The running state is the value of the last reset
    (``at_first`` if there is none) with all later toggles applied.
    """
    from_outside = col("ends_open")[0]
    from_inside = col("ends_open")[1]
    toggle_count = count_if(from_outside > from_inside).over(window)
    reset = when(from_outside == from_inside, from_outside + toggle_count)
    last_reset = coalesce(last(reset, ignorenulls=True).over(window), lit(at_first))
    return ((last_reset + toggle_count) % 2).cast("int")
