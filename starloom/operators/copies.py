"""Row deduplication for batch and streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_construct_agg

from starloom.functions.columns import named
from starloom.operators.joins import fits_broadcast, lookup_join
from starloom.storage.scratch import measure

# Number of bits in a bitmap built by Spark's bitmap_construct_agg.
ROWS_PER_BITMAP = 32_768


def deduplicate_by_digest(parquet_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows of a Parquet table's string ``columns`` without shuffling the text.

    Rows are compared by SHA-256 digest, and a second scan keeps one row per digest by file path and
    row index. This broadcasts two bits per row, and falls back to a shuffle if that is too large.
    """
    text_cols = named(columns)
    block_keys = ["_file", "_block"]
    indexed = parquet_df.selectExpr(
        *text_cols,
        "_metadata.file_path AS _file",
        f"_metadata.row_index DIV {ROWS_PER_BITMAP} AS _block",
        f"int(_metadata.row_index % {ROWS_PER_BITMAP}) AS _bit",
    )
    # Include the lengths in the digest to disambiguate column boundaries and nulls.
    lengths = [f"string(nvl(octet_length({column}), -1))" for column in text_cols]
    digest = (
        f"unhex(sha2(concat_ws(',', {', '.join(lengths + text_cols)}), 256)) AS _digest"
    )
    # Pick among duplicates by hash. Always keeping the first would skew downstream work towards
    # the tasks that read the first files.
    position = (
        "struct(hash(_file, _block, _bit) % 128 AS _lot, _file, _block, _bit) AS _at"
    )
    selected = (
        indexed.selectExpr(digest, position)
        .groupBy("_digest")
        .agg(F.min("_at").alias("_at"))
    )
    bitmap = bitmap_construct_agg("_bit").alias("_map")
    bitmaps = selected.select("_at.*").groupBy(*block_keys).agg(bitmap)
    byte_expr = "smallint(conv(hex(substring(_map, _no, 1)), 16, 10))"
    byte_array_expr = (
        f"transform(sequence(1, length(_map)), _no -> {byte_expr}) AS _kept"
    )
    keep_masks = measure(bitmaps.selectExpr(*block_keys, byte_array_expr))
    keep_masks = replace(
        keep_masks, size_in_bytes=keep_masks.rows * ROWS_PER_BITMAP // 4
    )
    if not fits_broadcast(keep_masks):
        return indexed.selectExpr(*text_cols).distinct()
    is_selected = "getbit(_kept[shiftright(_bit, 3)], _bit % 8) = 1"
    return (
        lookup_join(indexed, keep_masks, block_keys)
        .where(is_selected)
        .selectExpr(*text_cols)
    )


def reduce_repeated_keys(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    threshold: int = 1,
) -> DataFrame:
    """Apply ``reducer`` to at least those rows whose key occurs more than ``threshold`` times.

    Intended for wide rows: the keys alone are counted first, so the other rows pass through without
    a shuffle. If the frequent keys are too many to broadcast, ``reducer`` is applied to all rows.
    ``df`` is scanned several times and should be a materialized table.
    """
    key_counts = df.groupBy(*named(keys)).count()
    hot_keys = measure(key_counts.where(f"count > {threshold}").drop("count"))
    if not fits_broadcast(hot_keys):
        return reducer(df)
    rare, frequent = (
        lookup_join(df, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return rare.unionByName(reducer(frequent))


def deduplicate_batch(batch: pa.RecordBatch, id_column: str) -> pa.RecordBatch:
    """Keep the first row for each id in an Arrow batch."""
    _, first_indices = np.unique(
        batch[id_column].to_numpy(zero_copy_only=False), return_index=True
    )
    return batch if len(first_indices) == batch.num_rows else batch.take(first_indices)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id in a stream, however late its duplicates arrive.

    Streaming deduplication shuffles all rows of an id to the task that holds its state. Each Arrow
    batch is deduplicated map-side first, so millions of duplicates cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (deduplicate_batch(batch, id_column) for batch in batches)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
