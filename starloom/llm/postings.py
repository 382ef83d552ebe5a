"""Helpers for shuffling postings: one entry per word of a corpus, such as (shingle, document).

A Spark row per entry would cost several times the entry itself. Instead, the entries of each text
chunk are packed into one row of arrays per bucket, and a task processes one bucket at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.corpus import DOC_KEY_EXPRS
from starloom.llm.words import Lists, changes, mix64, release_memory, iter_text_chunks
from starloom.session import shuffle_partitions

TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024
# Buckets are hash-partitioned across tasks, so too few buckets would cause skew.
MIN_BUCKETS = 64

Columns = list[np.ndarray]


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the bucket count needed for at most about a million entries per bucket."""
    total_bytes = docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    return max(
        total_bytes // TEXT_BYTES_PER_BUCKET,
        shuffle_partitions(docs.sparkSession),
        MIN_BUCKETS,
    )


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        (mix64(keys) >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)


def pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per bucket, with an array for each of ``columns``."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    group_starts = np.flatnonzero(changes(bucket_ids))
    bounds = np.append(group_starts, len(order))
    arrays = {
        name: Lists(values[order], bounds).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[group_starts], **arrays})


def map_chunks(
    docs: DataFrame,
    func: Callable[[np.ndarray, pa.Array], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the ids and texts of each chunk of documents, skipping null ids.

    Partitions are sorted first so that a retried task produces the same chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from func(chunk["doc_id"].to_numpy(), chunk["text"])

    docs_with_id = docs.selectExpr(DOC_KEY_EXPRS["doc_id"], "text").where(
        "doc_id IS NOT NULL"
    )
    return docs_with_id.sortWithinPartitions("doc_id", "text").mapInArrow(
        process_partition, schema
    )


def map_buckets(
    packed_df: DataFrame,
    func: Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket from `pack_by_bucket`, passing its id and batches of entries."""

    def unpack_entries(batch: pa.RecordBatch) -> Columns:
        return [column.flatten().to_numpy() for column in batch.columns[1:]]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (bucket,), parts in iter_sorted_groups(batches, ["bucket"]):
            yield from func(bucket, map(unpack_entries, parts))

    partitioned_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(process_partition, schema)


def concat_parts(parts: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts)]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: list[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, rows) for each group. Batches must be sorted by the numeric ``key_cols``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_cols]
            group_starts = np.flatnonzero(
                np.any([changes(column) for column in columns], axis=0)
            )
            for start, end in pairwise([*group_starts.tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
    release_memory()
