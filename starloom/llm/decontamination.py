"""Detect benchmark contamination in documents using MinHash containment search.

A short item in a long document has near-zero Jaccard similarity, so their sketches would rarely
match. Instead, only the items are sketched, and every document shingle is screened against those
sketches (Koslicki and Zabeti, 2019). As in LSH Ensemble (Zhu et al., 2016), the index is
partitioned by size and each partition is tuned to its largest items: its sketches keep more minimum
hashes than a match for such an item can be missing, so there are no false negatives. Each candidate
is then verified against its full shingle set.
"""

import math
import string
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, isnotnull, sort_array

from starloom.llm.corpus import DOC_KEY_EXPRS, store, join_doc_results
from starloom.llm.words import (
    Lists,
    Words,
    contains,
    lower_and_blank_chars,
    concat_ranges,
    iter_text_chunks,
    hash_shingles,
)
from starloom.storage.scratch import measure

ITEM_BYTES_PER_PASS = 8 * 1024 * 1024

_LEAKS_SCHEMA = "doc_id bigint, version bigint, item_id bigint, containment double"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``leaked_items`` and their maximum ``containment``.

    A ``benchmark`` item (item_id, text) has leaked if a document contains at least ``threshold`` of
    its shingles, ignoring case and ASCII punctuation. An item shorter than one shingle has leaked
    if a document contains all its words consecutively. Null texts and texts with no words never
    match. Clean documents get an empty array and a containment of 0. An item with a null id flags
    the document but is not listed, and duplicate items are listed once.

    The index is sent to every task, so a large benchmark is split into shards, one per corpus pass.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and shingles need a word")
    min_containment = Fraction(threshold).limit_denominator(10_000)
    items = measure(
        benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    )
    num_shards = items.size_in_bytes // item_bytes_per_pass + 1
    shards = [
        items.frame.where(f"pmod(xxhash64(*), {num_shards}) = {shard_id}")
        for shard_id in range(num_shards)
    ]
    leaks_df = reduce(
        DataFrame.union,
        (
            _find_leaks(docs, shard_df, shingle_words, min_containment)
            for shard_df in shards
        ),
    )
    results_df = leaks_df.groupBy(*DOC_KEY_EXPRS).agg(
        sort_array(collect_set("item_id")).alias("leaked_items"),
        F.max("containment").alias("containment"),
    )
    return join_doc_results(docs, measure(results_df)).withColumns(
        {
            "contaminated": isnotnull("containment"),
            "leaked_items": expr("nvl(leaked_items, array())"),
            "containment": expr("nvl(containment, 0D)"),
        }
    )


class ContainmentIndex:
    """An index of each item's bottom-k shingle hashes, with k set by the item's size partition.

    ``least`` is the minimum containment required for a match.
    """

    def __init__(self, items: Lists, least: Fraction):
        self._items = items
        self._needed = -(-items.sizes * least.numerator // least.denominator)
        partitions = np.ceil(np.log2(np.maximum(items.sizes, 1))).astype(np.int64)
        # Keep twice the allowed misses, so a common phrase alone does not produce a candidate.
        k_by_partition = [
            2 * math.floor((1 - least) * 2**power) + 2 for power in range(40)
        ]
        sketch_sizes = np.minimum(np.array(k_by_partition)[partitions], items.sizes)
        self._hits_needed = sketch_sizes - (items.sizes - self._needed)

        hashes = items.values[concat_ranges(items.bounds[:-1], sketch_sizes)]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = np.repeat(np.arange(len(items)), sketch_sizes)[order]
        # Prefilter on the low hash bits to reject almost all shingles before the binary search.
        self._sieve = np.zeros(16 << len(hashes).bit_length(), bool)
        self._sieve[hashes & (len(self._sieve) - 1)] = True

    def search(self, docs: Lists) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item index, containment) for each match."""
        prefiltered = docs.where(self._sieve[docs.values & (len(self._sieve) - 1)])
        hits = prefiltered.where(contains(self._hashes, prefiltered.values)).distinct()
        for doc_idx in np.flatnonzero(hits.sizes).tolist():
            starts = self._hashes.searchsorted(hits[doc_idx])
            positions = concat_ranges(
                starts, self._hashes.searchsorted(hits[doc_idx], "right") - starts
            )
            item_indices, hit_counts = np.unique(
                self._owners[positions], return_counts=True
            )
            candidates = item_indices[
                hit_counts >= self._hits_needed[item_indices]
            ].tolist()
            sorted_hashes = np.sort(docs[doc_idx]) if candidates else None
            for item_idx in candidates:
                match_mask = contains(sorted_hashes, self._items[item_idx])
                if match_mask.sum() >= self._needed[item_idx]:
                    yield doc_idx, item_idx, match_mask.mean()


def _hash_words(texts: pa.Array) -> Lists:
    return Words(lower_and_blank_chars(texts, string.punctuation)).hashes()


def _build_indexes(
    items: Lists, width: int, least: Fraction
) -> dict[int, ContainmentIndex]:
    """Build one index per shingle width. An item shorter than ``width`` words is one shingle."""
    widths = np.minimum(items.sizes, width)[items.rows]
    return {
        shingle_width: ContainmentIndex(
            hash_shingles(
                items.where(widths == shingle_width), shingle_width
            ).distinct(),
            least,
        )
        for shingle_width in np.unique(widths).tolist()
    }


def _find_leaks(
    docs: DataFrame, items_df: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Find leaks for one benchmark shard and materialize them so its index can be freed."""
    items_table = items_df.toArrow()
    indexes = _build_indexes(
        _hash_words(items_table["text"].combine_chunks()), width, least
    )
    item_ids = items_table["item_id"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_hashes = _hash_words(chunk["text"])
            matches = []
            for shingle_width, index in indexes.items():
                matches.extend(index.search(hash_shingles(word_hashes, shingle_width)))
            if matches:
                doc_indices, item_indices, containments = map(pa.array, zip(*matches))
                leaks = chunk.select(list(DOC_KEY_EXPRS)).take(doc_indices)
                leaks = leaks.append_column("item_id", item_ids.take(item_indices))
                yield leaks.append_column("containment", containments)

    return store(
        docs.selectExpr(*DOC_KEY_EXPRS.values(), "text").mapInArrow(
            search_partition, _LEAKS_SCHEMA
        )
    )
