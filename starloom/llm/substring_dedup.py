"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference consists of all documents with a smaller id, split into blocks.

1. An index of all word windows finds the candidate blocks that share a window with each document.
2. The document is parsed greedily into the longest factors found in those blocks, comparing the
   actual words. Hashes only select candidates, so a collision never causes a word to be removed.
3. A greedy parse can split a duplicate, so the search for the next factor starts just under one
   window before the previous factor ends. Factors of at least one window become duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set

from starloom.llm import postings
from starloom.llm.corpus import (
    DOC_KEY_EXPRS,
    store,
    unique_column_name,
    with_struct_fields,
    join_doc_results,
)
from starloom.llm.postings import Columns, hash_to_bucket, pack_by_bucket, concat_parts
from starloom.llm.words import (
    Words,
    from_byte_buffers,
    sizes_to_offsets,
    byte_lengths,
    changes,
    chunk_slices,
    contains,
    concat_ranges,
    iter_text_chunks,
    hash_shingles,
)
from starloom.storage.scratch import measure

# Number of windows per block. Consecutive blocks overlap by the window width minus one word.
BLOCK_WINDOWS = 64

# The key is the window hash in an index entry, and the requesting document's id in a block request.
_POSTINGS_SCHEMA = (
    "bucket bigint, key array<bigint>, source array<bigint>, block array<int>"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " duplicate_spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are compared without normalization, and spans are matched against the original input.
    ``text`` is replaced by the remaining text, with its whitespace preserved. Adds ``n_words``,
    ``n_removed`` and ``duplicate_spans`` (zero-based, end-exclusive ranges of word indices).

    Null text stays null and has zero words. Text is not deduplicated against itself or other rows
    with the same id. Rows with a null id are left unchanged and never used as a reference.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    requests = store(_build_block_requests(docs, min_words))
    # Use a plain join so that Spark can split partitions skewed by heavily requested blocks.
    candidate_blocks = requests.join(
        _fetch_requested_blocks(docs, requests, min_words), ["source", "block"]
    )
    requester_col = unique_column_name(docs, "wanted_by")
    blocks_col = unique_column_name(docs, "blocks")
    references = candidate_blocks.groupBy(col("doc_id").alias(requester_col)).agg(
        collect_set("words").alias(blocks_col)
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate_udf(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        blocks = blocks.cast(pa.list_(texts.type))
        sizes = byte_lengths(texts) + byte_lengths(pc.binary_join(blocks, ""))
        results = [
            _remove_duplicate_spans(texts[rows], blocks[rows], min_words)
            for rows in chunk_slices(sizes)
        ]
        return pa.concat_arrays(results)

    joined = docs.join(references, col("doc_id") == col(requester_col), "left")
    return with_struct_fields(joined, deduplicate_udf("text", blocks_col)).drop(
        requester_col, blocks_col
    )


def _build_block_requests(docs: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, source, block) rows locating each repeated window in an earlier document."""
    num_buckets = postings.estimate_bucket_count(docs)

    def bucket_by_key(entries: Columns, bucket_offset: int = 0) -> pa.RecordBatch:
        key, source, block = entries
        return pack_by_bucket(
            bucket_offset + hash_to_bucket(key, num_buckets),
            key=key,
            source=source,
            block=block,
        )

    def index_chunk(doc_ids: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Emit one index entry per distinct window in the chunk, and block requests for repeats."""
        shingles = hash_shingles(Words(texts).hashes(), width)
        block_ids = (
            concat_ranges(np.zeros(len(doc_ids), np.int64), shingles.sizes)
            // BLOCK_WINDOWS
        )
        index, requests = _find_first_occurrences(
            [shingles.values, doc_ids[shingles.rows], block_ids.astype(np.int32)]
        )
        yield bucket_by_key(index)
        yield bucket_by_key(requests, bucket_offset=num_buckets)

    def merge_index(bucket: int, parts: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        if bucket >= num_buckets:
            yield from map(bucket_by_key, parts)
            return
        index = None
        for part in parts:
            index, requests = _find_first_occurrences(
                concat_parts([index, part]) if index else part
            )
            yield bucket_by_key(requests)

    def deduplicate_requests(
        _: int, parts: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _deduplicate_entries(concat_parts(parts)), ["doc_id", "source", "block"]
        )

    index = postings.map_chunks(docs, index_chunk, _POSTINGS_SCHEMA)
    requests = postings.map_buckets(index, merge_index, _POSTINGS_SCHEMA)
    return postings.map_buckets(
        requests, deduplicate_requests, "doc_id bigint, source bigint, block int"
    )


def _find_first_occurrences(entries: Columns) -> tuple[Columns, Columns]:
    """Return each window's earliest entry, and the requests for its block from later documents."""
    hashes, sources, block_ids = entries
    order = np.argsort(hashes)
    is_first = changes(hashes[order])
    duplicate_idx = order[~(is_first & np.roll(is_first, -1))]
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (block_ids[duplicate_idx], sources[duplicate_idx], hashes[duplicate_idx])
        )
    ]
    is_first = changes(hashes[duplicate_idx])
    earliest_idx = duplicate_idx[is_first][np.cumsum(is_first) - 1]
    is_later = sources[duplicate_idx] > sources[earliest_idx]
    requester_idx = duplicate_idx[is_later]
    source_idx = earliest_idx[is_later]
    index = [np.delete(column, duplicate_idx[~is_first]) for column in entries]
    return index, _deduplicate_entries(
        [sources[requester_idx], sources[source_idx], block_ids[source_idx]]
    )


def _deduplicate_entries(entries: Columns) -> Columns:
    order = np.lexsort(entries[::-1])
    unique_idx = order[np.any([changes(column[order]) for column in entries], axis=0)]
    return [column[unique_idx] for column in entries]


def _fetch_requested_blocks(
    docs: DataFrame, requests: DataFrame, width: int
) -> DataFrame:
    """Return (source, block, words) for each requested block."""
    requested_blocks = requests.groupBy(col("source").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    sources = join_doc_results(
        docs.selectExpr(DOC_KEY_EXPRS["doc_id"], "text"), measure(requested_blocks)
    )
    blocks = sources.where("blocks IS NOT NULL").mapInArrow(
        partial(_extract_blocks, width=width), "source bigint, block int, words string"
    )
    return store(blocks)


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        rows = pc.list_parent_indices(chunk["blocks"]).to_numpy()
        block_ids = chunk["blocks"].flatten().to_numpy()
        start_word = words.bounds[rows] + block_ids * BLOCK_WINDOWS
        end_word = np.minimum(
            start_word + BLOCK_WINDOWS + width - 1, words.bounds[rows + 1]
        )
        # When several texts share an id, a shorter one may not contain the requested block.
        has_block = start_word < end_word
        starts = words.starts[start_word[has_block]]
        sizes = words.ends[end_word[has_block] - 1] - starts
        block_texts = from_byte_buffers(
            words.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).cast(pa.string())
        columns = [
            chunk["doc_id"].take(rows[has_block]),
            block_ids[has_block],
            block_texts,
        ]
        yield pa.record_batch(columns, ["source", "block", "words"])


def _remove_duplicate_spans(
    texts: pa.Array, blocks: pa.ListArray, width: int
) -> pa.StructArray:
    """Factorize each text against its reference blocks and remove the matching spans."""
    words = Words(pa.concat_arrays([texts, blocks.flatten()]))
    seeds = hash_shingles(words.hashes(), width)
    seed_starts = concat_ranges(words.bounds[:-1], seeds.sizes)
    remaining_words = np.repeat(words.bounds[1:], seeds.sizes) - seed_starts
    # One word longer than a block, so that every comparison ends in a mismatch.
    compare_length = BLOCK_WINDOWS + width
    word_windows = sliding_window_view(
        np.append(words.numbers(), np.full(compare_length, -1)), compare_length
    )
    offsets = np.arange(compare_length)

    def iter_factors(target: slice, reference: slice) -> Iterator[tuple[int, int]]:
        """Yield the factors, as word index ranges, of the text whose seeds are in ``target``."""
        order = reference.start + np.argsort(seeds.values[reference])
        reference_hashes = seeds.values[order]
        target_hashes = seeds.values[target]
        candidate_starts = np.flatnonzero(contains(reference_hashes, target_hashes))
        cursor = 0
        while cursor < len(candidate_starts):
            start = int(candidate_starts[cursor])
            seed = target_hashes[start]
            seed_idx = target.start + start
            matches = order[
                reference_hashes.searchsorted(seed) : reference_hashes.searchsorted(
                    seed, "right"
                )
            ]
            is_equal = (
                word_windows[seed_starts[matches]]
                == word_windows[seed_starts[seed_idx]]
            )
            is_equal &= offsets < remaining_words[matches, None]
            length = int(min(is_equal.argmin(axis=1).max(), remaining_words[seed_idx]))
            if length >= width:
                yield start, start + length
            cursor = candidate_starts.searchsorted(
                start + max(length - width, 0), "right"
            )

    block_bounds = len(texts) + sizes_to_offsets(
        pc.list_value_length(blocks).fill_null(0).to_numpy()
    )
    spans, cleaned_texts = [], texts.to_pylist()
    for row in range(len(texts)):
        target = slice(*seeds.bounds[row : row + 2])
        reference = slice(*seeds.bounds[block_bounds[row : row + 2]])
        spans.append(
            _merge_spans(iter_factors(target, reference))
            if reference.start < reference.stop
            else []
        )
        if spans[row]:
            cleaned_texts[row] = _text_without_spans(words, row, spans[row])
    columns = {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_words": pa.array(np.diff(words.bounds)[: len(texts)]),
        "n_removed": pa.array(
            [sum(end - start for start, end in row_spans) for row_spans in spans]
        ),
        "duplicate_spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(factors: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in factors:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _text_without_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    """Return the text with the words in ``spans`` and their trailing whitespace removed."""
    starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
    text_start = words.offsets[row] + 1
    text_end = words.offsets[row + 1] - 1
    boundaries = [text_start, *np.append(starts, text_end)[np.ravel(spans)], text_end]
    return b"".join(
        words.data[a:b].tobytes() for a, b in zip(boundaries[::2], boundaries[1::2])
    ).decode()
