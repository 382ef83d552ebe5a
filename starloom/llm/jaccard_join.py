"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A set of n shingles needs an overlap of at least T = ceil(threshold * n) with any match.

1. Prune documents with more than n - T shingles found in no other document, as they cannot match.
2. Deduplicate the remaining shingle sets, weighting each by its number of copies.
3. Apply prefix filtering: two matching sets share one of the n - T + 1 rarest shingles of each. A
   shingle's blocking key is the first set that contains it, so that the many shingles of
   near-duplicates map to few blocks. Blocks are partitioned by set size, and oversized blocks are
   split into slices.
4. Each task runs the T-occurrence search on one or two slices. It returns a spanning forest and a
   link count per set, never the pairs, and the forests are merged into connected components.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm import postings
from starloom.llm.corpus import DOC_KEY_EXPRS, store, join_doc_results
from starloom.llm.divide_skip import InvertedLists
from starloom.llm.postings import (
    Columns,
    hash_to_bucket,
    pack_by_bucket,
    concat_parts,
    iter_sorted_groups,
)
from starloom.llm.words import Lists, changes, shingles, iter_text_chunks
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import measure

SETS_PER_SLICE = 512
SHINGLES_PER_SLICE = 500_000

_SEARCH_KEY = ["leader", "band", "low_slice", "high_slice"]


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Return (doc_id, version, n_shingles, component_id, n_links) for every row of ``docs``.

    Two rows are linked if their shingle sets, with A-Z lowercased, have a Jaccard similarity of at
    least ``threshold``. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` counts the other rows it is linked to, including exact copies and duplicate rows.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and no
    links. A row with a null id is linked like any other but never supplies the component id, and
    rows that share an id are each compared on their own text. No other column is read.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and shingles need a word")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    shingled_docs = store(_build_shingle_sets(docs, shingle_words, min_similarity))
    sets = store(
        shingled_docs.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            first("shingles").alias("shingles"),
            first("n_shingles").alias("size"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    searches = _plan_searches(_assign_blocks(sets, min_similarity), sets_per_slice)
    forests = store(
        searches.join(sets.select("set_id", "size", "copies", "shingles"), "set_id")
        .repartition(*_SEARCH_KEY)
        .sortWithinPartitions(*_SEARCH_KEY, "slice", "size", "set_id")
        .mapInArrow(
            partial(_run_searches, least=min_similarity),
            "set_id bigint, root bigint, links bigint",
        )
    )
    # Most rows have no shingle set. They bypass the join, where their null digest would be a hot key.
    clustered = shingled_docs.join(_assign_components(sets, forests), "digest")
    return clustered.unionByName(
        shingled_docs.where("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "version",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each `cluster_similar_documents` component, unchanged."""
    clusters = cluster_similar_documents(docs, shingle_words, threshold)
    duplicate_keys = (
        clusters.where("NOT doc_id <=> component_id").select(*DOC_KEY_EXPRS).distinct()
    )
    keyed_docs = docs.selectExpr("struct(*) AS document", *DOC_KEY_EXPRS.values())
    return lookup_join(
        keyed_docs, duplicate_keys, list(DOC_KEY_EXPRS), "left_anti", skewed=False
    ).select("document.*")


def _min_overlap(size: np.ndarray | int, least: Fraction) -> np.ndarray | int:
    return -(-size * least.numerator // least.denominator)


def _count_unshared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, unshared), a lower bound on the number of shingles unique to each document.

    Only 32 bits of each hash are shuffled with its bucket. Collisions can only lower the count.
    """
    num_buckets = postings.estimate_bucket_count(docs)

    def emit_postings(ids: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Emit at most two postings per shingle per chunk, which is enough to show it is shared."""
        sets = shingles(texts, width).distinct()
        order = np.argsort(sets.values)
        sorted_hashes = sets.values[order]
        keep_mask = np.ones(len(order), bool)
        keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
        hashes = sets.values[keep_mask]
        doc_ids = ids[sets.rows[keep_mask]]
        yield pack_by_bucket(
            hash_to_bucket(hashes, num_buckets),
            doc_id=doc_ids,
            value=hashes.astype(np.int32),
        )

    def count_unshared(_: int, parts: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        doc_ids, hashes = concat_parts(parts)
        order = np.argsort(hashes)
        is_first = changes(hashes[order])
        unshared_doc_ids = doc_ids[order[is_first & np.roll(is_first, -1)]]
        ids, counts = np.unique(unshared_doc_ids, return_counts=True)
        yield pack_by_bucket(
            hash_to_bucket(ids, num_buckets), doc_id=ids, value=counts.astype(np.int32)
        )

    def sum_counts(_: int, parts: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        doc_ids, counts = concat_parts(parts)
        ids, inverse = np.unique(doc_ids, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        yield pa.record_batch({"doc_id": ids, "unshared": totals})

    bucket_schema = "bucket bigint, doc_id array<bigint>, value array<int>"
    shingle_postings = postings.map_chunks(docs, emit_postings, bucket_schema)
    partial_counts = postings.map_buckets(
        shingle_postings, count_unshared, bucket_schema
    )
    totals = postings.map_buckets(
        partial_counts, sum_counts, "doc_id bigint, unshared bigint"
    )
    # Exclude ids shared by several rows, since their total cannot be attributed to any one row.
    row_counts = docs.selectExpr(DOC_KEY_EXPRS["doc_id"], "1 AS row_count")
    return (
        totals.unionByName(row_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("unshared").alias("unshared"), F.sum("row_count").alias("row_count"))
        .where("row_count = 1 AND unshared > 0")
        .drop("row_count")
    )


def _build_shingle_sets(docs: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Return each row's shingle count, plus its shingle set and digest if it could have a match."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingles(chunk["text"], width).distinct()
            max_overlap = sets.sizes - chunk["unshared"].fill_null(0).to_numpy()
            is_candidate = max_overlap >= _min_overlap(sets.sizes, least)
            candidate_sets = sets.where(np.repeat(is_candidate, sets.sizes))
            doc_stats = chunk.select(list(DOC_KEY_EXPRS)).append_column(
                "n_shingles", sets.sizes
            )
            yield doc_stats.append_column("shingles", candidate_sets.to_arrow())

    unshared_counts = measure(_count_unshared_shingles(docs, width), as_table=True)
    return (
        join_doc_results(
            docs.selectExpr(*DOC_KEY_EXPRS.values(), "text"), unshared_counts
        )
        .mapInArrow(
            shingle_batches,
            "doc_id long, version long, n_shingles long, shingles array<long>",
        )
        .withColumn(
            "digest",
            when(
                F.size("shingles") > 0,
                struct(xxhash64("shingles"), xxhash64("n_shingles", "shingles")),
            ),
        )
    )


def _assign_blocks(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return (set_id, size, band, leader) for each block in which a set could have a match.

    A band covers sizes within a factor of two. A pair is compared in the band of its smaller set.
    """
    set_shingles = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shared_shingles = store(
        set_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("set_id").alias("leader"))
        .where("holders > 1")
    )
    min_overlap_expr = (
        f"(size * {least.numerator} + {least.denominator - 1}) DIV {least.denominator}"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("leader")
    )
    # Use plain joins on materialized tables so Spark can split partitions skewed by a common shingle.
    prefix_blocks = store(
        set_shingles.join(shared_shingles, "shingle")
        .groupBy("set_id", "size", "holders", "leader")
        .count()
        .withColumn("as_common", F.sum("count").over(frequency_window))
        .where(f"as_common >= {min_overlap_expr}")
        .selectExpr(
            "set_id",
            "size",
            "holders",
            "leader",
            f"explode(sequence(length(bin({min_overlap_expr})), length(bin(size)))) AS band",
        )
    )
    join_keys = ["holders", "leader", "band"]
    blocks_with_pairs = store(
        prefix_blocks.groupBy(*join_keys)
        .agg(expr("count(*) > 1 AND bool_or(length(bin(size)) = band) AS has_pair"))
        .where("has_pair")
    )
    members = prefix_blocks.join(blocks_with_pairs, join_keys, "left_semi")
    return members.select("set_id", "size", "band", "leader")


def _plan_searches(blocks: DataFrame, sets_per_slice: int) -> DataFrame:
    """Assign sets to searches, each of which runs within one slice of a block or across two.

    A pair that shares several blocks counts only in the first, so each set lists its ``earlier``
    blocks.
    """
    leaders = store(
        blocks.groupBy("set_id", "size", "band").agg(
            sort_array(collect_set("leader")).alias("leaders")
        )
    )
    members = leaders.selectExpr(
        "*", "posexplode(leaders) AS (place, leader)"
    ).selectExpr(
        "set_id", "size", "band", "leader", "slice(leaders, 1, place) AS earlier"
    )
    num_slices_expr = (
        f"greatest(count(*) / {sets_per_slice}, sum(size) / {SHINGLES_PER_SLICE})"
    )
    slice_counts = members.groupBy("leader", "band").agg(
        expr(f"int(ceil({num_slices_expr})) AS slices")
    )
    return (
        lookup_join(members, slice_counts, ["leader", "band"], keys_from=members)
        .selectExpr("*", "pmod(hash(set_id), slices) AS slice")
        .selectExpr("*", "explode(sequence(0, slices - 1)) AS other")
        .selectExpr(
            "set_id",
            "leader",
            "band",
            "earlier",
            "slice",
            "least(slice, other) AS low_slice",
            "greatest(slice, other) AS high_slice",
        )
    )


def _run_searches(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for (_, band, low_slice, high_slice), parts in iter_sorted_groups(
        batches, _SEARCH_KEY
    ):
        members = pa.concat_batches(list(parts))
        ids = members["set_id"].to_numpy()
        copies = members["copies"].to_numpy()
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for query, matches in _find_similar_sets(
            members, band, low_slice < high_slice, least
        ):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            merged_roots = np.append(roots[matches], roots[query])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
        if link_counts.any():
            yield pa.record_batch(
                {"set_id": ids, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)


def _find_similar_sets(
    members: pa.RecordBatch, band: int, across_slices: bool, least: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set with its matches among the preceding sets, for pairs assigned to this search."""
    sizes = members["size"].to_numpy()
    slices = members["slice"].to_numpy()
    earlier_blocks = Lists.from_arrow(members["earlier"])
    leaders, columns = np.unique(earlier_blocks.values, return_inverse=True)
    membership = np.zeros((len(sizes), len(leaders)), np.float32)
    membership[earlier_blocks.rows, columns] = 1
    in_band = sizes < 2 ** int(band)
    pair_mask = np.tril(
        (membership @ membership.T == 0) & (in_band[:, None] | in_band), -1
    )
    if across_slices:
        pair_mask &= slices[:, None] != slices
    queries = np.flatnonzero(pair_mask.any(axis=1)).tolist()
    index = InvertedLists(Lists.from_arrow(members["shingles"])) if queries else None
    for query in queries:
        eligible = np.flatnonzero(pair_mask[query])
        min_overlap = _min_overlap(int(sizes[query]), least)
        candidates, overlaps = index.search(
            query, min_overlap, range(eligible[0], eligible[-1] + 1)
        )
        union_sizes = sizes[candidates] + sizes[query] - overlaps
        is_match = pair_mask[query, candidates] & (
            overlaps * least.denominator >= union_sizes * least.numerator
        )
        if is_match.any():
            yield query, candidates[is_match]


def _assign_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return (digest, component_id, n_links) for every set."""
    components = connected_components(forests.selectExpr("set_id AS a", "root AS b"))
    link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_components = store(
        sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(component, set_id) AS component",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_sets = lookup_join(
        set_components, component_ids, ["component"], keys_from=set_components
    )
    return labeled_sets.select("digest", "component_id", "n_links")
