"""Near-duplicate text detection using MinHash LSH, verified by exact trigram Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number

from starloom.functions.text import jaccard, trigrams
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Measured, measure, materialize

# A pair shares a band with probability 0.994 at similarity 0.8, and 0.002 at similarity 0.3.
BANDS = 28
HASHES_PER_BAND = 8
LARGE_BUCKET_THRESHOLD = 100


def find_similar_texts(
    texts: Measured, threshold: float, max_bucket_size: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return similar pairs as (id_a, id_b, similarity), with id_a < id_b.

    ``texts`` must hold distinct (id, text) rows, each with a text of at least 3 characters.
    Similarities are exact; a pair close to a ``threshold`` of 0.8 is rarely missed. Buckets over
    ``max_bucket_size`` are split by an exact prefix filter, not compared pairwise or dropped.
    """
    buckets = materialize(_band_buckets(texts.frame))
    shared_buckets = measure(buckets.groupBy("bucket").count().where("count > 1"))
    members = materialize(
        lookup_join(buckets, shared_buckets, ["bucket"], keys_from=buckets)
    )
    is_oversized = col("count") > max_bucket_size
    candidates = members.where(~is_oversized).select("id", "bucket")
    if not shared_buckets.frame.where(is_oversized).isEmpty():
        sub_buckets = _rare_trigram_buckets(
            members.where(is_oversized), texts, threshold
        )
        candidates = materialize(candidates.union(sub_buckets))

    left, right = (candidates.withColumnRenamed("id", f"id_{side}") for side in "ab")
    pairs = lookup_join(left, right, ["bucket"], keys_from=left).where("id_a < id_b")
    pairs = pairs.select("id_a", "id_b").distinct()
    for side in "ab":
        aliased = texts.select(
            col("id").alias(f"id_{side}"), col("text").alias(f"text_{side}")
        )
        pairs = lookup_join(pairs, aliased, [f"id_{side}"])
    return (
        pairs.select(
            "id_a", "id_b", trigrams("text_a").alias("a"), trigrams("text_b").alias("b")
        )
        # The explode blocks predicate pushdown, which would recompute the trigrams.
        .select(
            "id_a", "id_b", explode(array(jaccard("a", "b"))).alias("similarity")
        ).where(col("similarity") >= threshold)
    )


def _band_buckets(texts: DataFrame) -> DataFrame:
    """Return an (id, bucket) row for each band of each text's MinHash signature."""
    rng = np.random.default_rng(0)
    num_hashes = BANDS * HASHES_PER_BAND
    coeffs, offsets, weights = rng.integers(
        0, 2**64, (3, num_hashes), dtype=np.uint64
    ) | np.uint64(1)

    def hash_bands(text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        shingles = (
            np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]) * coeffs[0]
        )
        shingles ^= shingles >> 32
        chunks = np.array_split(shingles, len(shingles) // 4096 + 1)
        signature = np.min(
            [(np.outer(chunk, coeffs) + offsets).min(0) for chunk in chunks], axis=0
        )
        return (
            (signature * weights).reshape(BANDS, HASHES_PER_BAND).sum(1).view(np.int64)
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = np.array(
                [hash_bands(text) for text in batch["text"].to_pylist()], np.int64
            )
            ids = batch["id"].take(np.repeat(np.arange(batch.num_rows), BANDS))
            yield pa.record_batch({"id": ids, "bucket": buckets.ravel()})

    return texts.mapInArrow(
        assign_buckets, texts.selectExpr("id", "bigint(NULL) AS bucket").schema
    )


def _rare_trigram_buckets(
    members: DataFrame, texts: Measured, threshold: float
) -> DataFrame:
    """Split oversized buckets by each text's least frequent trigrams within the bucket.

    Two texts that meet the threshold share a trigram in the rarest (1 - threshold) fraction of each
    (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006), so the split loses no matching pair.
    """
    trigram_df = materialize(
        lookup_join(members, texts, ["id"], skewed=False)
        .select("bucket", "id", trigrams("text").alias("grams"))
        .selectExpr("bucket", "id", "size(grams) AS size", "explode(grams) AS gram")
    )
    shared_trigrams = trigram_df.groupBy("bucket", "gram").count().where("count > 1")
    rarity_rank = row_number().over(
        Window.partitionBy("bucket", "id").orderBy("count", "gram")
    )
    return (
        lookup_join(
            trigram_df,
            shared_trigrams,
            ["bucket", "gram"],
            "left",
            keys_from=trigram_df,
        )
        .withColumn("rarity", rarity_rank)
        .where(f"count IS NOT NULL AND rarity <= size - floor(size * {threshold}D) + 1")
        .selectExpr("id", "xxhash64(bucket, gram) AS bucket")
    )
