"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

When a string is split into k + 1 segments, k edits leave at least one of them intact (Pass-Join:
Li, Deng, Wang and Feng, 2011). An oversized bucket is therefore split into one bucket per segment.
Buckets that are still oversized are split again on the remainder of each string, with that segment
removed. Names that all end in "Health Centre" are thus bucketed by the part in which they differ.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein, lit, struct, xxhash64

from starloom.operators.joins import lookup_join
from starloom.storage.scratch import measure, materialize

# Splitting replicates each text several times, so it only pays off above this many comparisons
# per text.
COMPARISONS_PER_TEXT = 200
MAX_SPLITS = 4


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return all pairs of texts in the same block with an edit distance of at most ``max_edits``.

    Both inputs must have the ``blocking_keys`` columns and a non-null ``text`` column, and are
    deduplicated on them. The output columns are (blocking_keys, left_text, right_text, edits).
    """
    sides = [
        df.selectExpr(*blocking_keys, "text", f"{is_left} AS is_left")
        for df, is_left in ((left, True), (right, False))
    ]
    initial_columns = {
        "rest": col("text"),
        "bucket": xxhash64(struct(lit(0), *blocking_keys)),
    }
    texts = reduce(DataFrame.union, sides).distinct().withColumns(initial_columns)
    is_oversized = (
        f"double(lefts) * rights > {comparisons_per_text} * (lefts + rights)"
        f" AND longest > {max_edits + 1}"
    )
    matches = []
    for remaining_splits in range(MAX_SPLITS, -1, -1):
        texts = materialize(texts)
        bucket_stats = texts.groupBy("bucket").agg(
            expr("count_if(is_left) AS lefts"),
            expr("count_if(NOT is_left) AS rights"),
            expr("max(if(is_left, 0, length(rest))) AS longest"),
        )
        oversized_buckets = measure(bucket_stats.where(is_oversized).select("bucket"))
        if not (oversized_buckets.rows and remaining_splits):
            matches.append(_compare_candidates(texts, blocking_keys, max_edits))
            break
        texts_to_compare, texts_to_split = (
            lookup_join(texts, oversized_buckets, ["bucket"], how, keys_from=texts)
            for how in ("left_anti", "left_semi")
        )
        matches.append(_compare_candidates(texts_to_compare, blocking_keys, max_edits))
        texts = _split_buckets(
            _strip_common_affixes(materialize(texts_to_split)), max_edits
        )
    return (
        matches[0] if len(matches) == 1 else reduce(DataFrame.union, matches).distinct()
    )


def _compare_candidates(
    texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    left = texts.where("is_left").selectExpr(
        "bucket", *blocking_keys, "text AS left_text"
    )
    right = texts.where("NOT is_left").selectExpr(
        "bucket", *blocking_keys, "text AS right_text"
    )
    return (
        lookup_join(left, right, ["bucket", *blocking_keys], keys_from=left)
        .withColumn("edits", levenshtein("left_text", "right_text", max_edits))
        .where("edits >= 0")
        .select(*blocking_keys, "left_text", "right_text", "edits")
    )


def _strip_common_affixes(texts: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which leaves edit distances unchanged."""

    def common_prefix_length(first: str, last: str) -> str:
        prefixes_match = f"n -> left({first}, n) = left({last}, n)"
        return f"size(filter(sequence(0, shortest), {prefixes_match})) - 1"

    affix_lengths = (
        texts.groupBy("bucket")
        .agg(
            expr("min(length(rest)) AS shortest"),
            expr("min(rest) AS first"),
            expr("max(rest) AS last"),
            expr("min(reverse(rest)) AS first_reversed"),
            expr("max(reverse(rest)) AS last_reversed"),
        )
        .selectExpr(
            "bucket",
            f"{common_prefix_length('first', 'last')} AS front",
            f"least({common_prefix_length('first_reversed', 'last_reversed')}, shortest - front) AS back",
        )
    )
    return (
        lookup_join(texts, affix_lengths, ["bucket"], keys_from=texts)
        .withColumn(
            "rest", expr("substr(rest, front + 1, length(rest) - front - back)")
        )
        .drop("front", "back")
    )


def _split_buckets(texts: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket into sub-buckets keyed by segment.

    A right text is assigned to one bucket per segment. A left text is assigned to the bucket of
    each substring that could match a segment, for every possible length of the right text. Most of
    those buckets contain no right text, so their rows are filtered out map-side.
    """
    num_segments = max_edits + 1

    def build_segments_sql(specs) -> str:
        structs = (
            f"struct({n} AS segment, {e} AS extra, {s} AS shift)" for n, e, s in specs
        )
        return f"array({', '.join(structs)})"

    index_segments = build_segments_sql(
        (segment, 0, 0) for segment in range(num_segments)
    )
    # At least one intact segment has no more edits before it than segments before it,
    # and likewise after it. This bounds how far it can have shifted.
    probe_segments = build_segments_sql(
        (segment, length_diff, shift)
        for segment in range(num_segments)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    exploded = (
        texts.selectExpr(
            "*", f"inline(if(is_left, {probe_segments}, {index_segments}))"
        )
        .selectExpr(
            "*",
            "length(rest) - extra AS full_length",
            f"int(full_length * segment div {num_segments}) + shift AS cut_from",
            f"int(full_length * (segment + 1) div {num_segments}) + shift AS cut_to",
        )
        .where("full_length >= 0 AND cut_from >= 0 AND cut_to <= length(rest)")
        .withColumns(
            {
                "bucket": expr(
                    "xxhash64(bucket, full_length, segment,"
                    " substr(rest, cut_from + 1, cut_to - cut_from))"
                ),
                "rest": expr("concat(left(rest, cut_from), substr(rest, cut_to + 1))"),
            }
        )
        .select(*texts.columns)
    )
    left = exploded.where("is_left")
    right = exploded.where("NOT is_left")
    matched_left = lookup_join(
        left, right.select("bucket").distinct(), ["bucket"], "left_semi", keys_from=left
    )
    return matched_left.unionByName(right).distinct()
