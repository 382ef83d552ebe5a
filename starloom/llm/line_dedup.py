"""Deduplicate runs of lines using a suffix array and only DataFrame functions.

A line that occurs once cannot be part of a repeated run, so only the segments of repeated lines
between such lines are indexed. Each distinct segment is indexed once, at its first occurrence. In
every suffix array interval with a long enough common prefix, the earliest suffix is kept. Every
other suffix is a duplicate for the length of its common prefix with the earliest one.

Lines are identified by their 64-bit hashes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    isnotnull,
    lit,
    nvl,
    sort_array,
    split,
    struct,
    when,
)

from starloom.llm.corpus import (
    DOC_KEY_EXPRS,
    store,
    materialize_with_stats,
    unique_column_name,
    join_doc_results,
)
from starloom.llm.suffix_array import SuffixArray
from starloom.operators.joins import lookup_join


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 50
) -> DataFrame:
    """Delete from ``text`` every run of lines that occurred earlier in this or another document.

    By default a single line of any length is a run. With a higher ``min_lines``, a run must have at
    least that many lines, or be a single line of at least ``long_line_chars`` characters.
    Occurrences are ordered by id, then by line number. Blank lines are ignored: they neither count
    towards a run nor break it, and are deleted only inside one. Adds ``n_deleted`` and
    ``repeated_runs``, the maximal runs as zero-based, end-exclusive ranges of line numbers.

    A null text stays null, and a text with all its lines deleted becomes empty. Duplicate rows are
    treated as one document and get the same result. Different texts with the same id are ordered by
    hash, and null ids sort first.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    if min_lines == 1:
        # Every line qualifies on its own. Pairs are still searched, because a run may extend further
        # than it did at the first occurrence of its first line.
        min_lines, long_line_chars = 2, 0
    segments = _find_repeated_segments(docs, min_lines, long_line_chars)
    runs = _find_full_duplicates(segments, min_lines).union(
        _find_partial_duplicates(segments, min_lines)
    )
    lines_col = unique_column_name(docs, "lines")
    deleted_expr = (
        "flatten(transform(repeated_runs, run -> sequence(run.start, run.end - 1)))"
    )
    retained_expr = f"transform(array_except(sequence(0, size({lines_col}) - 1), {deleted_expr}), at -> {lines_col}[at])"
    return (
        join_doc_results(docs, materialize_with_stats(_merge_runs_per_document(runs)))
        .withColumn(lines_col, when(isnotnull("repeated_runs"), split("text", "\n")))
        .withColumn(
            "text",
            expr(f"if({lines_col} IS NULL, text, array_join({retained_expr}, '\n'))"),
        )
        .withColumn("repeated_runs", expr("nvl(repeated_runs, array())"))
        .withColumn("n_deleted", expr(f"bigint(size({deleted_expr}))"))
        .drop(lines_col)
    )


def _find_repeated_segments(
    docs: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    """Return the segments that may contain a run, with position, lines and a first-occurrence flag."""
    numbered_expr = (
        "transform(split(text, '\n'), (line, number) -> struct(number, line))"
    )
    lines = store(
        docs.selectExpr(
            *DOC_KEY_EXPRS.values(),
            f"posexplode(filter({numbered_expr}, entry -> entry.line RLIKE r'\\S')) AS (place, entry)",
        ).selectExpr(
            *DOC_KEY_EXPRS,
            "place",
            "entry.number",
            "xxhash64(entry.line) AS line_id",
            f"length(entry.line) >= {long_line_chars} AS is_long",
        )
    )
    # Materialize and use a plain join so Spark can split partitions skewed by a very common line.
    repeated_line_ids = store(
        lines.groupBy("line_id").count().where("count > 1").drop("count")
    )
    doc_window = Window.partitionBy(*DOC_KEY_EXPRS).orderBy("place")
    segments = store(
        lines.join(repeated_line_ids, "line_id", "left_semi")
        .withColumn("lines_passed", col("place") - dense_rank().over(doc_window))
        .groupBy(*DOC_KEY_EXPRS, "lines_passed")
        .agg(expr("sort_array(collect_set(struct(number, line_id, is_long))) AS lines"))
        .where(f"size(lines) >= {min_lines} OR array_max(lines.is_long)")
        .selectExpr(
            "monotonically_increasing_id() AS sequence",
            "struct(doc_id, version, lines_passed) AS place",
            "lines.number AS numbers",
            "lines.line_id AS symbols",
            "lines.is_long AS are_long",
            "struct(xxhash64(lines.line_id), xxhash64(size(lines), lines.line_id)) AS digest",
        )
    )
    first_occurrences = segments.groupBy("digest").agg(
        F.min("place").alias("first_place")
    )
    joined = lookup_join(
        segments,
        materialize_with_stats(first_occurrences),
        ["digest"],
        keys_from=segments,
    )
    flagged = joined.withColumn("is_first", expr("place <=> first_place"))
    return store(flagged.drop("digest", "first_place"))


def _find_full_duplicates(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return (place, start, end) for each duplicate segment, or for its long lines if it is short."""
    full_run_expr = "array(struct(numbers[0] AS start, array_max(numbers) + 1 AS end))"
    long_lines_expr = "filter(numbers, (number, at) -> are_long[at])"
    line_runs_expr = f"transform({long_lines_expr}, number -> struct(number AS start, number + 1 AS end))"
    return segments.where("NOT is_first").selectExpr(
        "place",
        f"inline(if(size(numbers) >= {min_lines}, {full_run_expr}, {line_runs_expr}))",
    )


def _find_partial_duplicates(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return (place, start, end) for duplicate runs in first-seen segments, using a suffix array."""
    first_segments = segments.where("is_first")
    suffix_array = SuffixArray.build(first_segments)
    lines = first_segments.selectExpr(
        "sequence", "place", "posexplode(are_long) AS (offset, is_long)"
    )

    # Intervals of depth one correspond to single lines, which qualify only if they are long.
    run_intervals = suffix_array.intervals(min_lines).withColumn("is_run", lit(True))
    members = store(
        run_intervals.union(suffix_array.intervals(1).withColumn("is_run", lit(False)))
        .join(lines, ["sequence", "offset"])
        .where("is_run OR is_long")
        .select(
            "is_run", "interval", struct("place", "sequence", "offset").alias("suffix")
        )
    )
    earliest_suffixes = (
        members.groupBy("is_run", "interval")
        .agg(F.min("suffix").alias("earliest"), expr("count(*) > 1 AS is_shared"))
        .where("is_shared")
    )
    duplicate_suffixes = store(
        lookup_join(
            members,
            materialize_with_stats(earliest_suffixes),
            ["is_run", "interval"],
            keys_from=members,
        )
        .where("suffix > earliest")
        .selectExpr(
            "is_run",
            "suffix.sequence",
            "suffix.offset",
            "earliest.sequence AS other_sequence",
            "earliest.offset AS other_offset",
        )
    )
    single_lines = duplicate_suffixes.where("NOT is_run").withColumn("common", lit(1))
    last_line_expr = "numbers[run.offset + run.common - 1]"
    line_range_expr = (
        f"struct(numbers[run.offset] AS start, {last_line_expr} + 1 AS end)"
    )
    return (
        suffix_array.common_prefixes(duplicate_suffixes.where("is_run"))
        .unionByName(single_lines)
        .groupBy("sequence")
        .agg(collect_list(struct("offset", "common")).alias("runs"))
        .join(first_segments, "sequence")
        .selectExpr("place", f"inline(transform(runs, run -> {line_range_expr}))")
    )


def _merge_runs_per_document(runs: DataFrame) -> DataFrame:
    """Merge overlapping runs and return (doc_id, version, repeated_runs)."""
    doc_window = Window.partitionBy(*DOC_KEY_EXPRS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.select("place.doc_id", "place.version", "start", "end")
        .withColumn(
            "opening", when(col("start") >= nvl(prev_max_end, lit(0)), col("start"))
        )
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy(*DOC_KEY_EXPRS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOC_KEY_EXPRS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeated_runs"))
    )
