"""A generalized suffix array built on DataFrames by prefix doubling (Manber and Myers, 1993).

Level k ranks each suffix by its first 2^k symbols. It is computed by sorting the distinct pairs of
ranks that are 2^(k-1) apart in the previous level, so frequent symbols do not cause skew.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
)

from starloom.llm.corpus import store, materialize_with_stats
from starloom.operators.joins import lookup_join
from starloom.session import compute_task_count

_COLUMNS = ("sequence", "offset", "remaining", "ranks")


@dataclass(frozen=True)
class SuffixArray:
    """One (sequence, offset, remaining, ranks) row per suffix. Sort by ``ranks`` for suffix order.

    ``ranks`` holds the suffix's rank at each level, up to the last level that any suffix of its
    sequence needed. Identical suffixes are adjacent in the sort order.
    """

    suffixes: DataFrame

    @classmethod
    def build(cls, sequences: DataFrame) -> "SuffixArray":
        """Build a suffix array from rows with a ``sequence`` id and ``symbols`` (array<bigint>)."""
        sequence_window = Window.partitionBy("sequence").orderBy("offset")
        unbounded_window = sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # At level 0, the symbol values are used as ranks.
        rank_pairs = sequences.selectExpr(
            "sequence",
            "size(symbols) AS length",
            "inline(transform(symbols, (head, offset) ->"
            " struct(offset, head, get(symbols, offset + 1) AS tail)))",
        ).selectExpr(
            "*",
            "length - offset AS remaining",
            "array(head) AS ranks",
            "true AS is_open",
        )
        resolved_dfs = []
        for level in count(1):
            resolved, pending, num_pending = _materialize_and_split(
                rank_pairs.select(*_COLUMNS, "head", "tail", "is_open")
            )
            resolved_dfs.append(resolved.select(*_COLUMNS))
            if not num_pending:
                return cls(store(reduce(DataFrame.union, resolved_dfs)))
            num_partitions = compute_task_count(sequences.sparkSession, num_pending)
            is_tied = col("shared") & (col("remaining") >= 2**level)
            next_level_cols = {
                "ranks": array_append("ranks", col("rank")),
                "head": col("rank"),
                "tail": lead("rank", 2**level).over(sequence_window),
                "is_open": F.max(is_tied).over(unbounded_window),
            }
            rank_pairs = (
                _rank_suffixes(pending, num_partitions)
                .withColumns(next_level_cols)
                .coalesce(num_partitions)
            )

    def intervals(self, depth: int) -> DataFrame:
        """Return (sequence, offset, interval) for suffixes of at least ``depth`` symbols.

        An interval is a maximal range of the array with a longest common prefix (LCP) of at least
        ``depth``. It is keyed by the ranks of the two power-of-two substrings covering that prefix.
        Suffixes of sequences resolved at an earlier level form singleton intervals and are omitted.
        """
        level = depth.bit_length() - 1
        first_rank = get("ranks", level)
        sequence_window = Window.partitionBy("sequence").orderBy("offset")
        last_rank = (
            lead(first_rank, depth - 2**level).over(sequence_window)
            if depth > 2**level
            else first_rank
        )
        interval = struct(first_rank.alias("first"), last_rank.alias("last"))
        return (
            self.suffixes.withColumn("interval", interval)
            .where(f"remaining >= {depth} AND size(ranks) > {level}")
            .select("sequence", "offset", "interval")
        )

    def common_prefixes(self, pairs: DataFrame) -> DataFrame:
        """Add the LCP length, ``common``, to (sequence, offset, other_sequence, other_offset) rows.

        Each iteration advances both suffixes by the largest power of two at which their ranks match.
        """
        matching_levels = (
            "size(filter(ranks, (rank, level) -> rank = get(other_ranks, level)))"
        )
        min_remaining = "least(remaining, other_remaining)"
        pending = pairs.withColumn("common", lit(0))
        resolved_dfs = []
        while True:
            resolved, pending, num_pending = _materialize_and_split(
                self._with_ranks(self._with_ranks(pending, "other_"), "")
                .selectExpr("*", f"shiftleft(1L, {matching_levels}) DIV 2 AS stride")
                .selectExpr(
                    *pairs.columns,
                    f"int(common + least(stride, {min_remaining})) AS common",
                    f"stride > 1 AND stride < {min_remaining} AS is_open",
                )
            )
            resolved_dfs.append(resolved)
            if not num_pending:
                return reduce(DataFrame.union, resolved_dfs)

    def _with_ranks(self, pairs: DataFrame, col_prefix: str) -> DataFrame:
        """Join one side of each pair to the ranks of the suffix after the known common prefix.

        A plain join lets Spark split skewed partitions, and broadcast the pairs once few remain.
        """
        col_names = [
            f"{col_prefix}{name}" for name in ("sequence", "at", "remaining", "ranks")
        ]
        advanced_pairs = pairs.selectExpr(
            "*", f"{col_prefix}offset + common AS {col_prefix}at"
        )
        return advanced_pairs.join(self.suffixes.toDF(*col_names), col_names[:2])


def _rank_suffixes(suffixes: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``rank`` that increases with (head, tail), and a ``shared`` flag for tied ranks."""
    ranks = (
        suffixes.groupBy("head", "tail")
        .agg(expr("count(*) > 1 AS shared"))
        .coalesce(num_partitions)
        .orderBy("head", "tail")
        .withColumn("rank", monotonically_increasing_id())
        .coalesce(num_partitions)
    )
    return lookup_join(
        suffixes, materialize_with_stats(ranks), ["head", "tail"], keys_from=suffixes
    )


def _materialize_and_split(df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Materialize one iteration and return its resolved rows, pending rows and pending count."""
    observation = Observation()
    materialized = store(df.observe(observation, count_if("is_open").alias("open")))
    resolved = materialized.where("NOT is_open")
    pending = materialized.where("is_open")
    return resolved.drop("is_open"), pending.drop("is_open"), observation.get["open"]
