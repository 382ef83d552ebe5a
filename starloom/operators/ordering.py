"""Order-dependent operators that never move a whole table, or a whole key, into one task.

A window partitioned by key sorts all of that key's rows in a single task. These operators use
evenly sized range partitions instead, and propagate a small summary from each one to the next.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.columns import struct_of
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import Measured, byte_count, materialize


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct_of(value_cols), struct_of(order_by)).alias("_newest")
    return df.groupBy(*key).agg(latest).select(*key, "_newest.*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> Measured:
    """Sort globally and add a 1-based bigint row number. ``order_by`` must be unique per row."""
    partitioned = _range_partition(df, order_by)
    return _apply_partition_offsets(
        partitioned, _collect_partition_stats(partitioned), output_col
    )


def add_row_numbers_to_all(dfs: Sequence[DataFrame], output_col: str) -> list[Measured]:
    """Number each DataFrame like `add_row_numbers`, ordered by its columns, in one shared sort."""
    tagged_dfs = [
        df.select(lit(i).alias("_frame"), struct_of(df.columns).alias(f"_row_{i}"))
        for i, df in enumerate(dfs)
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    partitioned = _range_partition(unioned, unioned.columns)
    stats = _collect_partition_stats(partitioned, "_frame")
    return [
        _apply_partition_offsets(
            partitioned.where(f"_frame = {i}").selectExpr(
                f"_row_{i}.*", "_range", "_id"
            ),
            [stat for stat in stats if stat["_frame"] == i],
            output_col,
        )
        for i in range(len(dfs))
    ]


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize, as the sampled bounds would change if recomputed."""
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )


def _collect_partition_stats(df: DataFrame, *group_by: str) -> list[Row]:
    """Collect the first id, row count and byte count, as one row per partition and group."""
    aggs = [expr("min(_id) AS first_id"), expr("count(*) AS row_count"), byte_count(df)]
    return sorted(df.groupBy("_range", *group_by).agg(*aggs).collect())


def _apply_partition_offsets(
    df: DataFrame, stats: Sequence[Row], output_col: str
) -> Measured:
    """Offset each partition's consecutive ids so that they continue from the previous partition."""
    offsets = [0] * (stats[-1]["_range"] + 1 if stats else 1)
    total_rows = 0
    for stat in stats:
        offsets[stat["_range"]] = total_rows + 1 - stat.first_id
        total_rows += stat.row_count
    row_number = expr(
        f"_id + get(array({', '.join(f'{offset}L' for offset in offsets)}), _range)"
    )
    numbered = df.withColumn(output_col, row_number).drop("_range", "_id")
    return Measured(numbered, total_rows, sum(stat.byte_count for stat in stats))


def add_group_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, along with ``group_size``."""
    numbered = add_row_numbers(df, [*group_by, *order_by], output_col).frame
    group_stats = numbered.groupBy(*group_by).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    joined = lookup_join(numbered, group_stats, group_by, keys_from=numbered)
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )


def with_previous_value(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value_col`` in preceding rows with the same key."""
    partitioned = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Only a partition's first key can have earlier rows elsewhere; only its last, later rows.
    boundaries = partitioned.groupBy("_range").agg(
        F.min(struct(*key)).alias("first_key"),
        max_by(
            struct(struct(*key).alias("key"), col(value_col).alias("value")),
            when(col(value_col).isNotNull(), struct(*key, *order_by)),
        ).alias("last"),
    )
    boundary_window = Window.partitionBy("_edge_key").orderBy("_range", "is_end")
    carry_forward = (
        boundaries.selectExpr(
            "_range",
            "stack(2, false, first_key, NULL, true, last.key, last.value)"
            " AS (is_end, _edge_key, value)",
        )
        .withColumn("_carried", last("value", ignorenulls=True).over(boundary_window))
        .where("NOT is_end")
        .select("_range", "_edge_key", "_carried")
    )
    partition_window = Window.partitionBy("_range", *key).orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_value = coalesce(
        col(output_col), when(struct(*key) == col("_edge_key"), col("_carried"))
    )
    # The broadcast side has one row per shuffle partition, regardless of input size.
    return (
        partitioned.withColumn(
            output_col, last(value_col, ignorenulls=True).over(preceding_rows)
        )
        .join(broadcast(carry_forward), "_range")
        .withColumn(output_col, previous_value)
        .drop("_range", "_edge_key", "_carried")
    )


def count_rows_by_period(df: DataFrame, period_col: str, at_most: int = 10_000) -> dict:
    """Return the row count for each crawl or month in ``period_col``, sorted by period."""
    counts = df.groupBy(period_col).count().limit(at_most + 1).collect()
    if len(counts) > at_most:
        raise ValueError(f"expected at most {at_most} different values of {period_col}")
    return dict(sorted(counts))
