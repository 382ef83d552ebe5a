"""Skew-aware joins and partitioning that stay balanced even when a single key dominates."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.functions.columns import named, int_map_literal, quoted, struct_of
from starloom.session import FACT_ROWS_PER_TASK, shuffle_partitions, compute_task_count
from starloom.storage.scratch import (
    Measured,
    measure,
    materialize,
    materialize_as_table,
)

BROADCAST_CONF_KEY = "spark.starloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# The minimum support accepted by Spark's freqItems.
MIN_HOT_KEY_SHARE = 0.0001
SALTS_PER_PARTITION = 4
INT_UPPER_BOUND = 2**31


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes, or 0 if broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: Measured) -> bool:
    return table.size_in_bytes <= broadcast_limit(table.frame.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``table`` on the columns ``on``, using null-safe equality.

    ``how`` is inner, left, left_semi or left_anti. The table is measured first and broadcast if
    it is small. Otherwise a salted sort-merge join spreads each hot key's rows over as many
    partitions as needed and replicates the matching table rows to each.

    Detecting hot keys requires materializing and scanning ``rows``. To avoid this, pass as
    ``keys_from`` a DataFrame that has the same keys and is cheap to scan, such as the source
    table of ``rows``. Pass ``skewed=False`` if no key can have more than a few rows.
    """
    if isinstance(table, DataFrame):
        table = measure(table)
    key = _build_join_key(on, table.frame, rows)
    value_cols = [quoted(name) for name in table.frame.columns if name not in on]
    keyed_table = table.frame.select(key.alias("_key"), *value_cols)
    if fits_broadcast(table):
        return (
            rows.withColumn("_key", key)
            .join(broadcast(keyed_table), "_key", how)
            .drop("_key")
        )

    if skewed and keys_from is None:
        rows = keys_from = materialize(rows)
    key_hash = xxhash64("_key")
    hot_keys = find_hot_keys(keys_from, key) if skewed else {}
    salt_counts = int_map_literal(hot_keys, "int", "bigint")
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    # Derive the salt from the row's content so that partitioning is deterministic on task retry.
    salt = when(num_salts > 1, pmod(F.hash("*"), num_salts)).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    # Numeric keys sort fastest. Integer keys skip hashing, since hashes do not compress.
    is_integer = len(on) == 1 and all(
        dict(side.dtypes).get(on[0]) in ("int", "bigint")
        for side in (rows, table.frame)
    )
    sort_key = (
        expr(f"nvl(bigint({quoted(on[0])}), 0L)") if is_integer else xxhash64(key)
    )
    salted_rows = rows.withColumn("_key", key).withColumns(
        {"_hash": sort_key, "_salt": salt}
    )
    replicated_table = table.frame.select(
        key.alias("_key"), *value_cols, sort_key.alias("_hash")
    )
    replicated_table = replicated_table.withColumn("_salt", all_salts)
    join_columns = ["_hash", "_salt", "_key"]
    return salted_rows.join(replicated_table.hint("merge"), join_columns, how).drop(
        *join_columns
    )


def lookup_join_all(
    rows: DataFrame, tables: Mapping[str, Measured], keys_from: DataFrame
) -> DataFrame:
    """Run an inner `lookup_join` against each of ``tables``, a mapping of join column to table.

    ``rows`` is shuffled at most once. Tables too large to broadcast are first joined to their
    distinct key combinations in ``keys_from``; broadcast tables are joined last.
    """
    columns = named(rows.columns, *(table.frame.columns for table in tables.values()))
    shuffle_keys = [on for on, table in tables.items() if not fits_broadcast(table)]
    if len(shuffle_keys) > 1:
        joined = keys_df = materialize_as_table(
            keys_from.select(*named(shuffle_keys)).distinct()
        )
        for on in shuffle_keys:
            joined = lookup_join(joined, tables[on], [on], keys_from=keys_df)
        rows = lookup_join(
            rows, measure(joined, as_table=True), shuffle_keys, keys_from=keys_from
        )
    elif shuffle_keys:
        rows = lookup_join(
            rows, tables[shuffle_keys[0]], shuffle_keys, keys_from=keys_from
        )
    for on, table in tables.items():
        if on not in shuffle_keys:
            rows = lookup_join(rows, table, [on])
    return rows.selectExpr(*columns)


def _build_join_key(on: Sequence[str], *sides: DataFrame) -> Column:
    """Build a null-safe join key. Prefer a bigint, which Spark matches far faster than a struct."""
    if len(on) == 1 and all((on[0], "int") in side.dtypes for side in sides):
        return expr(f"nvl(bigint({quoted(on[0])}), {INT_UPPER_BOUND})")
    is_bigint = len(on) == 1 and all((on[0], "bigint") in side.dtypes for side in sides)
    if is_bigint and not any(side.schema[on[0]].nullable for side in sides):
        return col(quoted(on[0]))
    return struct_of(on)


def partition_with_skew_split(
    rows: DataFrame,
    key: Sequence[str],
    by_range: bool = False,
    fanout: Column | None = None,
) -> list[DataFrame]:
    """Split ``rows`` into DataFrames with disjoint keys, the first partitioned by ``key``.

    Unless the input is small, any hot keys go to a second DataFrame that is not repartitioned.
    ``fanout`` is the number of rows each row later expands to. If given, partitions are sized so
    that the expanded rows fit in memory.
    """
    spark = rows.sparkSession
    staged = measure(rows, as_table=True)
    is_small = fits_broadcast(staged)
    hot_keys = [] if is_small else list(find_hot_keys(staged.frame, struct_of(key)))
    is_hot = xxhash64(struct_of(key)).isin(hot_keys)
    cold_df = staged.frame.where(~is_hot)
    # Set the count explicitly, or Spark would coalesce small partitions that are about to grow.
    num_partitions = (
        spark.sparkContext.defaultParallelism if is_small else shuffle_partitions(spark)
    )
    if fanout is not None:
        output_rows = cold_df.agg(F.sum(fanout)).first()[0] or 0
        num_partitions = max(
            num_partitions, compute_task_count(spark, output_rows, FACT_ROWS_PER_TASK)
        )
    partitioned = (cold_df.repartitionByRange if by_range else cold_df.repartition)(
        num_partitions, *named(key)
    )
    return [partitioned, staged.frame.where(is_hot)] if hot_keys else [partitioned]


def find_hot_keys(frame: DataFrame, key: Column) -> dict[int, int]:
    """Map the hash of each key that would fill over half a partition to its number of salts.

    The first pass finds up to 10,000 candidates, including false positives; the second counts
    them. Each salt covers a fraction of a partition, so salts that collide do not cause skew.
    """
    num_partitions = shuffle_partitions(frame.sparkSession)
    support = max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
    hashes = frame.select(xxhash64(key).alias("hash"))
    in_list = ", ".join(
        f"{h}L" for h in hashes.freqItems(["hash"], support).first()[0] or [0]
    )
    counts = dict(
        hashes.groupBy(expr(f"if(hash IN ({in_list}), hash, NULL)")).count().collect()
    )
    total_rows = sum(counts.values())
    return {
        key_hash: min(
            math.ceil(SALTS_PER_PARTITION * num_partitions * count / total_rows),
            num_partitions,
        )
        for key_hash, count in counts.items()
        if key_hash is not None and count > support * total_rows
    }
