import re

import pytest
from pyspark.sql.functions import col, expr, lit, repeat

from starloom.operators.joins import (
    BROADCAST_CONF_KEY,
    partition_with_skew_split,
    find_hot_keys,
    lookup_join,
)
from starloom.session import session_settings
from starloom.storage.scratch import measure
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_executed_plan,
    create_partitioned_df,
)

ROWS = [
    (None if number % 3 == 0 else f"k{number % 7}", number) for number in range(120)
]
LOOKUP_ROWS = [
    (None, "unknown"),
    ("k1", "one"),
    ("k1", "uno"),
    ("k2", "two"),
    ("k9", "unused"),
]


def expected_join_rows(how):
    for key, number in ROWS:
        labels = [label for lookup_key, label in LOOKUP_ROWS if lookup_key == key]
        if how in ("inner", "left"):
            yield from (
                (key, number, label) for label in labels or [None] * (how == "left")
            )
        elif bool(labels) == (how == "left_semi"):
            yield key, number


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_correct_for_hot_keys(spark, at_both_sizes, how):
    df = create_partitioned_df(spark, ROWS, "key string, number int")
    lookup_df = create_partitioned_df(spark, LOOKUP_ROWS, "key string, label string")
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected_join_rows(how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn("key", expr("if(id % 2 = 0, 0, id % 1000)"))
    joined_df = lookup_join(df, spark.range(1000).toDF("key"), ["key"], keys_from=df)
    assert largest_partition_share(joined_df) < 0.2


def test_salts_only_hot_keys_with_as_many_buckets_as_needed(spark):
    df = spark.range(0, 120_000, 1, 4)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert find_hot_keys(df, col("id")) == {}
        skewed_key = expr(
            "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1200 = 1 THEN -2 ELSE id END"
        )
        assert sorted(find_hot_keys(df, skewed_key).values()) == [7, 2000]


def test_null_integer_key_matches_only_null(spark, at_both_sizes):
    keys = [None, 0, -(2**31), 2**31 - 1]
    lookup_df = create_partitioned_df(
        spark, [(key, str(key)) for key in keys], "key int, label string"
    )
    joined_df = lookup_join(
        lookup_df.select("key"), lookup_df, ["key"], keys_from=lookup_df
    )
    assert_same_rows(joined_df, [(key, str(key)) for key in keys])


def test_skew_split_keeps_hot_key_distributed(spark, as_if_large):
    df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 1000)")
    )
    partitioned_df, hot_df = partition_with_skew_split(df, ["key"])
    assert (
        partitioned_df.count() + hot_df.count() == 20_000
        and hot_df.where("key = 0").count() == 10_000
    )
    assert max(map(largest_partition_share, (partitioned_df, hot_df))) < 0.2


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(10)
    table = measure(spark.range(1000).withColumn("text", repeat(lit("x"), 1000)))
    assert table.rows == 1000 and 1_000_000 < table.size_in_bytes < 1_100_000
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(df, table, ["id"]))
    with session_settings(spark, {BROADCAST_CONF_KEY: "1000000"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(df, table, ["id"], skewed=False)
        )


def test_integer_key_needs_no_hash_column_and_null_does_not_match_zero(
    spark, as_if_large
):
    rows = [(None, "none"), (0, "zero"), (2**63 - 1, "greatest")]
    lookup_df = create_partitioned_df(spark, rows, "key bigint, label string")
    joined_df = lookup_join(lookup_df.select("key"), lookup_df, ["key"], skewed=False)
    assert not re.search(
        r"xxhash64\([^ ]*( [^ ]*)?, 42\) AS _hash", get_executed_plan(joined_df)
    )
    assert_same_rows(joined_df, rows)
