import random
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from starloom.operators.ordering import (
    count_rows_by_period,
    get_latest_per_key,
    add_row_numbers_to_all,
    add_row_numbers,
    add_group_row_numbers,
    with_previous_value,
)
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_executed_plan,
    create_partitioned_df,
)

SCHEMA = "key string, moment int, value string"


@pytest.fixture(scope="module")
def timelines():
    """Return ordered rows per key. The hot key spans several range partitions, most with only nulls."""
    rng = random.Random(3)
    rows = [
        ("hot", timestamp, "rare" if timestamp in (3, 190) else None)
        for timestamp in range(200)
    ]
    for key in (None, "", "a", "z"):
        rows += [
            (key, timestamp, rng.choice([None, "x", "y"])) for timestamp in range(25)
        ]
    return {key: list(group) for key, group in groupby(rows, lambda row: row[0])}


@pytest.fixture
def frame(spark, timelines):
    return create_partitioned_df(
        spark, [row for rows in timelines.values() for row in rows], SCHEMA
    )


def test_latest_per_key_returns_entire_row_including_nulls(frame, timelines):
    expected = [rows[-1] for rows in timelines.values()]
    assert_same_rows(get_latest_per_key(frame, ["key"], ["moment"]), expected)


def test_rows_are_numbered_by_code_point_with_nulls_first(spark, at_both_sizes):
    texts = [None, "", " a", "B", "a", "a ", "é", "ｚ", "𝔘"]
    numbered = add_row_numbers(
        create_partitioned_df(spark, zip(texts), "text string"), ["text"], "number"
    )
    assert numbered.rows == len(texts)
    assert_same_rows(
        numbered.frame, [(text, row_number) for row_number, text in enumerate(texts, 1)]
    )


def test_row_numbers_restart_for_each_dataframe_in_a_shared_sort(spark, at_both_sizes):
    dfs = [
        spark.range(100, 0, -1),
        spark.range(0),
        spark.range(10).selectExpr("string(id)"),
    ]
    numeric_result, empty_result, string_result = add_row_numbers_to_all(dfs, "number")
    assert_same_rows(numeric_result.frame, [(value, value) for value in range(1, 101)])
    assert_same_rows(empty_result.frame, [])
    assert_same_rows(
        string_result.frame, [(str(value), value + 1) for value in range(10)]
    )


def test_adds_row_numbers_within_groups(frame, timelines, at_both_sizes):
    expected = [
        (*row, row_number, len(rows))
        for rows in timelines.values()
        for row_number, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        add_group_row_numbers(frame, ["key"], ["moment"], "place"), expected
    )


def test_previous_value_carries_across_partitions_but_not_keys(
    frame, timelines, at_both_sizes
):
    expected = []
    for rows in timelines.values():
        previous = None
        for row in rows:
            expected.append((*row, previous))
            previous = row[2] or previous
    assert_same_rows(
        with_previous_value(frame, ["key"], ["moment"], "value", "previous"), expected
    )


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn("key", expr("if(id % 2 = 0, 0, id)"))
    for result_df in (
        add_group_row_numbers(df, ["key"], ["id"], "place"),
        with_previous_value(df, ["key"], ["id"], "id", "previous"),
    ):
        assert largest_partition_share(result_df) < 0.25
        assert "SinglePartition" not in get_executed_plan(result_df)


def test_count_rows_by_period_rejects_too_many_periods(spark):
    months_df = spark.range(4, 0, -1).selectExpr("id div 2 AS month")
    assert list(count_rows_by_period(months_df, "month", at_most=3).items()) == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(ValueError, match="at most 2"):
        count_rows_by_period(months_df, "month", at_most=2)
