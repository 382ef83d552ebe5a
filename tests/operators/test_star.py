"""Tests for building a star schema, using a small shops dataset that can be verified by hand."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from starloom.operators.normalize import MultiValued, to_first_normal_form
from starloom.operators.star import (
    Dimension,
    StarSchema,
    build_hash_keyed_star,
    build_star,
    extend_star,
)
from starloom.sources.tables import create_small_dataframe
from starloom.storage.scratch import measure
from tests.support import assert_same_rows, create_partitioned_df, collect_tuples

SHOP = Dimension("dim_shop", "shop_key", ("town", "shop"))
GOODS = Dimension("dim_goods", "goods_key", ("goods",), attributes=("aisle",))
SOLD = MultiValued("goods", ("food", "tools"), tag="aisle", labels=("Food", "Tools"))
SHOPS_STAR = StarSchema("fact_staff", (SHOP, GOODS), ("staff",), (SOLD,))

SCHEMA = "town string, shop string, food string, tools string, staff int"
ROWS = [
    ("Ur", "Ann", "oil, rice, oil", "['oil']", 2),
    ("Ur", "Ann", "rice", "oil", 2),
    ("Ur", None, "rice", None, 5),
    (None, None, None, None, None),
]
STAR_TABLE_ROWS = {
    "dim_shop": [(1, None, None), (2, "Ur", None), (3, "Ur", "Ann")],
    "dim_goods": [(1, None, "Food"), (2, "oil", "Food"), (3, "rice", "Food")],
    "fact_staff": [(3, 2, 2), (3, 3, 2), (2, 3, 5), (2, 1, 5), (1, 1, None)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return build_star(create_partitioned_df(spark, ROWS, SCHEMA), SHOPS_STAR).tables()


def test_first_normal_form_keeps_duplicates_and_empty_lists(spark):
    normalized_df = to_first_normal_form(
        create_small_dataframe(spark, ROWS[::3], SCHEMA), [SOLD]
    )
    expected = [("Food", "oil"), ("Food", "rice"), ("Food", "oil"), ("Tools", "oil")]
    assert_same_rows(
        normalized_df.select("aisle", "goods"),
        [*expected, ("Food", None), ("Tools", None)],
    )


def test_multi_valued_requires_one_label_per_source():
    with pytest.raises(ValueError, match="label per source"):
        MultiValued("goods", ("food", "tools"))


def test_builds_expected_fact_and_dimension_tables(spark, at_both_sizes):
    star_tables = build_star(
        create_partitioned_df(spark, ROWS * 3, SCHEMA), SHOPS_STAR
    ).tables()
    for table, expected in STAR_TABLE_ROWS.items():
        assert_same_rows(star_tables[table], expected)


def test_task_retries_do_not_change_keys_or_counts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task's first attempt is lost")

    df = create_partitioned_df(spark, ROWS * 3, SCHEMA).mapInArrow(
        fail_first_attempt, SCHEMA
    )
    assert measure(df).rows == len(ROWS) * 3
    assert_same_rows(build_star(df, SHOPS_STAR).fact(), STAR_TABLE_ROWS["fact_staff"])


def test_narrowed_schema_prunes_input_columns():
    assert SHOPS_STAR.narrowed([SHOP]).input_columns == ["town", "shop"]
    assert SHOPS_STAR.narrowed([GOODS], ["staff"]).input_columns == [
        "staff",
        "food",
        "tools",
    ]


def test_hot_key_with_distinct_lists_produces_no_duplicate_fact_rows(
    spark, as_if_large
):
    df = spark.range(4000).selectExpr(
        "'Ur' AS town",
        "string(if(id % 2 = 0, 0, id)) AS shop",
        "string(id) AS food",
        "'axe' AS tools",
        "1 AS staff",
    )
    fact_rows = collect_tuples(build_star(df, SHOPS_STAR).fact())
    assert len(fact_rows) == len(set(fact_rows)) == 4000 + 2001


def test_extend_star_preserves_existing_keys(spark, tables):
    df = create_small_dataframe(spark, [ROWS[2], ("Aa", "Bo", "oil", "axe", 1)], SCHEMA)
    star, new_members = extend_star(df, SHOPS_STAR, tables)
    assert_same_rows(new_members["dim_shop"].frame, [(4, "Aa", "Bo")])
    assert_same_rows(new_members["dim_goods"].frame, [(4, "axe", "Tools")])
    assert_same_rows(star.fact(), [(2, 3, 5), (2, 1, 5), (4, 2, 1), (4, 4, 1)])


def test_surrogate_key_overflow_fails_the_build(spark, tables):
    near_overflow_df = tables["dim_shop"].withColumn(
        "shop_key", col("shop_key") + (2**31 - 4)
    )
    df = create_small_dataframe(spark, [("Aa", "Bo", None, None, 1)], SCHEMA)
    with pytest.raises(OverflowError, match="dim_shop"):
        extend_star(df, SHOPS_STAR.narrowed([SHOP]), {"dim_shop": near_overflow_df})
    replace(SHOP, key_type="bigint").require_room_for(2**31)


def test_hash_keys_give_equivalent_fact_and_are_stable_when_members_are_removed(spark):
    star = build_hash_keyed_star(create_partitioned_df(spark, ROWS, SCHEMA), SHOPS_STAR)
    ranks = {}
    for table in star.members:
        rank_by_member = {member[1:]: member[0] for member in STAR_TABLE_ROWS[table]}
        ranks[table] = {
            row[0]: rank_by_member[row[1:]]
            for row in collect_tuples(star.dimension(table))
        }
    fact_rows = [
        (ranks["dim_shop"][shop_key], ranks["dim_goods"][goods_key], staff)
        for shop_key, goods_key, staff in collect_tuples(star.fact())
    ]
    assert sorted(fact_rows) == sorted(STAR_TABLE_ROWS["fact_staff"])

    subset_star = build_hash_keyed_star(
        create_small_dataframe(spark, ROWS[:1], SCHEMA), SHOPS_STAR
    )
    assert set(collect_tuples(subset_star.fact())) < set(collect_tuples(star.fact()))
