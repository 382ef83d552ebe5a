"""Tests for fact tables that combine items from several multi-valued columns."""

import random

import pytest

from starloom.operators.normalize import MultiValued
from starloom.operators.star import (
    ROWS_MERGED_AS_SETS,
    Dimension,
    StarSchema,
    build_star,
)
from tests.support import get_executed_plan, create_partitioned_df, collect_tuples

SHOPS_STAR = StarSchema(
    "fact",
    (
        Dimension("shops", "shop_key", ("shop",)),
        Dimension("days", "day_key", ("day",)),
        Dimension("goods", "goods_key", ("goods",), attributes=("aisle",)),
    ),
    (),
    (
        MultiValued("goods", ("food", "tools"), tag="aisle", labels=("Food", "Tools")),
        MultiValued("day", ("open",)),
    ),
)
LISTS = [None, "", "[]", "a", "b, a, b", "c,,d", "['e', '']", "f, a"]


def build_shops_star(spark, shop_count, rows_per_shop):
    rng = random.Random(shop_count)
    rows = [
        (shop or None, *rng.choices(LISTS, k=3))
        for shop in [*range(shop_count)] * rows_per_shop
    ]
    schema = "shop int, food string, tools string, open string"
    return build_star(create_partitioned_df(spark, rows, schema), SHOPS_STAR)


@pytest.mark.parametrize(
    ("shops", "rows_each"), [(60, 3), (2, 4 * ROWS_MERGED_AS_SETS)]
)
def test_combines_only_items_from_the_same_row(spark, at_both_sizes, shops, rows_each):
    star = build_shops_star(spark, shops, rows_each)
    expected = set(collect_tuples(star.normalized_rows().select(*SHOPS_STAR.keys)))
    assert collect_tuples(star.fact(in_order=True)) == sorted(expected)


def test_combinations_are_not_aggregated_or_shuffled(spark):
    plan_after_explode = get_executed_plan(
        build_shops_star(spark, 60, 3).fact(in_order=True)
    ).split("Generate ")[0]
    assert (
        "Aggregate" not in plan_after_explode and "Exchange" not in plan_after_explode
    )
