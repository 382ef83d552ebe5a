"""Tests for the partition count of a fact table."""

from starloom.operators import joins
from starloom.operators.normalize import MultiValued
from starloom.operators.star import Dimension, StarSchema, build_star


def test_partition_count_scales_with_exploded_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "FACT_ROWS_PER_TASK", 10)
    partition_count = 3 * spark.sparkContext.defaultParallelism
    dimensions = Dimension("shops", "shop_key", ("id",)), Dimension(
        "days", "day_key", ("day",)
    )
    schema = StarSchema("fact", dimensions, (), (MultiValued("day", ("open",)),))
    df = spark.range(2 * partition_count).selectExpr("id", "'a, b, c, d, e' AS open")
    fact_df = build_star(df, schema).fact()
    assert (
        fact_df.rdd.getNumPartitions() == partition_count
        and fact_df.count() == 10 * partition_count
    )
