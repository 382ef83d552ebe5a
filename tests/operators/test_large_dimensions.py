"""Tests for surrogate key lookups in dimensions that are too large to broadcast."""

import re

from pyspark.sql.functions import xxhash64

from starloom.operators import star
from starloom.operators.joins import BROADCAST_CONF_KEY
from starloom.operators.star import Dimension, StarSchema, build_star
from starloom.session import session_settings
from tests.support import assert_same_rows, get_executed_plan, create_partitioned_df

PLACE = Dimension("dim_place", "place_key", ("town", "street"))
HEIGHT = Dimension("dim_height", "height_key", ("height",))
SITES_STAR = StarSchema("fact", (PLACE, HEIGHT), ("visits",))
SCHEMA = "town string, street string, height double, visits int"
LONG_STRING = "x" * 2000
ROWS = [
    (LONG_STRING, None, 0.0, 1),
    (None, LONG_STRING, -0.0, 2),
    (None, None, None, 3),
    (LONG_STRING, None, 1.5, 4),
]
EXPECTED_FACT_ROWS = [(3, 2, 1), (2, 2, 2), (1, 1, 3), (3, 3, 4)]


def keyed(spark):
    keyed_df = build_star(
        create_partitioned_df(spark, ROWS, SCHEMA), SITES_STAR
    ).keyed_rows()
    return keyed_df.select(*SITES_STAR.keys, "visits")


def test_lookup_of_wide_members_avoids_a_shuffle(spark):
    with session_settings(spark, {BROADCAST_CONF_KEY: "1000"}):
        keyed_df = keyed(spark)
    assert not re.search(r"\bExchange ", get_executed_plan(keyed_df))
    assert_same_rows(keyed_df, EXPECTED_FACT_ROWS)


def test_large_dimensions_share_a_single_join(spark, as_if_large):
    keyed_df = keyed(spark)
    assert get_executed_plan(keyed_df).count("Join") == 1
    assert_same_rows(keyed_df, EXPECTED_FACT_ROWS)


def test_members_keep_distinct_keys_on_hash_collision(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(star, "content_hash", lambda columns: xxhash64(columns[0]))
    assert_same_rows(keyed(spark), EXPECTED_FACT_ROWS)
