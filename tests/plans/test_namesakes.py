"""Test fuzzy matching of sites by name. The names are synthetic."""

import math
import random
from itertools import combinations

from pyspark.sql.functions import lit

from starloom.functions.geo import EARTH_RADIUS_KM, to_point
from starloom.operators.edit_distance import _split_buckets
from starloom.plans.matching.duplicates import find_duplicate_site_pairs
from tests.support import assert_same_rows, create_partitioned_df


def test_per_site_margin_extends_search_radius(spark):
    rng = random.Random(7)
    rows = [
        (
            code,
            8 + rng.random() / 50,
            rng.random() / 50,
            rng.choice([0.0, 0.0, 0.1, 0.2]),
        )
        for code in range(150)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if EARTH_RADIUS_KM * math.radians(math.dist(a[1:3], b[1:3]))
        <= 0.2 + a[3] + b[3]
    ]
    sites = create_partitioned_df(
        spark, rows, "code int, east double, north double, across double"
    )
    sites = sites.withColumns(
        {"text": lit("hope"), "point": to_point(sites.east, sites.north)}
    )
    assert_same_rows(
        find_duplicate_site_pairs(sites, margin="across").select("code_a", "code_b"),
        expected,
    )


def test_split_buckets_prunes_rows_without_match_candidates(spark):
    rows = [("abcdefghijkl", True), ("mnopqrstuvwx", True), ("abcdefghijkl", False)]
    texts_df = create_partitioned_df(spark, rows, "text string, is_left boolean")
    split_df = _split_buckets(
        texts_df.selectExpr("*", "text AS rest", "0L AS bucket"), max_edits=3
    )
    assert_same_rows(split_df.where("is_left").select("text"), [("abcdefghijkl",)] * 4)
