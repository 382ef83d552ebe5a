from datetime import datetime

import pytest
from pyspark.sql.functions import col

from starloom.functions.columns import content_hash
from starloom.functions.geo import distance_km, is_located, to_point
from starloom.functions.text import name_key, trigrams, without_accents
from starloom.functions.times import seconds_between
from starloom.session import session_settings
from starloom.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import apply_column_function, collect_tuples


def test_name_key_keeps_unicode_letters_and_digits(spark):
    names = ["St. Mary's  No 2", "ÉCOLE-Ж٣", "--", None]
    assert apply_column_function(spark, name_key, names) == [
        "stmarysno2",
        "écoleж٣",
        "",
        None,
    ]


def test_strips_accents(spark):
    assert apply_column_function(spark, without_accents, ["Échographie Ọṣun"]) == [
        "Echographie Osun"
    ]


def test_trigrams_do_not_split_surrogate_pairs(spark):
    texts = ["ab", "aaaa", "a𝔘b𝔘c", "a\nbc"]
    actual = apply_column_function(spark, trigrams, texts)
    assert list(map(sorted, actual)) == [
        sorted(brute_force.trigrams(text)) for text in texts
    ]


def test_content_hash_depends_on_column_position(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    df = create_small_dataframe(spark, rows, "`n/m` string, `a.b` string")
    assert len(set(collect_tuples(df.select(content_hash(df.columns))))) == len(rows)


def test_distance_is_correct_across_antimeridian_and_poles(spark):
    pairs = [(8, 9, 8, 9), (8, 9, 8.00001, 9), (0, 1, 90, 0)]
    pairs += [(179.9, 1, -179.9, 1), (0, 89, 180, 89)]
    df = create_small_dataframe(
        spark, pairs, "a double, b double, c double, d double"
    ).select(
        to_point(col("a"), col("b")).alias("first"),
        to_point(col("c"), col("d")).alias("second"),
    )
    actual = [km for (km,) in collect_tuples(df.select(distance_km("first", "second")))]
    assert actual == pytest.approx(
        [brute_force.haversine_km(pair[:2], pair[2:]) for pair in pairs]
    )


def test_is_located_accepts_only_valid_coordinates(spark):
    valid = [(0, 1), (-180, 90)]
    invalid = [(0, 0), (181, 0), (0, -91), (None, 1), (float("nan"), 1)]
    df = create_small_dataframe(spark, valid + invalid, "east double, north double")
    actual = collect_tuples(df.select(is_located(col("east"), col("north"))))
    assert actual == [(True,)] * len(valid) + [(False,)] * len(invalid)


def test_seconds_between_ignores_dst_transition(spark):
    timestamps = (datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 4, microsecond=1))
    df = create_small_dataframe(
        spark, [timestamps], "earlier timestamp_ntz, later timestamp_ntz"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert collect_tuples(df.select(seconds_between("earlier", "later"))) == [
            (10800.000001,)
        ]
