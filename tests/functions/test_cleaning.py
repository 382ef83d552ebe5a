"""Tests for parsing and formatting scraped text. All phone numbers are synthetic."""

from datetime import datetime

import pytest

from starloom.functions.cleaning import (
    hyphenate_phone,
    to_double,
    to_integer,
    to_midnight,
)
from starloom.session import session_settings
from tests.support import apply_column_function

INTEGER_CASES = {
    "7": 7,
    " 7\t\n": 7,
    "+2": 2,
    "0042": 42,
    "3.9": 3,
    "-3.9": -3,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    "0" * 50 + "1": 1,
    **dict.fromkeys(
        [None, "", "two", "1,200", "3.", ".5", "1e3", "2147483648", "٣", "7\u00a0"]
    ),
}
DOUBLE_CASES = {
    "8.5": 8.5,
    " -181 ": -181.0,
    "+0.25": 0.25,
    **dict.fromkeys([None, "", "1e2", "NaN", "Infinity", "8,5", "8.5d", "0x10"]),
}
DATE_CASES = {
    "2024-02-29": datetime(2024, 2, 29),
    " 2001-05-06\n": datetime(2001, 5, 6),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
    **dict.fromkeys(
        [None, "", "2023-02-29", "0000-01-01", "2001-5-6", "2001-05-06 10:00"]
    ),
}
PHONE_CASES = {
    "05123456789": "0512-345-6789",
    "0512-3456789": "0512-3456789",
    "0512 345 6789": "0512- 34-5 6789",
    "123": "123--",
    "": "--",
    None: None,
}


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (to_integer, INTEGER_CASES),
        (to_double, DOUBLE_CASES),
        (to_midnight, DATE_CASES),
        (hyphenate_phone, PHONE_CASES),
    ],
)
def test_conversion(spark, convert, cases):
    assert dict(zip(cases, apply_column_function(spark, convert, cases))) == cases


def test_to_midnight_ignores_dst_gap_in_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert apply_column_function(spark, to_midnight, ["2018-11-04"]) == [
            datetime(2018, 11, 4)
        ]
