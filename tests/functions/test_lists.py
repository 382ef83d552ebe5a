from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.lists import parse_list
from tests.support import apply_column_function

LITERAL_CASES = {
    "['A', 'B', 'A']": ["A", "B", "A"],
    """["Children's", 'B']""": ["Children's", "B"],
    """ [ 'a, b' ,\n"c]d" ] """: ["a, b", "c]d"],
    r"['it\'s', 'back\\slash']": ["it's", "back\\slash"],
    "[' padded ', '']": [" padded ", ""],
    "[', ', 'x']": [", ", "x"],
    "['a', ', ']": ["a", ", "],
    """['say "hi"', "'", '"']""": ['say "hi"', "'", '"'],
    r"['\U000e0001\x00', '\\U000e0001']": ["\U000e0001\x00", r"\U000e0001"],
    "[]": [],
}
MALFORMED_CASES = dict.fromkeys(
    ["['A', 'B", "['A',]", "[A, B]", "['A' 'B']", "x['A']", "[1]"], []
)
COMMA_LIST_CASES = {
    "Monday, Tuesday": ["Monday", "Tuesday"],
    "\u00a0Monday\t,,\nMon - Fri ,": ["Monday", "", "Mon - Fri", ""],
    " ": [""],
    None: [],
}


def test_parses_literals_and_comma_separated_lists(spark):
    cases = {**LITERAL_CASES, **MALFORMED_CASES, **COMMA_LIST_CASES}
    assert dict(zip(cases, apply_column_function(spark, parse_list, cases))) == cases


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("a ,'\"\\[]\n\t\u00a0é𝔘\U000e0001xU0", max_size=6)),
        min_size=30,
    )
)
def test_round_trips_python_repr(spark, lists):
    assert apply_column_function(spark, parse_list, map(repr, lists)) == lists


def test_long_lists_and_items_are_not_truncated(spark):
    items = ["it's " * 20_000, *(f"service {number}" for number in range(20_000))]
    texts = [
        repr(items),
        repr(items[1:]),
        ", ".join(items[1:]),
        "a" + " " * 200_000 + "b",
    ]
    assert apply_column_function(spark, parse_list, texts) == [
        items,
        items[1:],
        items[1:],
        texts[3:],
    ]
