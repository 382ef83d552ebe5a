"""Tests for HTML parsing. The malformed pages are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.markup import Page, Selector
from tests.brute_force import find_rule_elements, parse_html, text_of
from tests.support import run_sql

HTML_FRAGMENTS = (
    *(
        "<div>",
        "<div id=x>",
        "<DIV ID='x'>",
        '<p id="x">',
        "</div>",
        "</p>",
        "<b>",
        "</b>",
        "<br>",
    ),
    *(
        "<!-- <div id=x> -->",
        "<script>'<div id=x>'</script>",
        "text",
        " ",
        "&amp;",
        "&#233;",
    ),
)


def get_element_text(html, selector=Selector("div", id="x")):
    page = Page(html)
    element = page.find(selector)
    return None if element is None else page.text(element)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div id="x"> a <b>b</b>\n</div>', " a b\n"),
        ("<DIV CLASS='a>b' ID=x>a</DIV>", "a"),
        ("<div id=x>&lt;b&gt;&nbsp;&amp;amp;</div>", "<b>\u00a0&amp;"),
        ("<div id=x>1 < 2</div>", "1 < 2"),
        ("<div id=x></div>", ""),
        ("<div id='x'/>after", ""),
        ("<div id=x>first</div><div id=x>second</div>", "first"),
        ("<div id=x>a<div>b</div>c</div>d", "abc"),
        ("<section><div id=x>a<i>b</section>c", "ab"),
        ("<div id=x>a</span>b", "ab"),
        ("<div id=x>a<!-- b --><style>c</style><script>d</script></div>", "a"),
        ("<p id=x>a</p><div id=X>b</div><div data-id=x>c</div>", None),
        ("<div title='id=x'>a</div>", None),
        ("<!-- <div id=x>a</div>", None),
        ("", None),
    ],
)
def test_extracts_element_text(html, text):
    assert get_element_text(html) == text


def test_class_selector_matches_whole_class_names_only():
    html = "<div class=adverts>no</div><div class='wide ad'>yes</div>"
    assert get_element_text(html, Selector("div", css_class="ad")) == "yes"


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join))
def test_matches_stdlib_parser(html):
    assert get_element_text(html) == text_of(parse_html(html).find(".//div[@id='x']"))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("<>/!-=\"' divx&#;9", max_size=40))
def test_tolerates_arbitrary_trailing_text(text):
    assert get_element_text(f"<div id=x>a</div>{text}") == "a"


def test_matches_stdlib_parser_on_sample_captures(sample_dir):
    rules = run_sql("FROM field_rules", sample_dir)
    for capture in run_sql("FROM detail_pages WHERE html IS NOT NULL", sample_dir):
        # Strip any incomplete trailing tag, since parsers disagree on pages truncated mid-tag.
        html = re.sub(r"<[^>]*\Z", "", capture["html"])
        page = Page(html)
        actual = [
            page.find(Selector(rule["tag_name"], rule["element_id"])) for rule in rules
        ]
        expected = find_rule_elements(html, rules).values()
        assert [element and page.text(element) for element in actual] == list(
            map(text_of, expected)
        )


def test_out_of_range_character_reference_becomes_replacement_character():
    assert (
        get_element_text(f"<div id=x>a&#{'9' * 5000};b&#{'0' * 5000}65;</div>")
        == "a\ufffdbA"
    )


def test_parses_deeply_nested_elements():
    assert get_element_text("<b>" * 50_000 + "<h1>deep", Selector("h1")) == "deep"
