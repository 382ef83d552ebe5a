"""Tests for parsing text-only elements with a single regex match."""

import pytest

from starloom.functions.markup import _MARKUP, Page, Selector


def test_text_only_element_is_a_single_regex_match():
    assert len(_MARKUP.findall('<h6>ward</h6><div id="ward">Old Town</DIV>')) == 2


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div id="x">a<div/>b</div>c</div>', "ab"),
        ('<div id="x">a<br>b</br>c</div>d', "abc"),
        ('<div id="x"><div><i></i></div>a</div>b', "a"),
        ('<div id="x">&am<i>p;&lt;</i></div>', "&amp;<"),
        ('<div id="x"/>a</div>', ""),
    ],
)
def test_end_tag_closes_matching_open_element(html, text):
    page = Page(html)
    assert page.text(page.find(Selector("div", "x"))) == text
