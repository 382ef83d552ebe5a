"""Finding elements and their text in one HTML page, inside a task.

Any text can be read. An element left open runs to its parent's end, a stray end tag is ignored,
and comments, scripts and styles hold neither elements nor text.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

# The HTML elements that never have content or an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Most elements hold nothing but text, and are matched whole instead of tag by tag.
_MARKUP = re.compile(
    rf"""<(?: script(?=[\s/>]) .*? (?:</script\s*>|\Z)
            | style(?=[\s/>]) .*? (?:</style\s*>|\Z)
            | (/)? ([a-z][^\s/>]*+) ({_ATTRIBUTES}) > (?(1) | (?: ([^<]*+) </\2> )? )
            | !-- .*? (?:-->|\Z)
            | [a-z/!?] [^>]*+ >?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight digits are beyond Unicode already, and Python refuses to read a number of thousands.
_LONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text))


def parse_attributes(source: str) -> dict[str, str]:
    """Attribute values by lower-case name; the first of a repeated attribute counts."""
    found = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _decode_entities("".join(values)) for name, *values in found}


def _is_self_closing(source: str) -> bool:
    """Whether a tag's last slash ends the element, and not a value as in <a href=/about/>."""
    return all(found.end() < len(source) for found in _ATTRIBUTE.finditer(source))


@dataclass(frozen=True)
class Selector:
    """The first element with a tag and, where given, an exact id and a class among its classes."""

    tag: str
    id: str | None = None
    css_class: str | None = None


class Element:
    """An element, whose text is the page's pieces of text from ``start`` up to ``end``."""

    __slots__ = ("tag", "attributes", "start", "end", "children")

    def __init__(self, tag: str, attributes: dict[str, str], start: int):
        self.tag = tag
        self.attributes = attributes
        self.start = start
        self.end = None
        self.children = []

    def children_tagged(self, tag: str) -> list["Element"]:
        return [child for child in self.children if child.tag == tag]

    def descendants_tagged(self, tag: str) -> Iterator["Element"]:
        pending = self.children[::-1]
        while pending:
            element = pending.pop()
            if element.tag == tag:
                yield element
            pending.extend(reversed(element.children))


class Page:
    """A page's elements. Pass a cached ``attributes_of`` when reading many similar pages."""

    def __init__(
        self, html: str, attributes_of: Callable[[str], dict] = parse_attributes
    ):
        parts = _MARKUP.split(html)
        # The text before each match, and then the text inside it.
        texts = [""] * (len(parts) // 5 * 2 + 1)
        texts[::2] = parts[::5]
        self._root = Element("", {}, 0)
        self._first_with_id, self._identified = {}, []
        opened, depth_of = [self._root], defaultdict(int)
        matches = zip(
            range(1, len(texts), 2), *(parts[group::5] for group in range(1, 5))
        )
        for place, slash, tag, source, inside in matches:
            if tag is None:
                continue
            tag = tag.lower()
            if not slash:
                attributes = attributes_of(source)
                element = Element(tag, attributes, place)
                opened[-1].children.append(element)
                if "id" in attributes:
                    self._first_with_id.setdefault((tag, attributes["id"]), element)
                    self._identified.append(element)
                texts[place] = inside or ""
                if tag in VOID_TAGS or (
                    source.endswith("/") and _is_self_closing(source)
                ):
                    # An end tag that was matched with an empty element belongs to an outer one.
                    element.end, slash = place, inside is not None
                elif inside is not None:
                    element.end = place + 1
                else:
                    opened.append(element)
                    depth_of[tag] += 1
            if slash and (depth := depth_of[tag]):
                while depth_of[tag] == depth:
                    element = opened.pop()
                    element.end = place + 1
                    depth_of[element.tag] -= 1
        self._texts = [
            _decode_entities(text) if "&" in text else text for text in texts
        ]

    def find(self, selector: Selector) -> Element | None:
        tag = selector.tag.lower()
        if selector.id is not None and selector.css_class is None:
            return self._first_with_id.get((tag, selector.id))
        for element in self._root.descendants_tagged(tag):
            has_id = selector.id in (None, element.attributes.get("id"))
            has_class = selector.css_class in (
                None,
                *element.attributes.get("class", "").split(),
            )
            if has_id and has_class:
                return element
        return None

    def identified(self) -> list[Element]:
        """The elements that have an id, in the order in which they open."""
        return self._identified

    def text(self, element: Element) -> str:
        """All text inside the element, with character references decoded and nothing trimmed."""
        return "".join(self._texts[element.start : element.end])
