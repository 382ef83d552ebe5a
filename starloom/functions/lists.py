"""Parsers for multi-valued text: list literals such as ['A', "B's"], and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    split,
    substring,
    transform,
    when,
)

from starloom.functions.cleaning import is_full_match

_SPACE = r"\p{IsWhite_Space}"
_OPTIONAL_SPACE = f"{_SPACE}*+"
_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL = rf"(?s){_OPTIONAL_SPACE}\[{_OPTIONAL_SPACE}(?:{_ITEM}{_OPTIONAL_SPACE}(?:,{_OPTIONAL_SPACE}{_ITEM}{_OPTIONAL_SPACE})*+)?\]{_OPTIONAL_SPACE}"
# Fast path: almost all literals have no escape sequences, so items can be extracted verbatim.
_PLAIN_ITEM = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_PLAIN_LIST_LITERAL = rf"\[{_PLAIN_ITEM}(?:, {_PLAIN_ITEM})*+\]"
_QUOTED_CONTENT = r"""['"]((?<=')[^']*+|[^"]*+)['"]"""
# Leading or trailing whitespace around a comma-separated item.
_ITEM_PADDING = f"(?<![^,]){_SPACE}++|(?<!{_SPACE}){_SPACE}++(?![^,])"
_CODE_POINT_ESCAPE = r"\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_LITERAL_FRAGMENT = (
    rf"(?s){_CODE_POINT_ESCAPE}|(?:[^\\]++|(?!{_CODE_POINT_ESCAPE})\\.)++"
)
_LENIENT_JSON = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def parse_list_literal(text: Column) -> Column:
    """Parse a Python list literal into an array of strings; return null if it is malformed."""
    plain_items = regexp_extract_all(text, lit(_QUOTED_CONTENT), 1)
    items = array_join(regexp_extract_all(text, lit(f"(?s){_ITEM}"), 0), ",")
    items = array_join(
        transform(
            regexp_extract_all(items, lit(_LITERAL_FRAGMENT), 0), _to_json_escape
        ),
        "",
    )
    decoded_items = from_json(
        concat(lit("["), items, lit("]")), "array<string>", _LENIENT_JSON
    )
    return when(is_full_match(text, _PLAIN_LIST_LITERAL), plain_items).when(
        is_full_match(text, _LIST_LITERAL), decoded_items
    )


def _to_json_escape(piece: Column) -> Column:
    """Convert Python's x and U escapes, which JSON does not support, to UTF-16 escapes."""
    code_point = conv(substring(piece, 3, 8), 16, 10).cast("int")
    offset = code_point - 0x10000
    surrogate_pair = format_string(
        r"\u%x\u%x", 0xD800 + shiftright(offset, 10), 0xDC00 + offset % 0x400
    )
    escape = when(offset < 0, format_string(r"\u%04x", code_point)).otherwise(
        surrogate_pair
    )
    return when(is_full_match(piece, _CODE_POINT_ESCAPE), escape).otherwise(piece)


def parse_comma_list(text: Column) -> Column:
    """Split on commas and trim Unicode whitespace from each item."""
    # Split on a single character: Spark would recompile a longer pattern for every row.
    return split(regexp_replace(text, _ITEM_PADDING, ""), ",")


def parse_list(text: Column) -> Column:
    """Parse text as a list literal if it contains '[', otherwise as a comma-separated list.

    Never returns null: null input and malformed literals produce an empty array. Empty items are
    kept as empty strings.
    """
    items = when(text.contains("["), parse_list_literal(text)).otherwise(
        parse_comma_list(text)
    )
    return coalesce(items, array())


def distinct_items(*arrays: Column | str) -> Column:
    """Return the distinct non-empty items across the given arrays."""
    return array_remove(array_distinct(concat(*arrays)), "")
