"""Text normalization and similarity functions for record matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    trim,
    try_divide,
)

# Map accented Latin letters to their base letters using NFD decomposition.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def name_key(text: Column | str) -> Column:
    """Lowercase the text and keep only Unicode letters and decimal digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def without_accents(text: Column | str) -> Column:
    return translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))


def digits(text: Column | str) -> Column:
    """Keep only ASCII digits, e.g. to compare phone numbers."""
    return regexp_replace(text, "[^0-9]+", "")


def trigrams(text: Column | str) -> Column:
    """Extract the distinct character trigrams in a single pass over the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays; neither may contain duplicates."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)
