"""Safe conversions for scraped text. Unparseable input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, substr, substring_index, when

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def _is_full_match_padded(text: Column, pattern: str) -> Column:
    return is_full_match(text, rf"\s*{pattern}\s*")


def to_integer(text: Column) -> Column:
    """Parse a decimal string and truncate it to an integer; return null on 32-bit overflow."""
    return when(
        _is_full_match_padded(text, NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double. Scientific notation, 'NaN' and 'Infinity' return null."""
    return when(_is_full_match_padded(text, NUMBER_PATTERN), text.try_cast("double"))


def to_midnight(text: Column) -> Column:
    """The start of a valid yyyy-MM-dd day, as a timestamp without time zone."""
    return when(
        _is_full_match_padded(text, ISO_DATE_PATTERN),
        text.try_cast("date").cast("timestamp_ntz"),
    )


def hyphenate_phone(text: Column) -> Column:
    """Format a phone number as 4-3-rest, unless it already contains a hyphen."""
    formatted = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 3), substr(text, lit(8))
    )
    return when(~text.contains("-"), formatted).otherwise(text)
