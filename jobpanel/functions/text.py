"""String trimming, regex extraction and number parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, and the equivalent Java regex character class.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Delimits list items and replaces line breaks when a value must fit on a single line.
LIST_SEPARATOR = ">"


def trimmed(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Strip ``characters`` from both ends of ``text``. Spark's built-in ``trim`` does not remove line breaks."""
    return F.btrim(text, F.lit(characters))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove all occurrences of ``substring`` from ``text``."""
    return F.replace(text, F.lit(substring))


def extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``, or null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def extract_number(
    text: Column | str, pattern: str, group: int = 1, data_type: str = "bigint"
) -> Column:
    """Extract a numeric capture group from the first match of ``pattern``, or null on no match or overflow.

    A failed cast incurs exception overhead, so the common no-match case is converted to null before casting.
    """
    return extract_group(text, pattern, group).try_cast(data_type)


def parse_digits(text: Column | str) -> Column:
    """Parse a string containing only ASCII digits as a 64-bit integer."""
    return extract_number(text, r"\A([0-9]++)\z")


def number(text: Column | str) -> Column:
    """Parse an integer like ``parse_digits``, allowing commas as thousands separators."""
    return parse_digits(remove_substring(text, ","))


def to_indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true and 0 if it is false or null. The mean gives the fraction of matching rows."""
    return F.when(condition, 1).otherwise(0)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of the full text, for use as a 32-byte shuffle key."""
    return F.unhex(F.sha2(text, 256))


def sql_literal(value: str) -> str:
    """Format ``value`` as a SQL string literal. Values with special characters are hex-encoded to avoid escaping."""
    if re.fullmatch(r"[\w ,./&+-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
