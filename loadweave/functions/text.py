"""Expressions for cleaning and parsing fields in text files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding allowed around a field in a delimited file: space, tab and carriage return.
PADDING_CHARS = " \t\r"

# The characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(9, 14),
            0x20,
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


def strip(text: Column, characters: str = PADDING_CHARS) -> Column:
    """Trim the given characters from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty or contains only padding."""
    return line.isNull() | (strip(line) == "")


def clean_field(field: Column) -> Column:
    """Trim padding and remove one pair of enclosing double quotes."""
    trimmed = strip(field)
    is_quoted = (
        trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    )
    return F.when(is_quoted, F.substring(trimmed, 2, F.length(trimmed) - 2)).otherwise(
        trimmed
    )


def decimal_comma_number(text: Column) -> Column:
    """Parse a decimal-comma number such as ``-12,375``; return null for any other format."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(r"\A-?[0-9]++(?:,[0-9]++)?\z"), number)
