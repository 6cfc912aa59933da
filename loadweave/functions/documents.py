"""Strict validation and lenient field parsing for JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadweave.functions.numbers import finite_or_null

# Standard JSON, plus the unquoted NaN and Infinity that Python's json module writes.
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse(text: Column, schema: str) -> Column:
    """Parse JSON text with ``schema``; missing or mistyped fields become null."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def is_complete_object(text: Column) -> Column:
    """Return true if the text is exactly one JSON object.

    ``from_json`` returns partial results for a truncated document and ignores trailing text, so the
    document is wrapped in an envelope whose last field is only reached if the syntax is valid.
    It is embedded twice, as a field and as an array element, because no trailing text is valid in both.
    """
    envelope = F.concat(
        F.lit('{"body": '), text, F.lit(', "again": ['), text, F.lit('], "end": true}')
    )
    reached_end = parse(envelope, "end boolean")["end"]
    return F.coalesce(text.rlike(r"\A[ \t\r\n]*\{") & reached_end, F.lit(False))


def parse_json_int(value: Column) -> Column:
    """Cast a JSON number such as 64 or 64.0 to int; return null if it has a fractional part."""
    return F.when(finite_or_null(value) == F.rint(value), value.try_cast("int"))
