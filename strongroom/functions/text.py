"""Strict parsing of string columns into typed values. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for source feeds. They drop extra decimal places, and accept `1e3` as
a number and `2024-1-5` as a date.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: ASCII digits, no exponent, no plus sign, ISO dates from year 1 onward.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "tinyint": r"-?[0-9]{1,3}",
    "smallint": r"-?[0-9]{1,5}",
    "int": r"-?[0-9]{1,10}",
    "bigint": r"-?[0-9]{1,19}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"[01]",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
}
_UNSIGNED_BYTE = "unsigned tinyint"
_VARCHAR = re.compile(r"varchar\((\d+)\)")
_DECIMAL = re.compile(r"decimal\((\d+), ?(\d+)\)")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim spaces and convert empty results to null. Tabs and other whitespace are preserved."""
    return empty_as_null(F.trim(text))


def storage_type(declared_type: str) -> str:
    """Return the Spark type used to store a declared type."""
    if declared_type == _UNSIGNED_BYTE:
        return "smallint"
    return "string" if _VARCHAR.fullmatch(declared_type) else declared_type


def parse_as(text: Column, declared_type: str) -> Column:
    """Parse a string column as the declared type, returning null for invalid values.

    Supports Spark's scalar types, `varchar(n)` for strings of at most n characters, and
    `unsigned tinyint` for 0 to 255.
    """
    if declared_type == "string":
        return text
    if match := _VARCHAR.fullmatch(declared_type):
        return F.when(F.length(text) <= int(match[1]), text)
    if match := _DECIMAL.fullmatch(declared_type):
        return _cast_if_matches(
            text, _decimal_pattern(int(match[1]), int(match[2])), declared_type
        )
    if declared_type == _UNSIGNED_BYTE:
        value = _cast_if_matches(text, r"[0-9]{1,3}", storage_type(declared_type))
        return F.when(value <= 255, value)
    if declared_type in _PATTERNS:
        return _cast_if_matches(text, _PATTERNS[declared_type], declared_type)
    raise ValueError(f"cannot read text as {declared_type!r}")


def _decimal_pattern(precision: int, scale: int) -> str:
    integer_part = f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    return f"-?{integer_part}" + (rf"(\.[0-9]{{1,{scale}}})?" if scale else "")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
