"""Business key normalization and placeholders for missing key parts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from strongroom.conventions import MIN_TIME, MISSING_KEY
from strongroom.functions.columns import all_of
from strongroom.functions.text import trim_to_null


def missing_key(field: StructField) -> Column:
    """Return the missing-key placeholder for the field's data type."""
    if isinstance(field.dataType, (StringType, IntegralType)):
        return F.lit(MISSING_KEY).cast(field.dataType)
    if isinstance(field.dataType, (DateType, TimestampNTZType, TimestampType)):
        return F.lit(MIN_TIME.isoformat()).cast(field.dataType)
    raise TypeError(
        f"key column {field.name} is {field.dataType.simpleString()}; keys are text, integers, dates or times"
    )


def normalize_key(field: StructField) -> Column:
    """Normalize a key column: trim and uppercase strings, and replace null or empty values with the placeholder."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        value = F.upper(trim_to_null(value))
    return F.coalesce(value, missing_key(field))


def key_is_complete(df: DataFrame, key: Iterable[str]) -> Column:
    """Check that no column of a normalized key equals the missing-key placeholder."""
    return all_of(F.col(name) != missing_key(df.schema[name]) for name in key)
