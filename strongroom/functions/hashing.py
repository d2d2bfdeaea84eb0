"""Hash keys and change hashes.

Hashes are persisted, so their input format must never change. `format_for_hash` defines it for each type.
The separator is not escaped: ('A|', 'B') and ('A', '|B') collide, which
`operators.checks.find_hash_key_collisions` reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from strongroom.conventions import HASH_ENCODING, HASH_SEPARATOR, ZERO_HASH
from strongroom.functions.times import format_timestamp

_TIME_FRACTION_DIGITS = 7


def format_for_hash(field: StructField) -> Column:
    """Format a column as canonical hash input: `0.50`, `2024-01-31`, `2024-01-31 08:00:00.0000000`, `1` or `0`."""
    value = F.col(field.name)
    match field.dataType:
        case StringType():
            return value
        case IntegralType() | DateType():
            return value.cast("string")
        case DecimalType():
            # Unlike cast, try_cast never uses scientific notation, regardless of the session's ANSI mode.
            return value.try_cast("string")
        case BooleanType():
            return value.cast("int").cast("string")
        case TimestampNTZType():
            return format_timestamp(value, _TIME_FRACTION_DIGITS)
        case BinaryType():
            return F.hex(value)
    raise TypeError(
        f"column {field.name} is {field.dataType.simpleString()}, which has no stable text to hash; "
        "cast floats to decimal and zoned times to timestamp_ntz"
    )


def concat_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Concatenate the key columns in order with the hash separator. The result is null if any column is null."""
    first, *rest = (format_for_hash(df.schema[name]) for name in key)
    return F.concat(
        first, *(part for text in rest for part in (F.lit(HASH_SEPARATOR), text))
    )


def hash_key(df: DataFrame, key: Sequence[str], as_hex: bool = False) -> Column:
    """Compute a hub or link hash key from normalized business keys, as 16 bytes or 32 uppercase hex digits."""
    digest = _digest(concat_key(df, key), as_hex)
    if any(df.schema[name].nullable for name in key):
        return digest
    # The fallback is never used. It marks the key as non-nullable, so joins don't recompute the hash for a null check.
    return F.coalesce(digest, zero_hash(as_hex))


def change_hash(df: DataFrame, payload: Sequence[str], as_hex: bool = False) -> Column:
    """Compute the change hash (hashdiff) of the payload columns, used to compare wide rows.

    Columns are sorted by name, so their order in the schema does not matter. Nulls are treated as empty strings.
    """
    texts = (
        F.coalesce(format_for_hash(df.schema[name]), F.lit(""))
        for name in sorted(payload, key=str.lower)
    )
    return _digest(F.concat_ws(HASH_SEPARATOR, *texts), as_hex)


def zero_hash(as_hex: bool = False) -> Column:
    """Return the all-zero hash for system-generated rows, such as the unknown member."""
    return F.lit(ZERO_HASH.hex() if as_hex else ZERO_HASH)


def is_hex(df: DataFrame, hash_column: str) -> bool:
    """Check whether a hash column is stored as a hex string rather than binary."""
    return isinstance(df.schema[hash_column].dataType, StringType)


def _digest(text: Column, as_hex: bool) -> Column:
    hex_digest = F.md5(F.encode(text, HASH_ENCODING))
    return F.upper(hex_digest) if as_hex else F.unhex(hex_digest)
