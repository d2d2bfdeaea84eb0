"""Arithmetic on `timestamp_ntz` values. Results are independent of the session time zone.

A tick is one microsecond, the resolution of a Spark timestamp. Intervals are inclusive at both ends,
so each ends one tick before the next begins.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.conventions import MAX_TIME
from strongroom.functions.columns import Expression, to_column

TimestampLike = datetime | Expression

TICK = timedelta(microseconds=1)

_LENGTH_TO_SECONDS = len("yyyy-MM-dd HH:mm:ss")


def timestamp(moment: TimestampLike | None) -> Column:
    """Convert a datetime or expression to `timestamp_ntz`. None gives the query's current timestamp."""
    if moment is None:
        return F.localtimestamp()
    value = (
        F.lit(moment.isoformat()) if isinstance(moment, datetime) else to_column(moment)
    )
    return value.cast("timestamp_ntz")


def add_ticks(time: Column, ticks: Column) -> Column:
    """Add `ticks` microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", ticks, time)


def end_before(next_start: Column) -> Column:
    """Return an interval's end time: one tick before `next_start`, or `MAX_TIME` if that is null."""
    return F.coalesce(add_ticks(next_start, F.lit(-1)), timestamp(MAX_TIME))


def ticks_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return (_exact_seconds(start, end) * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, floored, so -0.5 becomes -1."""
    return F.floor(_exact_seconds(start, end)).cast("bigint")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def format_timestamp(time: Column, fraction_digits: int = 6) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`, with six or more fractional digits.

    `date_format` would convert through the session time zone and shift timestamps that fall in a daylight
    saving gap. Casting avoids this but drops trailing zeros, so the result is padded to restore them.
    """
    text = time.cast("string")
    padding = F.substr(
        F.lit("." + "0" * fraction_digits), F.length(text) - (_LENGTH_TO_SECONDS - 1)
    )
    return F.concat(text, padding)


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))
