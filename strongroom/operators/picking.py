"""Deduplication to one row per key.

Uses aggregation instead of a window: each task partially aggregates its rows before the shuffle,
so even a key that accounts for a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.columns import quoted_col, quote_identifier, unique_names

KEY_HASH = "_key_hash"

MinMaxFunction = Callable[[Column], Column]


def with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a 64-bit hash of the key, for use as the leading column when grouping, joining or sorting.

    Spark sorts by an 8-byte prefix of the first column and compares whole rows only on a tie.
    Business keys often start with a low-cardinality code; leading with the hash avoids those ties
    and nearly halves the runtime. The key itself is still compared, so hash collisions are harmless.
    """
    return rows.withColumn(KEY_HASH, F.xxhash64(*map(quote_identifier, key)))


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(key).agg(...)`, optimized for the sort-based aggregation Spark uses for strings and structs."""
    return (
        with_key_hash(rows, key).groupBy(KEY_HASH, *key).agg(*aggregates).drop(KEY_HASH)
    )


def deduplicate_by_order(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    agg_func: MinMaxFunction,
) -> DataFrame:
    """Return the first (`F.min`) or last (`F.max`) row of each group by `order`.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    sort_columns = [
        name for name in unique_names(order, rows.columns) if name not in group_by
    ]
    grouped = rows.groupBy(*map(quote_identifier, group_by))
    if not sort_columns:
        return grouped.agg(F.count("*").alias("_rows")).select(
            *map(quote_identifier, rows.columns)
        )
    deduplicated = grouped.agg(
        agg_func(F.struct(*map(quoted_col, sort_columns))).alias("_row")
    )
    return deduplicated.selectExpr(
        *(
            (
                quote_identifier(name)
                if name in group_by
                else f"_row.{quote_identifier(name)}"
            )
            for name in rows.columns
        )
    )


def keep_latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = DSS.arrival
) -> DataFrame:
    """Return the last row per key by `order`, which defaults to arrival order."""
    return deduplicate_by_order(
        with_key_hash(rows, key), [KEY_HASH, *key], order, F.max
    ).drop(KEY_HASH)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = DSS.arrival
) -> DataFrame:
    """Return the first row per key by `order`, which defaults to arrival order."""
    return deduplicate_by_order(
        with_key_hash(rows, key), [KEY_HASH, *key], order, F.min
    ).drop(KEY_HASH)


def join_latest_records(
    key: Sequence[str],
    how: str,
    order: Sequence[str] = DSS.arrival,
    **inputs: DataFrame,
) -> DataFrame:
    """Join each input's latest row per key, as a struct named after the input. The join needs no extra shuffle."""
    group_by = [KEY_HASH, *key]

    def aggregate_latest(name: str) -> DataFrame:
        sort_columns = [
            column
            for column in unique_names(order, inputs[name].columns)
            if column not in key
        ]
        return (
            with_key_hash(inputs[name], key)
            .groupBy(*group_by)
            .agg(F.max(F.struct(*sort_columns)).alias(name))
        )

    return reduce(
        lambda left, right: left.join(right, group_by, how),
        map(aggregate_latest, inputs),
    ).drop(KEY_HASH)
