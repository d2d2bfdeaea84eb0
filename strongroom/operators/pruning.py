"""Pruning of stored rows that are irrelevant to a load. Pruning never changes the load's result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import (
    JoinColumns,
    all_of,
    quoted_col,
    normalize_join_columns,
)
from strongroom.operators.picking import keep_first_per_key
from strongroom.operators.sizing import fits_broadcast, is_small, materialize_if_large


def prune_by_keys(
    df: DataFrame, filter_df: DataFrame, key: JoinColumns, broadcast_only: bool = False
) -> DataFrame:
    """Semi-join `df` to the keys in `filter_df`. A small `df` is not worth the join and is returned unchanged.

    `df` is not shuffled if it is bucketed by the key, or if Spark can broadcast the keys.
    With `broadcast_only`, it is returned unchanged unless the keys fit the broadcast threshold.
    """
    if is_small(df):
        return df
    join_keys = normalize_join_columns(key)
    keys_df = (
        filter_df.select(*map(quoted_col, join_keys))
        .toDF(*(f"_wanted_{n}" for n in range(len(join_keys))))
        .distinct()
    )
    if broadcast_only and not fits_broadcast(keys_df):
        return df
    join_condition = all_of(
        quoted_col(name) == F.col(alias)
        for name, alias in zip(join_keys.values(), keys_df.columns)
    )
    return df.join(keys_df, join_condition, "left_semi")


def prune_by_time_range(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    time_column: str,
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """Return the stored rows that could tie with or immediately precede an incoming row with the same key.

    Keeps rows within the incoming time range, plus the latest earlier row per key (the first by `tie_order`
    on a tie). Each task partially aggregates its share of the history to that row before the shuffle.
    """
    if is_small(stored):
        return stored
    row_time = quoted_col(time_column)
    min_time, max_time = (
        incoming.agg(agg_func(row_time)).scalar() for agg_func in (F.min, F.max)
    )
    preceding = keep_first_per_key(
        stored.where(row_time < min_time).withColumn("_age", min_time - row_time),
        key,
        ["_age", *tie_order],
    )
    parts = [
        stored.where(row_time.isNull() | row_time.between(min_time, max_time)),
        preceding.drop("_age"),
    ]
    pruned = [prune_by_keys(part, incoming, key) for part in parts]
    # Driving keys can be null. Null keys never match in a join, but they do form a window partition.
    has_non_null_key = all_of(quoted_col(name).isNotNull() for name in key)
    null_key_rows = stored.where(~has_non_null_key)
    return materialize_if_large(
        pruned[0].unionByName(pruned[1]).unionByName(null_key_rows)
    )
