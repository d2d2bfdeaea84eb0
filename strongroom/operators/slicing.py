"""Skew handling: detect keys that are too large for one task and split their rows into ordered slices.

Sampling only determines the slice boundaries. Any boundaries give the same result, and every row is processed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strongroom.functions.columns import all_of
from strongroom.operators.sizing import (
    SLICE_ROWS_SETTING,
    is_small,
    get_setting,
    get_shuffle_partitions,
)

HOT_KEY = "_hot_key"
SLICE = "_slice"

_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8
_SAMPLE_SEED = 1
# Caps the boundaries collected to the driver, which also limits everything broadcast per hot key or slice.
_MAX_SLICE_BOUNDARIES = 100_000


@dataclass(frozen=True)
class Skew:
    """Indicates that a hot key was detected and holds the target number of rows per slice."""

    slice_rows: int


def measure_skew(df: DataFrame, key: Sequence[str]) -> Skew | None:
    """Check for a hot key: one that would more than double its task's size and fill at least two slices.

    This costs one scan of the key columns. Small inputs are not scanned.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    min_slice_rows = get_setting(spark, SLICE_ROWS_SETTING)
    rate = _sampling_rate(min_slice_rows)
    sample_counts = (
        df.select(*key)
        .sample(rate, seed=_SAMPLE_SEED)
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
    )
    total_rows, max_key_rows = (
        (count or 0) / rate
        for count in sample_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    num_partitions = get_shuffle_partitions(spark)
    slice_rows = max(
        min_slice_rows,
        int(
            total_rows
            / min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICE_BOUNDARIES // 2)
        ),
    )
    return (
        Skew(slice_rows)
        if max_key_rows > max(total_rows / num_partitions, 2 * slice_rows)
        else None
    )


def with_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[str], skew: Skew
) -> DataFrame:
    """Add IDs for hot keys (`HOT_KEY`) and their slices (`SLICE`, which is unique and increases with `order`).

    Both are null for all other keys. Returns `df` unchanged if no key needs splitting.
    """
    boundaries = _compute_slice_boundaries(df, key, order, skew.slice_rows)
    collected = boundaries.limit(_MAX_SLICE_BOUNDARIES).toArrow()
    if not collected.num_rows:
        return df
    numbered = collected.append_column(
        "_cut_no", pa.array(range(collected.num_rows), pa.int64())
    )
    schema = StructType([*boundaries.schema, StructField("_cut_no", LongType())])
    with_boundaries = _attach_slice_boundaries(
        df, df.sparkSession.createDataFrame(numbered, schema), key, order
    )
    slice_id = F.shiftleft(HOT_KEY, 32) + _search_slice_boundaries(
        F.col("_cuts"), F.struct(*order), collected.num_rows
    )
    return with_boundaries.select(*df.columns, HOT_KEY, slice_id.alias(SLICE))


def _attach_slice_boundaries(
    df: DataFrame, boundaries: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the hot key ID and sorted slice boundaries (`_cuts`) to each row of a hot key."""
    aggregates = {
        "_cuts": F.sort_array(F.collect_list(F.struct(*order))),
        HOT_KEY: F.min("_cut_no"),
    }
    if not key:
        return df.withColumns(
            {name: boundaries.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    aliases = {name: f"_key_part_{position}" for position, name in enumerate(key)}
    hot_keys = boundaries.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return df.join(
        F.broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
    )


def _search_slice_boundaries(
    boundaries: Column, sort_key: Column, max_boundaries: int
) -> Column:
    """Count the sorted boundaries at or before `sort_key` using a bitwise binary search."""
    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(max_boundaries.bit_length()))]),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )


def _sampling_rate(slice_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / slice_rows)


def _compute_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str], slice_rows: int
) -> DataFrame:
    """Compute evenly spaced boundaries within each hot key from a sample of a few dozen rows per slice."""
    spacing = min(_SAMPLES_PER_SLICE, slice_rows)
    # Sample by hashing the order columns: unlike sample(), this is a filter Spark can push down to the scan.
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*order), 11) / float(1 << 53)
    sample = (
        df.select(*key, *order)
        .where(hash_fraction < _sampling_rate(slice_rows))
        .distinct()
    )
    key_window = Window.partitionBy(*key)
    ranked = sample.withColumns(
        {
            "_rank": F.row_number().over(key_window.orderBy(*order)),
            "_size": F.count("*").over(key_window),
        }
    )
    is_boundary = (F.col("_size") > 2 * spacing) & (F.col("_rank") % spacing == 0)
    return ranked.where(is_boundary).select(*key, *order)
