"""Source profiling before a load. Each job is a single scan that shuffles only counts and sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.hashing import concat_key
from strongroom.functions.times import seconds_between

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch with n counters has an error of at most 3.5 / n of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
# A single task merges each group's sketches, so cap the number of tasks that produce them.
_MAX_SKETCHES = 10_000


def estimate_key_counts(
    df: DataFrame, keys: Mapping[str, Sequence[str]], names: SystemColumns = DSS
) -> DataFrame:
    """Return row counts and estimated daily and cumulative distinct keys per named key (`hub`) and `load_date`."""
    sketches = (
        F.struct(
            F.lit(hub).alias("hub"),
            F.hll_sketch_agg(F.xxhash64(*key), _HLL_BITS).alias("_sketch"),
        )
        for hub, key in keys.items()
    )
    with_load_date = df.withColumn(
        "load_date", F.col(names.load_time).cast("date")
    ).coalesce(_MAX_SKETCHES)
    daily_stats = with_load_date.groupBy("load_date").agg(
        F.count("*").alias("row_count"), F.array(*sketches).alias("_sketches")
    )
    # Each window partition holds one sketch per day, regardless of the input row count.
    cumulative_window = (
        Window.partitionBy("hub")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    per_hub = daily_stats.select("load_date", "row_count", F.inline("_sketches"))
    return per_hub.withColumn(
        "_total", F.hll_union_agg("_sketch").over(cumulative_window)
    ).select(
        "hub",
        "load_date",
        "row_count",
        _estimate_distinct_count("_sketch").alias("day_keys"),
        _estimate_distinct_count("_total").alias("total_keys"),
    )


def _estimate_distinct_count(sketch: str) -> Column:
    """Estimate an HLL sketch's cardinality. The self-union removes an unmerged sketch's dependence on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def find_hot_keys(df: DataFrame, key: Sequence[str], share: float = 0.01) -> DataFrame:
    """Return the most frequent normalized keys as `business_key`, `estimated_rows` and `table_rows`.

    Reports every key with at least `share` of the rows and none with less than `share / 2`. The estimation
    error is at most `share / 4` of the total row count. These bounds are guaranteed, not probabilistic.
    """
    max_error = share / 4
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    num_candidates = math.ceil(2 / share)
    keys = df.select(concat_key(df, key).alias("_key")).coalesce(_MAX_SKETCHES)
    summary = keys.selectExpr(
        f"approx_top_k(_key, {num_candidates}, {num_counters}) AS _top",
        "count(*) AS table_rows",
    )
    top_keys = summary.select(F.inline("_top"), "table_rows")
    hot_keys = top_keys.where(
        F.col("count") >= (share - max_error) * F.col("table_rows")
    )
    return hot_keys.select(
        F.col("item").alias("business_key"),
        F.col("count").alias("estimated_rows"),
        "table_rows",
    )


def compute_load_delay_percentiles(
    df: DataFrame,
    event_time: str,
    percentiles: Sequence[int] = (50, 90, 99),
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return event-to-load delay in seconds per record source: approximate percentiles (`p50`) and the exact maximum."""
    delay = seconds_between(F.col(event_time), F.col(names.load_time))
    delays = df.where(F.col(event_time).isNotNull()).select(
        names.record_source, delay.alias("_delay")
    )
    delay_stats = (
        delays.coalesce(_MAX_SKETCHES)
        .groupBy(names.record_source)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                "_delay", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
            ).alias("_values"),
            F.max("_delay").alias("max_delay"),
        )
    )
    percentile_columns = (
        F.col("_values")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    )
    return delay_stats.select(
        names.record_source, "row_count", *percentile_columns, "max_delay"
    )


def compute_source_freshness(df: DataFrame, names: SystemColumns = DSS) -> DataFrame:
    """Return `batch_count`, `row_count`, `high_water_mark` and `last_batch_rows` for each record source."""
    batches = df.groupBy(names.record_source, names.load_time).agg(
        F.count("*").alias("_rows")
    )
    return batches.groupBy(names.record_source).agg(
        F.count("*").alias("batch_count"),
        F.sum("_rows").alias("row_count"),
        F.max(names.load_time).alias("high_water_mark"),
        F.max_by("_rows", names.load_time).alias("last_batch_rows"),
    )
