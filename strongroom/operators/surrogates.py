"""Consecutive surrogate keys without a global sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.sizing import materialize_if_large, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 16_384


def assign_surrogate_keys(
    df: DataFrame, column: str, business_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Fill nulls in `column` with consecutive surrogate keys starting at `after + 1`.

    Rows are hash-bucketed by their business key, which must be unique, and numbered within each bucket.
    Only the bucket sizes are collected to the driver. Keys do not depend on how the input is
    partitioned, so a retried task assigns the same keys.
    """
    df = materialize_if_large(df)
    num_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*business_key), F.lit(num_buckets)).cast("int")
    )
    bucket_sizes = dict(
        bucketed_df.where(F.col(column).isNull()).groupBy("_bucket").count().collect()
    )
    if not bucket_sizes:
        return df
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets - 1)),
        initial=after,
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[F.col("_bucket")]
    bucket_window = Window.partitionBy("_bucket").orderBy(
        F.asc_nulls_first(column), *business_key
    )
    return bucketed_df.withColumn(
        column, F.coalesce(column, offset + F.row_number().over(bucket_window))
    ).drop("_bucket")
