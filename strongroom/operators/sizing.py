"""Size checks for choosing an execution plan. They affect performance and load balancing, never results."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.scratch import materialize

SMALL_INPUT_SETTING = "spark.strongroom.smallInputBytes"
SLICE_ROWS_SETTING = "spark.strongroom.minSliceRows"
BUCKET_BYTES_SETTING = "spark.strongroom.bucketBytes"

_DEFAULT_SETTINGS = {
    SMALL_INPUT_SETTING: 4 << 20,
    SLICE_ROWS_SETTING: 25_000,
    BUCKET_BYTES_SETTING: 256 << 20,
}
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 32_768
_UNKNOWN_BYTES = 2**63 - 1

_materialization_enabled: ContextVar[bool] = ContextVar("may_write", default=False)


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the settings above, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULT_SETTINGS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics, without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough that no key can overload a task."""
    return estimate_input_bytes(df) < get_setting(df.sparkSession, SMALL_INPUT_SETTING)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Return a suitable bucket count for a table built from `df`, or 0 if it is small or its size is unknown."""
    input_bytes = estimate_input_bytes(df)
    num_buckets = input_bytes // get_setting(df.sparkSession, BUCKET_BYTES_SETTING)
    return (
        0
        if num_buckets < _FEWEST_BUCKETS or input_bytes >= _UNKNOWN_BYTES
        else min(num_buckets, _MOST_BUCKETS)
    )


@contextmanager
def allow_materialization() -> Iterator[None]:
    """Allow operators in this block to materialize intermediate results, which snapshots the current data.

    Used by loads and one-off reports. Elsewhere operators stay lazy so that they can be used as views.
    """
    token = _materialization_enabled.set(True)
    try:
        yield
    finally:
        _materialization_enabled.reset(token)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse unless it is small. Has no effect outside `allow_materialization`."""
    return (
        materialize(df) if _materialization_enabled.get() and not is_small(df) else df
    )
