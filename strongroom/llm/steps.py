"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.columns import all_of, quoted_col
from strongroom.operators.sizing import estimate_input_bytes, get_shuffle_partitions
from strongroom.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`. Every corpus operator normalizes its input this way.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the greatest by text
    is kept, with the other columns as a tiebreaker. The ids are checked first, so no text is shuffled when
    there are no duplicates.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if not docs_with_id.groupBy("doc_id").count().where("count > 1").count():
        return docs_with_id
    row = F.struct(*map(quoted_col, docs.columns))
    sort_key = F.struct("text", F.to_json(row))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(F.max_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition an input that is too small to be read in parallel, ahead of expensive per-row work."""
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and input_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id, with null texts replaced by empty strings."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), text))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those whose id is in `excluded_docs`, preserving all columns."""
    remaining_docs = deduplicate_by_doc_id(docs).join(
        excluded_docs.select("doc_id"), "doc_id", "left_anti"
    )
    return remaining_docs.select(*map(quoted_col, docs.columns))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and delete its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Add each group's columns to its rows with a skew-aware inner join. Rows without a group are dropped.

    `groups` has one row per join key, with the group's row count in `size_column`. The join is null-safe. Hot keys,
    whose rows would fill over a quarter of a shuffle partition, use a broadcast join so those rows are not shuffled.
    There are at most four hot keys per partition. Both inputs are read twice and should be materialized.
    """
    total_rows = groups.agg(F.sum(size_column)).first()[0] or 0
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    is_hot = F.col(size_column) > total_rows / (
        4 * get_shuffle_partitions(df.sparkSession)
    )
    hot_groups = F.broadcast(groups.where(is_hot).withColumnsRenamed(key_aliases))
    non_skewed_df = df.join(hot_groups, join_condition, "left_anti").join(
        groups.where(~is_hot).withColumnsRenamed(key_aliases), join_condition
    )
    return (
        df.join(hot_groups, join_condition)
        .unionByName(non_skewed_df)
        .drop(*key_aliases.values())
    )
