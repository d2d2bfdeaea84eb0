"""Catalog helpers for exposing DataFrames to SQL and for bucketed I/O, which Spark supports only through tables."""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from strongroom.functions.columns import quoted_col, quote_identifier
from strongroom.sources.folders import Folder


def as_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as a temporary view and return a DataFrame that reads from it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def append_to_table(
    rows: DataFrame, name: str, bucket_by: Sequence[str] = (), buckets: int = 256
) -> None:
    """Append rows to a catalog table by column name, creating the table if it does not exist.

    A table bucketed by its hash key can be joined on that key without being shuffled.
    """
    (
        _create_bucketed_writer(rows, bucket_by, buckets) if bucket_by else rows.write
    ).saveAsTable(name, mode="append")


def write_bucketed(
    rows: DataFrame,
    folder: Folder,
    bucket_by: Sequence[str],
    buckets: int,
    **options: str,
) -> None:
    """Write bucketed Parquet files to a new folder via an external table, then drop the table and keep the files."""
    table_name = f"strongroom_write_{uuid.uuid4().hex}"
    _create_bucketed_writer(rows, bucket_by, buckets).saveAsTable(
        table_name, "parquet", path=folder.full_path, **options
    )
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    folder: Folder,
    schema: StructType,
    partition_columns: Sequence[str],
    bucket_by: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a partitioned folder of bucketed files through an external table named after a hash of its DDL."""
    columns_ddl = ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    location = folder.full_path.replace("\\", "\\\\").replace("'", "\\'")
    table_ddl = (
        f"({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(partition_columns)}) "
        f"CLUSTERED BY ({', '.join(map(quote_identifier, bucket_by))}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    table_name = (
        f"strongroom_read_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
    )
    folder.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    folder.spark.catalog.recoverPartitions(table_name)
    return folder.spark.table(table_name)


def _create_bucketed_writer(
    rows: DataFrame, bucket_by: Sequence[str], buckets: int
) -> DataFrameWriter:
    """Create a writer with one task per bucket, so each bucket gets one file per write instead of one per task."""
    repartitioned_df = rows.repartition(buckets, *map(quoted_col, bucket_by))
    return repartitioned_df.write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
