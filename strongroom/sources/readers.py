"""Read source data from tables, views or files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_source(
    spark: SparkSession,
    source: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table (`database.table`), a view, or a file or folder (any `source` containing a slash).

    An explicit `schema` sets the columns and their types, bypassing schema inference.
    `file_format` and `options` are passed to Spark's file reader.
    """
    reader = spark.read.options(**options)
    if "/" in source:
        return reader.load(source, format=file_format, schema=schema)
    df = reader.table(source)
    if schema is None:
        return df
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*(df[field.name].cast(field.dataType) for field in fields))
