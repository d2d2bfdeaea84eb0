"""Test helpers for building small DataFrames, inspecting query plans and comparing results."""

import contextlib
import io
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom import LoadPattern
from strongroom.operators.sizing import SLICE_ROWS_SETTING, SMALL_INPUT_SETTING
from strongroom.shop.landing import SCHEMAS

ARRIVAL_DDL = "dss_load_datetime timestamp_ntz, dss_sequence_no bigint"
LINEAGE_DDL = f"{ARRIVAL_DDL}, dss_record_source string"


def day(day_of_year: int) -> datetime:
    """Return midnight on the given day of 2024, counting from 1."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.selectExpr(*(columns or ["*"])).collect()
    return Counter(map(tuple, rows))


def load_batches(pattern: LoadPattern, *batches: DataFrame) -> DataFrame:
    """Load the batches sequentially, the n-th at `day(100 + n)`, and return the resulting table."""
    stored_df = None
    for batch_number, staged_df in enumerate(batches, start=1):
        updated_df = pattern.changes(
            stored_df, staged_df, day(100 + batch_number)
        ).applied_to(stored_df)
        stored_df = staged_df.sparkSession.createDataFrame(
            updated_df.toArrow(), updated_df.schema
        )
    return stored_df


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_tree(df: DataFrame) -> str:
    """Return only the operator tree at the top of the `get_physical_plan` output."""
    return get_physical_plan(df).split("\n\n")[0].split("== Initial Plan ==")[0]


def get_executed_nodes(df: DataFrame, name_prefix: str) -> list:
    """Execute the query and return the plan nodes whose name starts with `name_prefix`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_nodes(df, "Exchange")
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Execute the query and return the names of all shuffled columns."""
    return {
        name
        for node in get_executed_nodes(df, "Exchange")
        for name in node.schema().fieldNames()
    }


def create_slicing_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats every input as large and splits hot keys into slices of a few rows."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set(SLICE_ROWS_SETTING, "2")
    return session


def create_landing_database(landing_dir: Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each landing table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{landing_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(
    result: pa.Table, query: str, landing_dir: Path, open_columns: tuple[str, ...] = ()
) -> None:
    """Assert that `result` matches the output of `query`, ignoring `open_columns`, whose values are unspecified."""
    expected = create_landing_database(landing_dir).sql(query)
    assert [
        name for name in result.column_names if name not in open_columns
    ] == expected.columns
    assert Counter(
        zip(*(result[name].to_pylist() for name in expected.columns))
    ) == Counter(expected.fetchall())
