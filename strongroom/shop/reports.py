"""Format job results for display and for tools that do not support binary values or extreme timestamps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from strongroom.conventions import DSS
from strongroom.functions.columns import union_all
from strongroom.functions.times import format_timestamp
from strongroom.operators.hubs import HubLinkBase
from strongroom.operators.satellites import Satellite
from strongroom.plans.warehouse import Warehouse

LINEAGE_COLUMNS = (DSS.load_time, DSS.record_source)
AUDIT_COLUMNS = (DSS.create_time, DSS.update_time)
SYSTEM_INTERVAL_COLUMNS = (DSS.start_time, DSS.end_time)
VERSION_COLUMNS = (*SYSTEM_INTERVAL_COLUMNS, DSS.current_flag, DSS.version)
BUSINESS_INTERVAL_COLUMNS = (DSS.effectivity_time, DSS.expiry_time)


def report(
    df: DataFrame, *columns: str | Column, as_text: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns, formatting binary columns as hex and the timestamps in `as_text` as strings.

    Use `as_text` for timestamps that can fall in year 1 or 9999, which tools such as pandas cannot represent.
    """
    selected_df = df.select(*columns)
    formatted_columns = {
        field.name: F.hex(field.name)
        for field in selected_df.schema
        if isinstance(field.dataType, BinaryType)
    }
    formatted_columns |= {name: format_timestamp(F.col(name)) for name in as_text}
    return (
        selected_df.withColumns(formatted_columns) if formatted_columns else selected_df
    )


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a label column that identifies which one each row came from."""
    return union_all(
        (
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ),
        fill_missing=True,
    )


def union_vault_tables(
    warehouse: Warehouse, vault_tables: Mapping[str, HubLinkBase | Satellite]
) -> DataFrame:
    """Union the given vault tables, adding each table's name as `target` and its hash key as `hash_key`."""
    dfs_by_table = {
        name: warehouse.read(name).withColumn("hash_key", F.col(table.key[0]))
        for name, table in vault_tables.items()
    }
    return union_with_label("target", dfs_by_table)
