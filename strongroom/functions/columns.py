"""Helpers for column name lists and SQL expression strings."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import fields
from functools import reduce
from operator import and_, or_
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str
Columns = Sequence[Expression] | Mapping[str, Expression]
JoinColumns = Sequence[str] | Mapping[str, str]


def normalize_join_columns(on: JoinColumns) -> dict[str, str]:
    """Return join keys as {left name: right name}. A list means both sides use the same names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def to_column(value: Expression) -> Column:
    """Convert a column name or Spark SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def to_columns(columns: Columns) -> list[Column]:
    """Build Columns from a list of names and `expression AS name` strings, or a name-to-expression mapping."""
    if isinstance(columns, Mapping):
        return [to_column(expr).alias(name) for name, expr in columns.items()]
    return [to_column(expr) for expr in columns]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def unique_names(*groups: Iterable[str]) -> list[str]:
    """Flatten and deduplicate groups of names, preserving order."""
    return list(dict.fromkeys(name for group in groups for name in group))


def validate_column_lists(definition) -> None:
    """Raise TypeError if a dataclass's column list field is a string, which would be iterated by character."""
    for field in fields(definition):
        value = getattr(definition, field.name)
        if isinstance(value, str) and Sequence[str] in (
            field.type,
            *get_args(field.type),
        ):
            raise TypeError(
                f"{field.name} takes a list of columns, such as [{value!r}]"
            )


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`."""
    return [name for name in names if name in df.columns]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(or_, conditions, F.lit(False))


def differs_from(struct_col: str, columns: Iterable[str]) -> Column:
    """Check whether any of `columns` differs from the same field in `struct_col`, using null-safe equality."""
    return any_of(~F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in columns)


def required(value: Column, name: str) -> Column:
    """Return the value, failing the job if it is null."""
    return F.coalesce(value, F.raise_error(F.lit(f"column {name} must not be null")))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
