"""Join an additional source to a table using an equi-join, a range join, or both."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.columns import (
    Columns,
    Expression,
    JoinColumns,
    all_of,
    normalize_join_columns,
    to_column,
    to_columns,
    existing_columns,
    quote_identifier,
)
from strongroom.operators.lookups import build_join_conditions

OWN_ALIAS = "this"

_RIGHT_PRESERVING_JOINS = ("right", "full")
_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_RIGHT_PRESERVING_JOINS, *_FILTERING_JOINS)


@dataclass(frozen=True)
class Between:
    """Range join condition: the left `value` must be between the right `start` and `end`, inclusive.

    A null end is unbounded. A null value or start never matches. The range is split into `buckets` at approximate
    quantiles of `start`, and each interval is replicated to every bucket it overlaps, so rows are only compared within a bucket.
    """

    value: Expression
    start: Expression
    end: Expression
    buckets: int = 64


@dataclass(frozen=True)
class Join:
    """Specification of a join to a named source (the right side). A row with multiple matches appears once per match.

    Attributes:
        on: The equi-join keys. After a right or full join, they are coalesced from both sides.
        columns: The columns to add, mapped from the right side. They replace left columns of the same name.
        between: An optional range join condition.
        condition: An additional join predicate, which can reference `this.column` and `<source>.column`.
        newest_load_time: Whether to use the later load time of the two sides. By default the left load time
            is kept, so that updates to the right side do not pull old rows into the next incremental load.
    """

    source: str
    on: JoinColumns = ()
    columns: Columns = ()
    how: str = "left"
    between: Between | None = None
    condition: Expression | None = None
    newest_load_time: bool = False

    def __post_init__(self):
        if self.how not in _JOIN_TYPES:
            raise ValueError(
                f"the join with {self.source} must be one of {_JOIN_TYPES}, not {self.how!r}"
            )
        if isinstance(self.on, Expression):
            raise TypeError(
                f"the join with {self.source} takes columns as `on`; put SQL into `condition`"
            )
        if not self.on and (
            self.between is None or self.how in _RIGHT_PRESERVING_JOINS
        ):
            raise ValueError(
                f"the join with {self.source} would compare all pairs of rows; it needs equal columns"
            )

    @property
    def keeps_load_time(self) -> bool:
        """Whether joined rows always keep the left side's load time."""
        return not self.newest_load_time and self.how not in _RIGHT_PRESERVING_JOINS


def join_source(
    left_df: DataFrame, right_df: DataFrame, join: Join, names: SystemColumns = DSS
) -> DataFrame:
    """Join `right_df` to `left_df`. Right-only rows take their load time, sequence number and record source from `right_df`."""
    join_keys = normalize_join_columns(join.on)
    left_cols = left_df.columns
    added_cols = right_df.select(*to_columns(join.columns)).columns
    if added_cols:
        right_df = right_df.withColumn("_added", F.struct(*to_columns(join.columns)))

    def left_col(name: str) -> Column:
        return F.col(f"{OWN_ALIAS}.{quote_identifier(name)}")

    def right_col(name: str) -> Column:
        return F.col(f"{quote_identifier(join.source)}.{quote_identifier(name)}")

    conditions = build_join_conditions(
        left_df,
        right_df,
        join_keys,
        left_col,
        right_col,
        existing_columns(left_df, names.arrival),
    )
    if join.between:
        num_buckets = 1 if join.how in _RIGHT_PRESERVING_JOINS else join.between.buckets
        left_df, right_df = _assign_range_buckets(
            left_df, right_df, join.between, num_buckets
        )
        is_in_range = (left_col("_value") >= right_col("_start")) & (
            right_col("_end").isNull() | (left_col("_value") <= right_col("_end"))
        )
        conditions += [left_col("_bucket") == right_col("_bucket"), is_in_range]
    if join.condition is not None:
        conditions.append(to_column(join.condition))
    joined_df = left_df.alias(OWN_ALIAS).join(
        right_df.alias(join.source), all_of(conditions), join.how
    )

    output_exprs = {name: left_col(name) for name in left_cols}
    if join.how not in _FILTERING_JOINS:
        lineage_cols = existing_columns(
            right_df, existing_columns(left_df, names.lineage)
        )
        if join.how in _RIGHT_PRESERVING_JOINS:
            coalesce_cols = normalize_join_columns(lineage_cols) | join_keys
            output_exprs |= {
                name: F.coalesce(left_col(name), right_col(right_name))
                for name, right_name in coalesce_cols.items()
            }
        if join.newest_load_time and names.load_time in lineage_cols:
            output_exprs[names.load_time] = F.greatest(
                left_col(names.load_time), right_col(names.load_time)
            )
        output_exprs |= {name: right_col("_added")[name] for name in added_cols}
    return joined_df.select(*(expr.alias(name) for name, expr in output_exprs.items()))


def _assign_range_buckets(
    left_df: DataFrame, right_df: DataFrame, between: Between, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row a `_bucket` and explode intervals to one row per bucket. Boundaries do not affect the join result."""
    intervals_df = right_df.withColumns(
        {"_start": to_column(between.start), "_end": to_column(between.end)}
    )
    quantiles = F.percentile_approx(
        "_start", [i / num_buckets for i in range(1, num_buckets)]
    )
    boundary_values = (
        intervals_df.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0]
        if num_buckets > 1
        else None
    )
    boundaries = F.lit(boundary_values or []).cast(
        f"array<{intervals_df.schema['_start'].dataType.simpleString()}>"
    )

    def get_bucket_index(name: str) -> Column:
        return F.size(
            F.filter(
                boundaries,
                lambda boundary: F.col(name).isNull() | (boundary <= F.col(name)),
            )
        )

    overlapping_buckets = F.sequence(
        get_bucket_index("_start"),
        F.greatest(get_bucket_index("_start"), get_bucket_index("_end")),
    )
    bucketed_df = left_df.withColumn("_value", to_column(between.value)).withColumn(
        "_bucket", get_bucket_index("_value")
    )
    return bucketed_df, intervals_df.withColumn(
        "_bucket", F.explode(overlapping_buckets)
    )
