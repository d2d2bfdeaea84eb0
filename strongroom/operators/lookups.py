"""Many-to-one joins: dimension lookups and point-in-time (as-of) lookups."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from strongroom.conventions import DSS, MAX_TIME, ZERO_KEY, SystemColumns
from strongroom.functions.columns import (
    Expression,
    JoinColumns,
    all_of,
    any_of,
    quoted_col,
    normalize_join_columns,
    to_column,
    union_all,
    unique_names,
)
from strongroom.functions.times import timestamp
from strongroom.operators.series import Series, running_max
from strongroom.operators.sizing import is_small, materialize_if_large


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinColumns,
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the lookup table's non-key columns to matching rows using a skew-tolerant join. See `build_join_conditions`."""
    join_keys = normalize_join_columns(on)
    aliases = {
        name: f"_lookup_{position}" for position, name in enumerate(join_keys.values())
    }
    conditions = build_join_conditions(
        rows,
        lookup_df,
        join_keys,
        quoted_col,
        lambda name: F.col(aliases[name]),
        spread_by,
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), all_of(conditions), how
    ).drop(*aliases.values())


def build_join_conditions(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, str],
    left_col: Callable[[str], Column],
    right_col: Callable[[str], Column],
    spread_by: Sequence[str] = (),
) -> list[Column]:
    """Build equi-join conditions, resolving column names with `left_col` and `right_col`.

    Spark broadcasts the lookup table if it turns out to be small. Otherwise adaptive query execution splits
    skewed partitions, but only when both sides of the join come directly from a shuffle.
    Also joining on a hash of the key forces that shuffle, even if the table was just grouped by the key.
    Rows with a null join key never match, so they are salted by `spread_by` to distribute them across tasks.
    """
    conditions = [
        left_col(left_name) == right_col(right_name)
        for left_name, right_name in join_keys.items()
    ]
    if not join_keys or not have_same_types(rows, lookup_df, join_keys):
        return conditions
    left_hash = F.xxhash64(*map(left_col, join_keys))
    if spread_by:
        has_null_key = any_of(left_col(name).isNull() for name in join_keys)
        left_hash = F.when(
            has_null_key, F.xxhash64(*map(left_col, spread_by))
        ).otherwise(left_hash)
    return [left_hash == F.xxhash64(*map(right_col, join_keys.values())), *conditions]


def have_same_types(rows: DataFrame, lookup_df: DataFrame, on: JoinColumns) -> bool:
    """Return whether the join columns have the same types on both sides, so no cast is needed."""
    return all(
        rows.schema[left].dataType == lookup_df.schema[right].dataType
        for left, right in normalize_join_columns(on).items()
    )


def dimension_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: JoinColumns,
    key: str,
    column: str | None = None,
    zero_key: int = ZERO_KEY,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add the dimension's surrogate `key` (aliased to `column` for a role-playing dimension) and `attributes`.

    Unmatched rows get the zero key and null attributes. A row matching several members appears once per match.
    """
    members = dimension.select(
        *normalize_join_columns(on).values(),
        F.struct(*unique_names([key], attributes)).alias("_member"),
    )
    joined = lookup(rows, members, on, spread_by=_plain_columns(rows))
    member = F.col("_member")
    new_columns = {
        column or key: F.coalesce(member[key], F.lit(zero_key)),
        **{name: member[name] for name in attributes},
    }
    return joined.withColumns(new_columns).drop("_member")


def _plain_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]


@dataclass(frozen=True)
class Timeline:
    """Rows that take effect at the time `since`. Among those already effective, the last by `rank` applies."""

    rows: DataFrame
    since: Expression
    rank: Sequence[str]
    values: Sequence[str]


def as_of_lookup(
    rows: DataFrame, on: JoinColumns, at: str, **timelines: Timeline
) -> DataFrame:
    """Add one struct column per timeline with the entry effective at the time `at`, or null if there is none.

    A join would pair each row with every earlier entry for its key. Instead, rows and entries are sorted
    into one series and the effective entry is forward-filled, so the work is linear in both inputs.
    """
    join_keys = normalize_join_columns(on)
    parts = [rows.withColumns({"_at": F.col(at), "_is_row": F.lit(True)})]
    for name, timeline in timelines.items():
        entries = timeline.rows.select(
            *(
                F.col(right_name).alias(left_name)
                for left_name, right_name in join_keys.items()
            ),
            to_column(timeline.since).alias("_at"),
            F.lit(False).alias("_is_row"),
            F.struct(*unique_names(timeline.rank, timeline.values)).alias(name),
        )
        parts.append(entries.dropna(subset=[*join_keys, "_at"]))
    combined = union_all(parts, fill_missing=True)
    order = ["_at", "_is_row"]
    if not is_small(combined):
        # A row hash as tiebreaker lets rows with the same key and time be split across slices.
        # Materialize so that skew detection does not recompute the inputs.
        tiebreaker = F.xxhash64(*map(quoted_col, _plain_columns(rows)))
        combined = materialize_if_large(combined.withColumn("_tie", tiebreaker))
        order = [*order, "_tie"]
    series = Series.of(combined, list(join_keys), order).annotate(
        **{name: running_max(F.col(name)) for name in timelines}
    )
    return series.rows.where("_is_row").select(*rows.columns, *timelines)


def range_lookup(
    rows: DataFrame,
    versions: DataFrame,
    on: JoinColumns,
    at: str,
    key: str,
    column: str | None = None,
    attributes: Sequence[str] = (),
    zero_key: int = ZERO_KEY,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Add the `key` and `attributes` of the version whose validity interval contains the time `at`.

    Unmatched rows get the zero key and null attributes. Rows are never duplicated:
    if versions overlap, the one with the latest end time is used.
    """
    timeline = Timeline(
        versions,
        names.start_time,
        [names.end_time, names.start_time],
        [key, *attributes],
    )
    joined = as_of_lookup(rows, on, at, _version=timeline)
    end_time = F.col("_version")[names.end_time]
    version = F.when(
        (end_time >= F.col(at)) | (end_time == timestamp(MAX_TIME)), F.col("_version")
    )
    new_columns = {
        column or key: F.coalesce(version[key], F.lit(zero_key)),
        **{name: version[name] for name in attributes},
    }
    return joined.withColumns(new_columns).drop("_version")
