"""Change sets and change detection for table loads.

A load pattern is a pure function of the target table and the staged rows. It returns only the changed rows,
so write cost scales with the size of the delta rather than the size of the table.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import (
    ACTION,
    CLOSE,
    DELETE,
    DSS,
    INSERT,
    UPDATE,
    SystemColumns,
)
from strongroom.functions.columns import (
    all_of,
    validate_column_lists,
    differs_from,
    existing_columns,
    required,
    unique_names,
)
from strongroom.functions.times import timestamp
from strongroom.operators.picking import (
    KEY_HASH,
    MinMaxFunction,
    join_latest_records,
    keep_latest,
    deduplicate_by_order,
    with_key_hash,
)
from strongroom.operators.pruning import prune_by_keys
from strongroom.operators.staging import get_source_audit_columns
from strongroom.sources.tables import Layout

COUNTED_ACTIONS = {
    "inserted": INSERT,
    "updated": UPDATE,
    "closed": CLOSE,
    "deleted": DELETE,
}

STORED = "_stored"


@dataclass(frozen=True)
class Changes:
    """A change set: rows tagged with an `ACTION`, plus the write mode.

    `append` adds the rows and `replace` overwrites the table. In a `merge`, every action except
    insert removes the target row with the same `key`, and every action except delete adds its row.
    `tallies` are conditions counted during the write, which extend or override the per-action counts.
    `skipped` holds source rows that arrived too late to load. `layout` applies only when creating the table.
    """

    rows: DataFrame
    mode: Literal["append", "replace", "merge"]
    key: Sequence[str] = ()
    tallies: Mapping[str, Column] = field(default_factory=dict)
    skipped: DataFrame | None = None
    layout: Layout = Layout()

    @classmethod
    def appending(
        cls, df: DataFrame, tallies: Mapping[str, Column] | None = None
    ) -> "Changes":
        """Create a change set that appends `df` without modifying existing rows."""
        return cls(
            df.withColumn(ACTION, F.lit(INSERT)), "append", tallies=tallies or {}
        )

    @classmethod
    def replacing(
        cls, df: DataFrame, tallies: Mapping[str, Column] | None = None
    ) -> "Changes":
        """Create a change set that overwrites the table with `df`."""
        return cls(
            df.withColumn(ACTION, F.lit(INSERT)), "replace", tallies=tallies or {}
        )

    def counts(self) -> list[Column]:
        """Return aggregate expressions that compute the load metrics over `rows`."""
        conditions = {
            name: F.col(ACTION) == action for name, action in COUNTED_ACTIONS.items()
        }
        return [
            F.count_if(condition).alias(name)
            for name, condition in {**conditions, **self.tallies}.items()
        ]

    def applied_to(self, target_df: DataFrame | None) -> DataFrame:
        """Return the target table with the changes applied, without writing anything."""
        added_df = self.rows.where(F.col(ACTION) != DELETE).drop(ACTION)
        if target_df is None or self.mode == "replace":
            return added_df
        if self.mode == "merge":
            target_df = filter_new_rows(
                target_df, self.rows.where(F.col(ACTION) != INSERT), self.key
            )
        return target_df.unionByName(added_df)


@dataclass(frozen=True, kw_only=True)
class LoadPattern(ABC):
    """Base class for strategies that load staged rows into a table. Its fields assign roles to columns.

    Inserted rows keep the create and update times mapped from the source, defaulting to the load time.
    Modifying an existing row sets its update time to the load time.
    """

    names: SystemColumns = DSS

    def __post_init__(self):
        validate_column_lists(self)

    @abstractmethod
    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        """Compute the change set for a load at time `now`. `target_df` is None on the initial load."""

    @property
    def layout(self) -> Layout:
        """The preferred table layout, based on the columns a load uses to look up existing rows."""
        return Layout()

    def view(self, staged_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Return the result of an initial load of `staged_df` without materializing the table."""
        return self.changes(None, staged_df, now).applied_to(None)

    def _stamps(
        self, target_df: DataFrame | None, staged_df: DataFrame, *required_columns: str
    ) -> tuple[list[str], list[str]]:
        """Return the table's audit columns and the subset that is mapped from the source."""
        mapped_columns = get_source_audit_columns(staged_df, self.names)
        candidate_columns = unique_names(
            required_columns, mapped_columns if target_df is None else target_df.columns
        )
        audit_columns = [
            name for name in self.names.stamps if name in candidate_columns
        ]
        return audit_columns, [name for name in audit_columns if name in mapped_columns]

    def _stamp_updates(self, df: DataFrame, now: datetime | None) -> DataFrame:
        """Set the update time on rows whose `ACTION` is an update."""
        update_column = self.names.update_time
        return df.withColumn(
            update_column,
            F.when(F.col(ACTION) == UPDATE, timestamp(now)).otherwise(
                F.col(update_column)
            ),
        )

    def _tie_order(
        self, staged_df: DataFrame, configured_columns: Sequence[str] | None
    ) -> list[str]:
        """Return the tiebreaker columns for equal load times, defaulting to the sequence number if present."""
        return (
            existing_columns(staged_df, [self.names.sequence_no])
            if configured_columns is None
            else list(configured_columns)
        )

    def _tracked(
        self, staged_df: DataFrame, configured_columns: Sequence[str] | None
    ) -> list[str]:
        """Return the change detection columns, falling back to the change hash and then the load time."""
        if configured_columns is not None:
            return list(configured_columns)
        return existing_columns(
            staged_df, [self.names.change_hash]
        ) or existing_columns(staged_df, [self.names.load_time])


def select_with_required_key(
    df: DataFrame, key: Sequence[str], *column_groups: Sequence[str]
) -> DataFrame:
    """Select the key and the given columns. A null key column fails the load, since it would never match in a join."""
    non_key_columns = [name for name in unique_names(*column_groups) if name not in key]
    return df.select(
        *(required(F.col(name), name).alias(name) for name in key), *non_key_columns
    )


def join_stored(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    target_columns: Sequence[str],
    order_by: Sequence[str] = (),
    min_or_max: MinMaxFunction = F.max,
    few_only: bool = False,
) -> DataFrame:
    """Deduplicate the source by key and left join `target_columns` under `STORED`, which is null for new keys.

    The join reuses the deduplication shuffle. It is one-to-one, so it is never skewed.
    `few_only` is passed to `prune_by_keys`. Use it for unbucketed tables so that a large source is read only once.
    """
    group_columns = [KEY_HASH, *key]
    typed_df = source_df.withColumns(
        {name: F.col(name).cast(target_df.schema[name].dataType) for name in key}
    )
    target_keys = [f"_stored_key_{i}" for i in range(len(key))]
    target_row = F.struct(*target_columns) if target_columns else F.lit(True)
    pruned_df = (
        prune_by_keys(target_df, typed_df, key, few_only)
        .select(*key, target_row)
        .toDF(*target_keys, STORED)
    )
    # Hash the target keys in the join condition to avoid shuffling an extra hash column.
    hash_matches = F.col(KEY_HASH) == F.xxhash64(*target_keys)
    key_matches = all_of(
        F.col(name) == F.col(target_key) for name, target_key in zip(key, target_keys)
    )
    deduplicated_df = deduplicate_by_order(
        with_key_hash(typed_df, key), group_columns, order_by, min_or_max
    )
    return deduplicated_df.join(pruned_df, hash_matches & key_matches, "left").drop(
        *target_keys
    )


def stored_value(name: str) -> Column:
    """Return a column of the target row matched by `join_stored`."""
    return F.col(STORED)[name]


def is_new() -> Column:
    """Return a condition that is true where `join_stored` found no matching target row."""
    return F.col(STORED).isNull()


def insert_or_update() -> Column:
    """Return the upsert action for a row from `join_stored`: insert if the key is new, otherwise update."""
    return F.when(is_new(), INSERT).otherwise(UPDATE)


def compute_upserts(
    source_df: DataFrame,
    target_df: DataFrame | None,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest source row per key, with its `ACTION`, if the key is new or a tracked column changed.

    Updates keep the target's values for `preserved_columns`.
    """
    if target_df is None:
        return keep_latest(source_df, key, order_by).withColumn(ACTION, F.lit(INSERT))
    joined_df = join_stored(
        source_df,
        target_df,
        key,
        unique_names(tracked_columns, preserved_columns),
        order_by,
    )
    overrides = {
        name: F.when(is_new(), F.col(name)).otherwise(stored_value(name)).alias(name)
        for name in preserved_columns
    }
    upserts_df = joined_df.where(is_new() | differs_from(STORED, tracked_columns))
    return upserts_df.select(
        *(overrides.get(name, name) for name in source_df.columns),
        insert_or_update().alias(ACTION),
    )


def filter_new_rows(
    df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in the target."""
    return df.join(target_df.select(*key), list(key), "left_anti").select(*df.columns)


def filter_changed_rows(
    df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the rows that differ from their matching target row in a tracked column. Target keys must be unique."""
    existing_df = target_df.select(*key, F.struct(*tracked_columns).alias(STORED))
    return (
        df.join(existing_df, list(key))
        .where(differs_from(STORED, tracked_columns))
        .select(*df.columns)
    )


def classify_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Dry-run a merge, returning each side's latest change hash and the change type for every key.

    `change_kind` is `new`, `changed`, `unchanged`, or `absent` for a target key that is missing from the source.
    """
    order_by = existing_columns(
        target_df, existing_columns(source_df, system_columns.arrival)
    )
    columns = [*key, *order_by, system_columns.change_hash]
    joined_df = join_latest_records(
        key,
        "full",
        order_by,
        _before=target_df.select(*columns),
        _after=source_df.select(*columns),
    )
    old_hash = F.col("_before")[system_columns.change_hash]
    new_hash = F.col("_after")[system_columns.change_hash]
    change_kind = (
        F.when(old_hash.isNull(), "new")
        .when(new_hash.isNull(), "absent")
        .when(old_hash != new_hash, "changed")
    )
    hash_columns = old_hash.alias("stored_hash"), new_hash.alias("incoming_hash")
    return joined_df.select(
        *key, *hash_columns, change_kind.otherwise("unchanged").alias("change_kind")
    )
