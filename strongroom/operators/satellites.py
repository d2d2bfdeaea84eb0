"""Satellites: insert-only payload history for a hub or link key.

End times are not stored; `operators.timelines` derives them on read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import ACTION, DSS, KEEP, SystemColumns
from strongroom.functions.columns import existing_columns, union_all, unique_names
from strongroom.functions.hashing import change_hash, hash_key, is_hex
from strongroom.functions.times import timestamp
from strongroom.operators.changes import (
    Changes,
    LoadPattern,
    join_stored,
    insert_or_update,
    is_new,
    select_with_required_key,
    stored_value,
)
from strongroom.operators.lookups import lookup
from strongroom.operators.picking import keep_latest
from strongroom.operators.pruning import prune_by_time_range, prune_by_keys
from strongroom.operators.series import (
    Series,
    is_change,
    row_number_scan,
    lag_scan,
    running_max,
    running_sum,
)
from strongroom.operators.sizing import is_small, materialize_if_large
from strongroom.operators.staging import add_audit_timestamps, get_high_water_mark
from strongroom.sources.tables import Layout

_IS_INCOMING = "_is_offered"


@dataclass(frozen=True, kw_only=True)
class Satellite(LoadPattern):
    """An insert-only satellite that stores only new or changed rows.

    Attributes:
        key: The parent's hash key. Additional columns make the satellite multi-active, with a separate
            version history for each combination of their values.
        payload: The descriptive columns.
        hash_key: The output column for the hash key when `key` is the parent's business key. It is computed
            only for the rows being written, so it is never shuffled.
        change_hash: The staged column holding this satellite's change hash. Defaults to the standard
            change hash column, which is computed from the payload if the staged data lacks it.
        event_time: The business time column. If set, a row is also kept when it is a change in
            event-time order, which preserves late-arriving records.
        driving_key: The part of a link's key by which business time is tracked. The change hash must then
            cover the rest of the key, or relationship changes go undetected.
        versioned: Whether to assign version numbers per key. If so, only rows newer than the key's latest are loaded.
        condense: Whether to drop consecutive duplicates. Exact duplicates are always dropped.
        compare_stored: Whether change detection also compares against stored rows, or only within the same load.
        tie_order: Tiebreakers for rows with the same load time; the first row wins. Defaults to the sequence number.
    """

    key: Sequence[str]
    payload: Sequence[str]
    hash_key: str | None = None
    change_hash: str | None = None
    event_time: str | None = None
    driving_key: Sequence[str] = ()
    versioned: bool = False
    condense: bool = True
    compare_stored: bool = True
    tie_order: Sequence[str] | None = None

    def __post_init__(self):
        super().__post_init__()
        if not self.key:
            raise ValueError("a satellite needs the key of its hub or link")
        if self.driving_key and not self.event_time:
            raise ValueError("a driving key needs an event time")

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.key)

    def changes(
        self, stored: DataFrame | None, staged: DataFrame, now: datetime | None = None
    ) -> Changes:
        names = self.names
        tie_order = self._tie_order(staged, self.tie_order)
        one_per_load_time = self.condense and not self.event_time
        columns = unique_names(
            self.key,
            self.driving_key,
            self.payload,
            [self.event_time] if self.event_time else [],
            [names.load_time],
            [] if one_per_load_time else tie_order,
            existing_columns(staged, [names.record_source]),
            [names.change_hash],
        )
        audit_columns, mapped_columns = self._stamps(stored, staged, names.create_time)
        incoming = select_with_required_key(
            self._hashed(staged), self.key, columns, tie_order, mapped_columns
        )
        if (
            one_per_load_time
            and not self.change_hash
            and names.change_hash not in staged.columns
        ):
            # The payload is shuffled anyway, so `_condensed` computes the hash after the shuffle.
            incoming = incoming.drop(names.change_hash)
        if not one_per_load_time:
            inserts = self._rows_on_any_axis(incoming, stored, tie_order)
        elif self.versioned:
            inserts = self._versions_in_load_order(incoming, stored, tie_order)
        else:
            inserts = self._changes_in_load_order(incoming, stored, tie_order)
        start_time = F.col(names.load_time).alias(names.start_time)
        df = inserts.select(
            *unique_names(columns, mapped_columns),
            start_time,
            *([names.version] if self.versioned else [])
        )
        if self.hash_key:
            df = df.select(hash_key(df, self.key).alias(self.hash_key), "*")
        return Changes.appending(add_audit_timestamps(df, now, *audit_columns))

    def carry_over(self, stored: DataFrame, added: Mapping[str, str]) -> Changes:
        """Migrate a satellite whose payload has gained the `added` columns, given as a name-to-type mapping.

        Stored rows are backfilled with nulls and their change hash is recomputed, so the next load does not
        treat every key as changed. The migration is idempotent and does not read the source.
        """
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in added.items()
            if name not in stored.columns
        }
        migrated = stored.withColumns(null_columns | {ACTION: F.lit(KEEP)})
        hash_column = self.names.change_hash
        rehashed = migrated.withColumn(
            hash_column,
            change_hash(migrated, self.payload, is_hex(stored, hash_column)),
        )
        return Changes(rehashed, "replace", tallies={"carried_over": F.lit(True)})

    def _hashed(self, staged: DataFrame) -> DataFrame:
        hash_column = self.names.change_hash
        if self.change_hash:
            return staged.withColumn(hash_column, F.col(self.change_hash))
        return (
            staged
            if hash_column in staged.columns
            else staged.withColumn(hash_column, change_hash(staged, self.payload))
        )

    def _changes_in_load_order(
        self, incoming: DataFrame, stored: DataFrame | None, tie_order: list[str]
    ) -> DataFrame:
        """Detect changes across incoming and stored rows. Stored rows take precedence at the same key and load time."""
        names = self.names
        if stored is not None:
            history = stored.select(*self.key, names.load_time, names.change_hash)
            stored = prune_by_time_range(history, incoming, self.key, names.load_time)
        combined = _union_with_stored(incoming, stored)
        return self._condensed(
            Series.of(
                combined,
                self.key,
                [names.load_time],
                first_by=[_IS_INCOMING, *tie_order],
            ),
            incoming,
        ).rows

    def _versions_in_load_order(
        self, incoming: DataFrame, stored: DataFrame | None, tie_order: list[str]
    ) -> DataFrame:
        """Detect changes and assign version numbers in one series, starting from each key's latest stored row."""
        names = self.names
        is_stored = ~F.col(_IS_INCOMING)
        latest_stored = F.col("_head")
        combined = _union_with_stored(
            incoming, None if stored is None else self._heads(stored, incoming)
        )
        series = Series.of(
            combined, self.key, [_IS_INCOMING, names.load_time], first_by=tie_order
        )
        version = F.col("_position")
        if stored is not None:
            series = series.annotate(
                _head=running_max(
                    F.when(is_stored, F.struct(names.load_time, names.version))
                )
            )
            series = series.where(
                is_stored
                | latest_stored.isNull()
                | (F.col(names.load_time) > latest_stored[names.load_time])
            )
            version += F.coalesce(latest_stored[names.version], F.lit(0))
        numbered = self._condensed(series, incoming).annotate(
            _position=row_number_scan()
        )
        return numbered.rows.withColumn(names.version, version.cast("int"))

    def _heads(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return at least the latest stored version of each incoming key, partially aggregating before any shuffle."""
        order = [self.names.load_time, self.names.version]
        history = stored.select(*self.key, *order, self.names.change_hash)
        if is_small(history):
            return history
        return materialize_if_large(
            prune_by_keys(keep_latest(history, self.key, order), incoming, self.key)
        )

    def _condensed(self, series: Series, incoming: DataFrame) -> Series:
        """Filter the series to new or changed incoming rows, computing their change hash if it is missing."""
        hash_column = self.names.change_hash
        is_incoming = F.col(_IS_INCOMING)
        if hash_column not in incoming.columns:
            stored_hash = (
                F.col(hash_column) if hash_column in series.rows.columns else None
            )
            hash_expr = F.when(
                is_incoming, change_hash(incoming, self.payload)
            ).otherwise(stored_hash)
            series = series.derive(**{hash_column: hash_expr})
        to_compare = series if self.compare_stored else series.where(is_incoming)
        return to_compare.changes(hash_column).where(is_incoming)

    def _rows_on_any_axis(
        self, incoming: DataFrame, stored: DataFrame | None, tie_order: list[str]
    ) -> DataFrame:
        """Filter, deduplicate and version in separate steps, for satellites that allow several rows per load time."""
        names = self.names
        arrival_order = [names.load_time, *tie_order]
        order = unique_names(
            arrival_order,
            [self.event_time] if self.event_time else [],
            [names.change_hash],
        )
        df = (
            incoming
            if stored is None
            else filter_new_satellite_rows(
                incoming, stored, self.key, self.versioned, names
            )
        )
        if self.condense:
            # Use the same columns for load time and event time, so they can share a shuffle when their keys match.
            should_compare = stored is not None and self.compare_stored
            history = (
                stored.select(*unique_names(self.key, self.driving_key, order))
                if should_compare
                else None
            )
            load_time_changes = condense(
                df, self.key, names.load_time, tie_order, history, names
            )
            event_time_changes = condense(
                df,
                self.driving_key or self.key,
                self.event_time,
                arrival_order,
                history,
                names,
            )
            df = load_time_changes.unionByName(event_time_changes)
        if self.versioned:
            return assign_version_numbers(
                materialize_if_large(df), stored, self.key, order, names
            )
        return df.distinct()


def _union_with_stored(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Union the incoming rows with any stored rows, flagging which ones are incoming."""
    parts = [incoming.withColumn(_IS_INCOMING, F.lit(True))]
    if stored is not None:
        parts.append(stored.withColumn(_IS_INCOMING, F.lit(False)))
    return union_all(parts, fill_missing=True)


def condense(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    tie_order: Sequence[str],
    stored: DataFrame | None = None,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return rows whose change hash differs from the key's previous row by `time_column`, which may be a `stored` row.

    Among rows with the same key and time, only the first by `tie_order` is considered. Stored rows
    do not need the payload columns.
    """
    history = (
        None
        if stored is None
        else prune_by_time_range(stored, df, key, time_column, tie_order)
    )
    series = Series.of(
        _union_with_stored(df, history),
        key,
        [time_column],
        first_by=[*tie_order, _IS_INCOMING],
    )
    return (
        series.changes(names.change_hash).rows.where(_IS_INCOMING).select(*df.columns)
    )


def get_latest_version_per_key(
    stored: DataFrame, key: Sequence[str], names: SystemColumns = DSS
) -> DataFrame:
    """Return the highest `stored_version` and latest `stored_load_time` for each key of a versioned table."""
    return stored.groupBy(*key).agg(
        F.max(names.version).alias("stored_version"),
        F.max(names.load_time).alias("stored_load_time"),
    )


def attach_stored_version(
    df: DataFrame, stored: DataFrame, key: Sequence[str], names: SystemColumns = DSS
) -> DataFrame:
    """Add the columns from `get_latest_version_per_key`, which are null for new keys."""
    return lookup(
        df, prune_by_keys(get_latest_version_per_key(stored, key, names), df, key), key
    )


def filter_new_satellite_rows(
    df: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    versioned: bool = False,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Drop rows whose key and load time are already stored. If `versioned`, keep only rows newer than the key's latest."""
    if not (is_small(df) and is_small(stored)):
        # Usually all rows are past the high-water mark. Two narrow scans confirm this and avoid the join.
        if df.where(
            F.col(names.load_time) <= timestamp(get_high_water_mark(stored, names))
        ).isEmpty():
            return df
    if not versioned:
        join_keys = [*key, names.load_time]
        stored_keys = prune_by_keys(stored, df, join_keys).select(*join_keys).distinct()
        return materialize_if_large(lookup(df, stored_keys, join_keys, "left_anti"))
    latest_load_time = F.col("stored_load_time")
    is_newer = latest_load_time.isNull() | (F.col(names.load_time) > latest_load_time)
    return materialize_if_large(
        attach_stored_version(df, stored, key, names)
        .where(is_newer)
        .select(*df.columns)
    )


def assign_version_numbers(
    df: DataFrame,
    stored: DataFrame | None,
    key: Sequence[str],
    order: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Deduplicate and number each key's rows by `order`, continuing from its highest stored version."""
    numbered = (
        Series.of(df, key, order, first_by=())
        .annotate(_position=row_number_scan())
        .rows
    )
    version = F.col("_position")
    if stored is not None:
        numbered = lookup(
            numbered,
            prune_by_keys(get_latest_version_per_key(stored, key, names), df, key),
            key,
        )
        version = version + F.coalesce("stored_version", F.lit(0))
    return numbered.select(*df.columns, version.cast("int").alias(names.version))


def flag_consecutive_duplicates(
    satellite: DataFrame, key: Sequence[str], names: SystemColumns = DSS
) -> DataFrame:
    """Flag rows with the same change hash as the key's previous row as `is_repeat`, and renumber the rest.

    These duplicates accumulate when loads do not compare against stored rows. Dropping them preserves each key's
    state at every load time. They may matter in event-time order, so do not use this on satellites with an event time.
    """
    is_changed = ~F.col("is_repeat")
    series = (
        Series.of(satellite, key, existing_columns(satellite, names.arrival))
        .annotate(_before=lag_scan(names.change_hash))
        .derive(is_repeat=~is_change("_before", [names.change_hash]))
        .annotate(_version=running_sum(is_changed))
    )
    version = F.when(is_changed, F.col("_version").cast("int"))
    return series.rows.withColumn(names.version, version).drop("_before", "_version")


@dataclass(frozen=True, kw_only=True)
class LatestState(LoadPattern):
    """An upsert pattern that keeps the latest row per key by `order`, across all loads."""

    key: Sequence[str]
    payload: Sequence[str]
    order: Sequence[str]

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.key)

    def changes(
        self, stored: DataFrame | None, staged: DataFrame, now: datetime | None = None
    ) -> Changes:
        incoming = select_with_required_key(
            staged,
            self.key,
            self.payload,
            self.order,
            existing_columns(staged, [self.names.record_source]),
        )
        if stored is None:
            return Changes.appending(keep_latest(incoming, self.key, self.order))
        is_newer = F.struct(*self.order) > F.struct(
            *(stored_value(name).alias(name) for name in self.order)
        )
        upserts = join_stored(incoming, stored, self.key, self.order, self.order).where(
            is_new() | is_newer
        )
        return Changes(
            upserts.select(*incoming.columns, insert_or_update().alias(ACTION)),
            "merge",
            self.key,
        )
