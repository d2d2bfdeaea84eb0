"""Record tracking: delete detection for sources that do not report deletes explicitly.

Each load time identifies one extract, which is a full extract if any of its rows is flagged as full. A key is
active from the extract in which it appears until the first full extract from which it is missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import ACTION, MAX_TIME, MIN_TIME, SystemColumns
from strongroom.functions.times import ticks_between, timestamp
from strongroom.operators.changes import (
    STORED,
    Changes,
    LoadPattern,
    insert_or_update,
    select_with_required_key,
    stored_value,
)
from strongroom.operators.lookups import lookup
from strongroom.operators.pruning import prune_by_keys
from strongroom.operators.series import Series, lead_scan, lag_scan, running_max
from strongroom.operators.sizing import is_small, materialize_if_large
from strongroom.operators.staging import (
    filter_after_high_water_mark,
    get_high_water_mark,
)


@dataclass(frozen=True, kw_only=True)
class RecordTracking(LoadPattern):
    """An insert-only log with a row each time a key appears (`is_active` 1) or is deleted (`is_active` 0)."""

    key: Sequence[str]

    def changes(
        self, stored: DataFrame | None, staged: DataFrame, now: datetime | None = None
    ) -> Changes:
        names, active_df = self.names, None
        if stored is not None:
            staged = filter_after_high_water_mark(
                staged, get_high_water_mark(stored, names), names
            )
            affected_df = _get_affected_rows(stored, staged, self.key, names)
            latest_df = affected_df.groupBy(*self.key).agg(
                F.max_by(names.is_active, names.load_time).alias(names.is_active)
            )
            active_df = latest_df.where(F.col(names.is_active) == 1)

        def build_event(load_time: Column, is_active: int, is_full: Column) -> Column:
            flags = F.lit(is_active).alias(names.is_active), is_full.alias(
                names.is_full
            )
            return F.struct(load_time.alias(names.load_time), *flags)

        activation = build_event(F.col("_appears_at"), 1, F.col(names.is_full))
        deletion = build_event(F.col("_vanishes_at"), 0, F.lit(1))
        events_df = _get_key_observations(staged, active_df, self.key, names).select(
            *self.key, F.inline(F.array(activation, deletion))
        )
        return Changes.appending(events_df.where(F.col(names.load_time).isNotNull()))


@dataclass(frozen=True, kw_only=True)
class Presence(LoadPattern):
    """A status table with one row per key ever seen: `is_active`, `status_since`, `last_seen` and `delete_count`."""

    key: Sequence[str]

    def changes(
        self, stored: DataFrame | None, staged: DataFrame, now: datetime | None = None
    ) -> Changes:
        names = self.names
        if stored is None:
            return Changes.appending(
                self._summed_up(_get_key_observations(staged, None, self.key, names))
            )
        staged = filter_after_high_water_mark(
            staged,
            get_high_water_mark(stored, replace(names, load_time="last_seen")),
            names,
        )
        affected_df = _get_affected_rows(stored, staged, self.key, names)
        new_status_df = self._summed_up(
            _get_key_observations(
                staged, affected_df.where(F.col(names.is_active) == 1), self.key, names
            )
        )
        stored_status_df = affected_df.select(
            *self.key,
            F.struct("status_since", "last_seen", "delete_count").alias(STORED)
        )
        upserts_df = new_status_df.join(
            stored_status_df, list(self.key), "left"
        ).withColumns(
            {
                "status_since": F.coalesce(
                    "status_since", stored_value("status_since")
                ),
                "last_seen": F.coalesce("last_seen", stored_value("last_seen")),
                "delete_count": F.col("delete_count")
                + F.coalesce(stored_value("delete_count"), F.lit(0)),
                ACTION: insert_or_update(),
            }
        )
        return Changes(upserts_df.drop(STORED), "merge", self.key)

    def _summed_up(self, observations_df: DataFrame) -> DataFrame:
        """Aggregate observations into one status row per seen or deleted key, without merging in stored values."""
        last_deletion = F.max("_vanishes_at")
        is_deleted = last_deletion > F.max(self.names.load_time)
        return (
            observations_df.where(
                F.col("_seen_at").isNotNull() | F.col("_vanishes_at").isNotNull()
            )
            .groupBy(*self.key)
            .agg(
                F.when(is_deleted, 0).otherwise(1).alias(self.names.is_active),
                F.greatest(F.max("_appears_at"), last_deletion).alias("status_since"),
                F.max("_seen_at").alias("last_seen"),
                F.count("_vanishes_at").alias("delete_count"),
            )
        )


def _get_affected_rows(
    stored: DataFrame, staged: DataFrame, key: Sequence[str], names: SystemColumns
) -> DataFrame:
    """Return the stored rows that the extracts may affect. Partial extracts affect only the keys they contain."""
    if is_small(stored) or not staged.where(F.col(names.is_full) == 1).isEmpty():
        return stored
    return prune_by_keys(stored, staged, key)


def _get_key_observations(
    staged: DataFrame,
    active_df: DataFrame | None,
    key: Sequence[str],
    names: SystemColumns,
) -> DataFrame:
    """Return one row per key and extract containing it, plus a seed row at `MIN_TIME` per key in `active_df`.

    A key counts as deleted at the next full extract unless it is seen again by then. Each observation needs
    only that extract's load time, which avoids joining keys to the extracts they are missing from.
    """
    load_time = F.col(names.load_time)
    next_full_time = F.col("_next_full")
    observations_df = select_with_required_key(
        staged, key, [names.load_time]
    ).withColumn("_seen_at", load_time)
    if active_df is not None:
        seed_df = materialize_if_large(active_df.select(*key)).withColumn(
            names.load_time, timestamp(MIN_TIME)
        )
        observations_df = observations_df.unionByName(seed_df, allowMissingColumns=True)
    enriched_df = lookup(
        observations_df, _summarize_extracts(staged, names), [names.load_time], "inner"
    )
    series = Series.of(enriched_df, key, [names.load_time], first_by=())
    lag_lead_df = series.annotate(
        _before=lag_scan("_next_full"), _after=lead_scan(names.load_time)
    ).rows
    prev_row = F.col("_before")
    next_row = F.col("_after")
    return lag_lead_df.withColumns(
        {
            "_appears_at": F.when(
                prev_row.isNull() | (prev_row["_next_full"] < load_time),
                F.col("_seen_at"),
            ),
            "_vanishes_at": F.when(
                next_row.isNull() | (next_full_time < next_row[names.load_time]),
                next_full_time,
            ),
        }
    )


def _summarize_extracts(staged: DataFrame, names: SystemColumns) -> DataFrame:
    """Return the full-extract flag and next full extract time for each extract and for a `MIN_TIME` seed row."""
    flags_df = staged.select(
        names.load_time,
        F.when(F.col(names.is_full) == 1, 1).otherwise(0).alias(names.is_full),
    )
    seed_df = staged.sparkSession.range(1, numPartitions=1).select(
        timestamp(MIN_TIME), F.lit(0)
    )
    extracts_df = (
        flags_df.union(seed_df)
        .groupBy(names.load_time)
        .agg(F.max(names.is_full).alias(names.is_full))
    )
    with_age_df = materialize_if_large(extracts_df).withColumn(
        "_age", ticks_between(F.col(names.load_time), timestamp(MAX_TIME))
    )
    descending_series = Series.of(with_age_df, [], ["_age"])
    full_extract = F.when(F.col(names.is_full) == 1, F.struct("_age", names.load_time))
    next_full_df = descending_series.annotate(
        _full=running_max(full_extract, include_current=False)
    ).rows
    return next_full_df.select(
        names.load_time,
        names.is_full,
        F.col("_full")[names.load_time].alias("_next_full"),
    )
