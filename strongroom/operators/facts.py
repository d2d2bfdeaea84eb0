"""Fact table load patterns: merge by business key, full reload, and accumulating snapshot."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import ACTION, DELETE, INSERT, UPDATE
from strongroom.functions.columns import existing_columns, unique_names
from strongroom.operators.changes import (
    Changes,
    LoadPattern,
    select_with_required_key,
    compute_upserts,
)
from strongroom.operators.picking import aggregate_by_key
from strongroom.operators.pruning import prune_by_keys
from strongroom.operators.staging import add_audit_timestamps
from strongroom.sources.tables import Layout


@dataclass(frozen=True, kw_only=True)
class Fact(LoadPattern):
    """Fact table upserted by business key, with one row per key. Keys missing from a load are retained.

    Attributes:
        key: The business key.
        payload: The measures and dimension keys.
        tracked: The change detection columns. A change overwrites the row even if the incoming row is older.
            Defaults to the change hash, or to the load time if the stage has no change hash.
        replace_changed: Whether to delete and reinsert a changed row, with a new create time,
            instead of updating it.
    """

    key: Sequence[str]
    payload: Sequence[str]
    tracked: Sequence[str] | None = None
    replace_changed: bool = False

    def __post_init__(self):
        super().__post_init__()
        if not self.key:
            raise ValueError(
                "a fact that is merged needs a business key; without one, reload it"
            )

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.key)

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        names = self.names
        tracked_cols = self._tracked(staged_df, self.tracked)
        order_cols = existing_columns(staged_df, names.arrival)
        output_cols = unique_names(
            self.key,
            self.payload,
            existing_columns(staged_df, [names.load_time, names.record_source]),
            tracked_cols,
        )
        audit_cols, source_audit_cols = self._stamps(
            target_df,
            staged_df,
            *([names.create_time] if self.replace_changed else names.stamps)
        )
        incoming_df = add_audit_timestamps(
            select_with_required_key(
                staged_df, self.key, output_cols, order_cols, source_audit_cols
            ),
            now,
            *audit_cols
        )

        changes_df = compute_upserts(
            incoming_df,
            target_df,
            self.key,
            order_cols,
            tracked_cols,
            [] if self.replace_changed else [names.create_time],
        )
        if not self.replace_changed:
            changes_df = self._stamp_updates(changes_df, now)
        elif target_df is not None:
            actions = F.when(
                F.col(ACTION) == UPDATE, F.lit([DELETE, INSERT])
            ).otherwise(F.lit([INSERT]))
            changes_df = changes_df.withColumn(ACTION, F.explode(actions))
        return Changes(
            changes_df.select(*unique_names(output_cols, audit_cols), ACTION),
            "append" if target_df is None else "merge",
            self.key,
        )


@dataclass(frozen=True, kw_only=True)
class KeylessFact(LoadPattern):
    """Fact table with no business key or deduplication. Loads overwrite it, or append if `reload` is false."""

    payload: Sequence[str]
    reload: bool = True

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        names = self.names
        audit_cols, source_audit_cols = self._stamps(
            target_df, staged_df, names.create_time
        )
        output_cols = unique_names(
            self.payload,
            existing_columns(staged_df, [names.load_time, names.record_source]),
            source_audit_cols,
        )
        incoming_df = add_audit_timestamps(
            staged_df.select(*output_cols), now, *audit_cols
        )
        return (
            Changes.replacing(incoming_df)
            if self.reload
            else Changes.appending(incoming_df)
        )


@dataclass(frozen=True, kw_only=True)
class AccumulatingFact(LoadPattern):
    """Accumulating snapshot: one row per key, with its latest status and the earliest load time of each milestone.

    `milestones` maps each output column to the `status` value it records. The result is
    independent of how the input is batched and of the load order.
    """

    key: Sequence[str]
    status: str
    milestones: Mapping[str, str]

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.key)

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        latest_cols = [*existing_columns(staged_df, self.names.arrival), self.status]
        milestone_times = {
            name: F.when(F.col(self.status) == status, F.col(self.names.load_time))
            for name, status in self.milestones.items()
        }
        incoming_df = select_with_required_key(
            staged_df, self.key, latest_cols
        ).withColumns(milestone_times)
        agg_exprs = [
            *(F.min(name).alias(name) for name in self.milestones),
            F.max(F.struct(*latest_cols)).alias("_latest"),
        ]
        output_cols = [*self.key, *self.milestones, "_latest.*"]
        if target_df is None:
            return Changes.appending(
                aggregate_by_key(incoming_df, self.key, *agg_exprs).select(*output_cols)
            )

        # Existing rows are partial aggregates, so they can be re-aggregated with the incoming rows.
        state = F.struct(*self.milestones, *latest_cols)
        existing_df = prune_by_keys(target_df, incoming_df, self.key).withColumn(
            "_before", state
        )
        merged_df = aggregate_by_key(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            self.key,
            *agg_exprs,
            F.max("_before").alias("_before")
        )
        upserts_df = merged_df.select(*output_cols, "_before").where(
            ~F.col("_before").eqNullSafe(state)
        )
        action = F.when(F.col("_before").isNull(), INSERT).otherwise(UPDATE)
        return Changes(
            upserts_df.withColumn(ACTION, action).drop("_before"), "merge", self.key
        )
