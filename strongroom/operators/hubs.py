"""Data Vault hubs and links: one row per business key or relationship, with its first load time and record source."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import ACTION
from strongroom.functions.columns import existing_columns, union_all, unique_names
from strongroom.functions.hashing import hash_key
from strongroom.operators.changes import (
    Changes,
    LoadPattern,
    join_stored,
    insert_or_update,
    is_new,
    select_with_required_key,
    stored_value,
)
from strongroom.operators.picking import keep_first_per_key
from strongroom.operators.staging import add_audit_timestamps, get_source_audit_columns
from strongroom.sources.tables import Layout


@dataclass(frozen=True, kw_only=True)
class HubLinkBase(LoadPattern):
    """Base load pattern for hubs and links.

    Attributes:
        backdate: Whether to update an existing key's load time and record source when it arrives again
            with an earlier load time. If false, the table is insert-only.
        tie_order: Tiebreaker columns for equal load times. Defaults to the sequence number.
        store_tie_order: Whether to store the tiebreaker columns so that backdating also compares them.
            This makes the result independent of how the input is batched.
        match_on_hash: Whether to match rows on the hash key alone. By default, two keys with the same
            hash each get a row, so hash collisions remain detectable.
        hash_last: Whether to match rows on the business key alone. The hash key is then computed only for
            output rows instead of being read from the stage, which keeps it out of shuffles.
    """

    hash_key: str
    business_key: Sequence[str] = ()
    backdate: bool = True
    tie_order: Sequence[str] | None = None
    store_tie_order: bool = False
    match_on_hash: bool = False
    hash_last: bool = False

    def __post_init__(self):
        super().__post_init__()
        if self.hash_last and (self.match_on_hash or not self.business_key):
            raise ValueError(
                "hash_last needs rows that are matched on their business key"
            )

    @property
    @abstractmethod
    def key(self) -> list[str]:
        """The hash key column, followed by the key columns it represents."""

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row."""
        if self.hash_last:
            return list(self.business_key)
        return [self.hash_key] if self.match_on_hash else self.key

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.identity)

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        names, merge_keys = self.names, self.identity
        order_cols = [names.load_time, *self._tie_order(staged_df, self.tie_order)]
        first_seen_cols = order_cols if self.store_tie_order else [names.load_time]
        record_source_cols = existing_columns(staged_df, [names.record_source])
        audit_cols, source_audit_cols = self._stamps(
            target_df,
            staged_df,
            *(names.stamps if self.backdate else [names.create_time])
        )
        incoming_df = select_with_required_key(
            staged_df,
            merge_keys if self.hash_last else self.key,
            order_cols,
            record_source_cols,
            source_audit_cols,
        )
        key_cols = (
            [hash_key(incoming_df, merge_keys).alias(self.hash_key), *merge_keys]
            if self.hash_last
            else self.key
        )
        output_cols = [*key_cols, *first_seen_cols, *record_source_cols, *audit_cols]

        if target_df is None:
            return Changes.appending(
                add_audit_timestamps(
                    keep_first_per_key(incoming_df, merge_keys, order_cols),
                    now,
                    *audit_cols
                ).select(*output_cols)
            )
        target_cols = [*first_seen_cols, names.create_time] if self.backdate else []
        joined_df = add_audit_timestamps(
            join_stored(
                incoming_df, target_df, merge_keys, target_cols, order_cols, F.min
            ),
            now,
            *audit_cols
        )
        if not self.backdate:
            return Changes.appending(joined_df.where(is_new()).select(*output_cols))
        is_earlier = F.struct(*first_seen_cols) < F.struct(
            *(stored_value(name).alias(name) for name in first_seen_cols)
        )
        created_at = F.coalesce(stored_value(names.create_time), names.create_time)
        upserts_df = joined_df.where(is_new() | is_earlier).withColumn(
            ACTION, insert_or_update()
        )
        timestamped_df = self._stamp_updates(
            upserts_df.withColumn(names.create_time, created_at), now
        )
        return Changes(timestamped_df.select(*output_cols, ACTION), "merge", merge_keys)

    def changes_from_sources(
        self,
        target_df: DataFrame | None,
        stages: Sequence[DataFrame],
        now: datetime | None = None,
    ) -> Changes:
        """Compute a single load from multiple stages, keeping the earliest row per key and breaking ties by stage order."""
        tiebreak_cols = self._tie_order(stages[0], self.tie_order)
        source_cols = [
            *self.key,
            self.names.load_time,
            *tiebreak_cols,
            self.names.record_source,
        ]
        audit_cols = unique_names(
            *(get_source_audit_columns(staged_df, self.names) for staged_df in stages)
        )

        def add_source_rank(rank: int, staged_df: DataFrame) -> DataFrame:
            projected_df = staged_df.select(
                *existing_columns(staged_df, source_cols),
                *get_source_audit_columns(staged_df, self.names)
            )
            return add_audit_timestamps(projected_df, now, *audit_cols).withColumn(
                "dss_source_rank", F.lit(rank)
            )

        ranked_pattern = replace(self, tie_order=["dss_source_rank", *tiebreak_cols])
        return ranked_pattern.changes(
            target_df,
            union_all(starmap(add_source_rank, enumerate(stages)), fill_missing=True),
            now,
        )


@dataclass(frozen=True, kw_only=True)
class Hub(HubLinkBase):
    """Data Vault hub with one row per business key, stored with its hash key."""

    def __post_init__(self):
        super().__post_init__()
        if not self.business_key:
            raise ValueError("a hub needs a business key")

    @property
    def key(self) -> list[str]:
        return [self.hash_key, *self.business_key]


@dataclass(frozen=True, kw_only=True)
class Link(HubLinkBase):
    """Data Vault link with one row per relationship, referencing its hubs by either hash keys or business keys."""

    hub_keys: Sequence[str] = ()

    def __post_init__(self):
        super().__post_init__()
        if bool(self.hub_keys) == bool(self.business_key):
            raise ValueError(
                "a link needs either hub keys or a business key, and not both"
            )

    @property
    def key(self) -> list[str]:
        return [self.hash_key, *self.hub_keys, *self.business_key]
