"""SCD Type 1 dimensions: surrogate keys, the unknown member, and inferred members for late-arriving dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strongroom.conventions import (
    ACTION,
    DSS,
    INSERT,
    KEEP,
    MIN_TIME,
    UPDATE,
    ZERO_KEY,
    SystemColumns,
)
from strongroom.functions.columns import (
    Expression,
    JoinColumns,
    normalize_join_columns,
    to_column,
    existing_columns,
    required,
    unique_names,
)
from strongroom.functions.hashing import is_hex, zero_hash
from strongroom.functions.times import timestamp
from strongroom.operators.changes import (
    Changes,
    LoadPattern,
    filter_new_rows,
    select_with_required_key,
    compute_upserts,
)
from strongroom.operators.pruning import prune_by_keys
from strongroom.operators.staging import Lookup, Stage, get_source_audit_columns
from strongroom.operators.surrogates import assign_surrogate_keys
from strongroom.sources.tables import Layout

UNKNOWN_TEXT = "unknown"


@dataclass(frozen=True, kw_only=True)
class Dimension(LoadPattern):
    """SCD Type 1 dimension with one member per business key. Updates preserve the surrogate key and create time.

    Attributes:
        surrogate_key: The key column referenced by fact tables.
        business_key: The columns that identify a member in the source.
        attributes: The descriptive columns.
        tracked: The change detection columns. A change overwrites the member even if the incoming row is older.
            Defaults to the change hash, or to the load time if the stage has no change hash.
        supplied_key: A staged column to use as the surrogate key. If unset, keys are generated.
        unknown_member: Whether to maintain an unknown member under the zero key for failed fact lookups.
        zero_values: Default values for the unknown member and inferred members. Other attributes stay null,
            and other string keys of the unknown member are set to `unknown`.
        inferred_flag: An optional flag column marking members created as inferred. It stays true after updates.
    """

    surrogate_key: str
    business_key: Sequence[str]
    attributes: Sequence[str] = ()
    tracked: Sequence[str] | None = None
    supplied_key: str | None = None
    unknown_member: bool = True
    zero_key: int = ZERO_KEY
    zero_values: Mapping[str, object] = field(default_factory=dict)
    inferred_flag: str | None = None

    def __post_init__(self):
        super().__post_init__()
        if not self.business_key:
            raise ValueError("a dimension needs a business key")

    @property
    def layout(self) -> Layout:
        return Layout(bucket_by=self.business_key)

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        tracked_cols = self._tracked(staged_df, self.tracked)
        upserts_df = self._new_and_changed(target_df, staged_df, tracked_cols, now)
        max_key, has_unknown_member = self._key_range(target_df)
        if not self.supplied_key:
            upserts_df = assign_surrogate_keys(
                upserts_df, self.surrogate_key, self.business_key, max_key
            )
        if self.unknown_member and not has_unknown_member:
            upserts_df = upserts_df.unionByName(
                self._unknown_member(upserts_df.drop(ACTION), now).withColumn(
                    ACTION, F.lit(INSERT)
                )
            )
        return Changes(
            upserts_df,
            "merge" if target_df is not None and tracked_cols else "append",
            [self.surrogate_key],
        )

    def view(self, staged_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Return the dimension as a non-materialized view. Surrogate keys must come from the source."""
        if not self.supplied_key:
            raise ValueError(
                "a view cannot keep generated surrogate keys stable; give it a supplied key"
            )
        return super().view(staged_df, now)

    def members(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows, excluding the unknown member."""
        return (
            target_df.where(F.col(self.surrogate_key) != self.zero_key)
            if self.unknown_member
            else target_df
        )

    def is_placeholder(self) -> Column:
        """Return a predicate for inferred members that have not yet arrived from the source."""
        return F.col(self.names.load_time) == timestamp(MIN_TIME)

    def member_kind(self) -> Column:
        """Classify each member as `unknown`, `inferred` (still a placeholder) or `known`."""
        is_unknown = F.col(self.surrogate_key) == self.zero_key
        return (
            F.when(is_unknown, "unknown")
            .when(self.is_placeholder(), "inferred")
            .otherwise("known")
        )

    def infer_members(
        self,
        target_df: DataFrame,
        facts: DataFrame,
        on: JoinColumns | None = None,
        now: datetime | None = None,
    ) -> Changes:
        """Add an inferred member for each business key in `facts` that is missing from the dimension.

        Keys containing a null are skipped. Inferred members get `MIN_TIME` as their load time and the
        zero hash, so the first source record for the key overwrites them.
        """
        join_keys = normalize_join_columns(on or self.business_key)
        fact_keys_df = facts.select(
            *(F.col(fact_col).alias(dim_col) for fact_col, dim_col in join_keys.items())
        ).dropna()
        existing_df = prune_by_keys(
            self.members(target_df), fact_keys_df, self.business_key
        )
        missing_keys_df = filter_new_rows(
            fact_keys_df.distinct(), existing_df, self.business_key
        )
        values = {name: F.col(name) for name in self.business_key}
        if self.inferred_flag:
            values[self.inferred_flag] = F.lit(True)
        if self.supplied_key:
            if self.supplied_key not in self.business_key:
                raise ValueError(
                    "placeholders can take a supplied key only from their business key"
                )
            values[self.surrogate_key] = F.col(self.supplied_key)
        inferred_df = missing_keys_df.select(*self._undelivered(target_df, values, now))
        if not self.supplied_key:
            inferred_df = assign_surrogate_keys(
                inferred_df,
                self.surrogate_key,
                self.business_key,
                self._key_range(target_df)[0],
            )
        return Changes.appending(inferred_df)

    def _new_and_changed(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        tracked_cols: list[str],
        now: datetime | None,
    ) -> DataFrame:
        """Return the members to upsert. Surrogate keys that still need to be generated are null."""
        names = self.names
        source_audit_cols = get_source_audit_columns(staged_df, names)
        created_at, updated_at = (
            F.col(name) if name in source_audit_cols else timestamp(now)
            for name in names.stamps
        )
        immutable_cols = {
            self.surrogate_key: self._initial_key(),
            names.create_time: created_at,
        }
        if self.inferred_flag:
            immutable_cols[self.inferred_flag] = F.lit(False)
        added_cols = {**immutable_cols, names.update_time: updated_at}
        metadata_cols = existing_columns(
            staged_df, [names.load_time, names.record_source, names.change_hash]
        )
        output_cols = unique_names(
            [self.surrogate_key],
            self.business_key,
            self.attributes,
            metadata_cols,
            tracked_cols,
            added_cols,
        )
        order_cols = existing_columns(staged_df, names.arrival)
        incoming_df = select_with_required_key(
            staged_df.withColumns(added_cols),
            self.business_key,
            output_cols,
            order_cols,
        )

        members_df = None if target_df is None else self.members(target_df)
        if members_df is not None and names.load_time in metadata_cols:
            # A source record must overwrite an inferred member even if all its tracked columns are null.
            incoming_df = incoming_df.withColumn("_is_placeholder", F.lit(False))
            members_df = members_df.withColumn("_is_placeholder", self.is_placeholder())
            tracked_cols = [*tracked_cols, "_is_placeholder"]
        upserts_df = compute_upserts(
            incoming_df,
            members_df,
            self.business_key,
            order_cols,
            tracked_cols,
            list(immutable_cols),
        )
        return self._stamp_updates(upserts_df, now).select(*output_cols, ACTION)

    def _initial_key(self) -> Column:
        if not self.supplied_key:
            return F.lit(None).cast("bigint")
        key = required(F.col(self.supplied_key).cast("bigint"), self.supplied_key)
        is_reserved = F.lit(self.unknown_member) & (key == self.zero_key)
        return F.when(
            is_reserved,
            F.raise_error(F.lit(f"{self.supplied_key} must not be the zero key")),
        ).otherwise(key)

    def _key_range(self, target_df: DataFrame | None) -> tuple[int, bool]:
        """Return the offset after which new surrogate keys start, and whether the zero key is in use."""
        min_offset = max(self.zero_key, 0)
        if target_df is None or (self.supplied_key and not self.unknown_member):
            return min_offset, False
        key = F.col(self.surrogate_key)
        max_key, has_zero_key = target_df.agg(
            F.max(key), F.bool_or(key == self.zero_key)
        ).first()
        return max(max_key or 0, min_offset), bool(has_zero_key)

    def _unknown_member(
        self, template_df: DataFrame, now: datetime | None
    ) -> DataFrame:
        string_keys = (
            name
            for name in self.business_key
            if isinstance(template_df.schema[name].dataType, StringType)
        )
        values = {
            name: F.lit(self.zero_values.get(name, UNKNOWN_TEXT))
            for name in string_keys
        }
        values[self.surrogate_key] = F.lit(self.zero_key)
        if self.inferred_flag:
            values[self.inferred_flag] = F.lit(False)
        return template_df.sparkSession.range(1, numPartitions=1).select(
            *self._undelivered(template_df, values, now)
        )

    def _undelivered(
        self,
        template_df: DataFrame,
        overrides: Mapping[str, Column],
        now: datetime | None,
    ) -> list[Column]:
        """Build the columns for an unknown or inferred member, matching the schema of `template_df`."""
        names, audit_ts = self.names, timestamp(now)
        values = {
            names.load_time: timestamp(MIN_TIME),
            names.create_time: audit_ts,
            names.update_time: audit_ts,
        }
        if names.change_hash in template_df.columns:
            values[names.change_hash] = zero_hash(
                is_hex(template_df, names.change_hash)
            )
        values |= {
            name: F.lit(value) for name, value in self.zero_values.items()
        } | dict(overrides)
        return _cast_to_schema(values, template_df.schema)


def _cast_to_schema(values: Mapping[str, Column], schema: StructType) -> list[Column]:
    return [
        values.get(column.name, F.lit(None)).cast(column.dataType).alias(column.name)
        for column in schema
    ]


def rekey_stage(
    staged_df: DataFrame,
    dimension: DataFrame,
    lookup_spec: Lookup,
    now: datetime | None = None,
    names: SystemColumns = DSS,
) -> Changes:
    """Retry a stage's failed lookups after new dimension members arrive. Rows that now match are marked as updates."""
    key_col = lookup_spec.column or lookup_spec.key
    is_unmatched = F.col(key_col) == lookup_spec.zero_key
    retried_df = Stage(lookups=[lookup_spec], names=names).rows(
        staged_df.where(is_unmatched), tables={lookup_spec.dimension: dimension}
    )
    retried_df = retried_df.withColumn(
        ACTION, F.when(is_unmatched, KEEP).otherwise(UPDATE)
    )
    if names.update_time in staged_df.columns:
        updated_at = F.when(is_unmatched, F.col(names.update_time)).otherwise(
            timestamp(now)
        )
        retried_df = retried_df.withColumn(names.update_time, updated_at)
    return Changes(
        staged_df.where(~is_unmatched)
        .withColumn(ACTION, F.lit(KEEP))
        .unionByName(retried_df),
        "replace",
    )


def build_dimension_view(
    dimension: DataFrame,
    zero_values: Mapping[str, object] | None = None,
    types: Mapping[str, str] | None = None,
    transforms: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Build a reporting view of a dimension, filling nulls from `zero_values` and casting columns to `types`.

    Transforms are evaluated on the original values, and their results are neither filled nor cast.
    """
    exprs = {
        name: F.coalesce(name, F.lit(value))
        for name, value in (zero_values or {}).items()
    }
    exprs |= {
        name: exprs.get(name, F.col(name)).cast(data_type)
        for name, data_type in (types or {}).items()
    }
    exprs |= {
        name: to_column(transform) for name, transform in (transforms or {}).items()
    }
    return dimension.withColumns(exprs) if exprs else dimension
