"""Staging transformations that clean, hash and key landed rows for use by any load pattern."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS, MIN_TIME, ZERO_KEY, SystemColumns
from strongroom.functions.columns import (
    Columns,
    Expression,
    JoinColumns,
    validate_column_lists,
    normalize_join_columns,
    to_columns,
    existing_columns,
    union_all,
    unique_names,
)
from strongroom.functions.hashing import change_hash, hash_key
from strongroom.functions.keys import normalize_key, key_is_complete
from strongroom.functions.times import TICK, add_ticks, timestamp
from strongroom.operators.joins import Join, join_source
from strongroom.operators.lookups import dimension_lookup, have_same_types, range_lookup
from strongroom.operators.picking import keep_latest
from strongroom.operators.pruning import prune_by_keys

_TICKS_PER_DAY = timedelta(days=1) // TICK
# Column metadata that marks audit timestamps as recording only the staging time.
_STAGING_TIME_METADATA = {"staging_time": True}


def project_columns(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select `columns`, given as a list of names and `expression AS name`, or a mapping of name to expression."""
    return rows.select(*to_columns(columns))


def apply_source_filter(rows: DataFrame, condition: Expression | None) -> DataFrame:
    """Filter the rows by `condition`, or return them unchanged if it is None."""
    return rows if condition is None else rows.where(condition)


def normalize_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert each key column to its canonical form and replace missing values with the placeholder."""
    return (
        rows.withColumns({name: normalize_key(rows.schema[name]) for name in key})
        if key
        else rows
    )


def filter_complete_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose normalized key has no missing values."""
    return rows.where(key_is_complete(rows, key))


def offset_load_time_by_sequence(
    rows: DataFrame, names: SystemColumns = DSS
) -> DataFrame:
    """Offset each load time by its sequence number in ticks, so load time alone orders the rows of a batch."""
    return rows.withColumn(
        names.load_time, add_ticks(F.col(names.load_time), F.col(names.sequence_no))
    )


def get_high_water_mark(
    target: DataFrame | None, names: SystemColumns = DSS
) -> datetime:
    """Return the target's maximum load time, or `MIN_TIME` if there is none."""
    max_load_time = (
        None
        if target is None
        else target.agg(timestamp(F.max(names.load_time))).first()[0]
    )
    return max_load_time or MIN_TIME


def filter_after_high_water_mark(
    rows: DataFrame, watermark: datetime, names: SystemColumns = DSS
) -> DataFrame:
    """Return rows loaded strictly after `watermark`. See `checks.find_rows_below_watermark` for excluded rows."""
    return rows.where(F.col(names.load_time) > timestamp(watermark))


def add_audit_timestamps(
    rows: DataFrame, now: datetime | None, *columns: str
) -> DataFrame:
    """Add the given audit columns with the run timestamp, leaving existing ones unchanged."""
    missing_columns = [name for name in columns if name not in rows.columns]
    return (
        rows.withColumns(dict.fromkeys(missing_columns, timestamp(now)))
        if missing_columns
        else rows
    )


def get_source_audit_columns(
    staged: DataFrame, names: SystemColumns = DSS
) -> list[str]:
    """Return the audit columns that came from the source, excluding those added during staging."""
    return [
        name
        for name in existing_columns(staged, names.stamps)
        if staged.schema[name].metadata != _STAGING_TIME_METADATA
    ]


def build_projection_view(
    rows: DataFrame,
    columns: Columns,
    where: Expression | None = None,
    distinct: bool = False,
    now: datetime | None = None,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Filter, project, optionally deduplicate, and add an audit timestamp. Keys are not normalized."""
    projected_df = project_columns(apply_source_filter(rows, where), columns)
    return add_audit_timestamps(
        projected_df.distinct() if distinct else projected_df, now, names.create_time
    )


def check_hash_coverage(
    payload: Sequence[str],
    change_hashes: Mapping[str, Sequence[str]],
    names: SystemColumns = DSS,
) -> None:
    """Raise ValueError if the change hashes would miss a payload change or detect a false change on every load."""
    hashed_columns = unique_names(*change_hashes.values())
    if unhashed_columns := [name for name in payload if name not in hashed_columns]:
        raise ValueError(f"payload columns {unhashed_columns} are in no change hash")
    system_columns = set(astuple(names)) - {names.is_active, names.is_full}
    if hashed_system_columns := [
        name for name in hashed_columns if name in system_columns
    ]:
        raise ValueError(
            f"system columns {hashed_system_columns} must not be in a change hash"
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup of a surrogate `key` in the named dimension. Later lookups can use the columns it adds.

    Attributes:
        column: An output alias for the key, for role-playing dimensions.
        at: A timestamp column for versioned dimensions. The version valid at that time is matched.
        infer_members: Whether a model inserts inferred members for unmatched rows before staging.
        where: A filter on the dimension, for example to select only current versions.
        attributes: Additional columns to look up, each mapped to its default for unmatched rows.
    """

    dimension: str
    on: JoinColumns
    key: str
    column: str | None = None
    zero_key: int = ZERO_KEY
    at: str | None = None
    infer_members: bool = False
    where: Expression | None = None
    attributes: Mapping[str, object] = field(default_factory=dict)

    @property
    def added_columns(self) -> list[str]:
        """The output columns of this lookup."""
        return [self.column or self.key, *self.attributes]


@dataclass(frozen=True, kw_only=True)
class Stage:
    """A staging pipeline. Every step is optional, and the steps run in field order.

    Attributes:
        joins: Additional sources to join.
        where: A filter on the source columns.
        columns: The column mapping; defaults to all columns. Load time, sequence number and record source
            are passed through unless the mapping overrides them.
        sequenced: Whether to apply `offset_load_time_by_sequence`. The incremental filter runs after this step.
        clean: Key columns to normalize, in addition to those in `key` and `hash_keys`.
        group_by: Grouping columns for aggregating `measures`. Each group keeps its latest load time.
        key: The business key to deduplicate on, keeping the latest row.
        lookups: Surrogate key lookups, each joined on mapped columns.
        distinct: Whether to drop the sequence number and then remove duplicate rows.
        hash_keys: Hub and link hash keys to add, each mapped to its ordered business key columns.
        change_hashes: Change hashes to add, each mapped to its payload columns.
        hex_hashes: Whether hashes are 32 hex digits instead of 16 bytes.
    """

    joins: Sequence[Join] = ()
    where: Expression | None = None
    columns: Columns | None = None
    sequenced: bool = False
    clean: Sequence[str] = ()
    group_by: Sequence[str] = ()
    measures: Columns = ()
    key: Sequence[str] = ()
    lookups: Sequence[Lookup] = ()
    distinct: bool = False
    hash_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    change_hashes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    hex_hashes: bool = False
    names: SystemColumns = DSS

    def __post_init__(self):
        validate_column_lists(self)
        check_hash_coverage((), self.change_hashes, self.names)

    def rows(
        self,
        source: DataFrame,
        now: datetime | None = None,
        target: DataFrame | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Apply the staging steps to `source`.

        If `now` is given, missing audit timestamps are added. If `target` is given, only rows after its
        high-water mark are staged. `tables` holds the DataFrames referenced by the joins and lookups.
        """
        rows = self._delta(self._extracted(source, tables), target)
        rows = self._reduced(
            normalize_keys(
                rows, unique_names(self.key, self.clean, *self.hash_keys.values())
            )
        )
        rows = self._looked_up(rows, tables)
        if self.distinct:
            rows = rows.drop(self.names.sequence_no).distinct()
        # Hash last, so that fewer rows are hashed and the hash columns are not shuffled.
        rows = self._hashed(rows)
        audit_columns = (
            []
            if now is None
            else [name for name in self.names.stamps if name not in rows.columns]
        )
        return rows.select(
            "*",
            *(
                timestamp(now).alias(name, metadata=_STAGING_TIME_METADATA)
                for name in audit_columns
            ),
        )

    def merged_rows(
        self,
        sources: Mapping[str, DataFrame],
        source_column: str | None = None,
        **kwargs,
    ) -> DataFrame:
        """Stage each source separately and union the results, with the source name in `source_column` if given."""
        staged_by_source = {
            name: self.rows(source, **kwargs) for name, source in sources.items()
        }
        if source_column:
            staged_by_source = {
                name: rows.withColumn(source_column, F.lit(name))
                for name, rows in staged_by_source.items()
            }
        return union_all(staged_by_source.values())

    def _extracted(
        self, rows: DataFrame, tables: Mapping[str, DataFrame] | None
    ) -> DataFrame:
        for join in self.joins:
            rows = join_source(rows, tables[join.source], join, self.names)
        rows = apply_source_filter(rows, self.where)
        if self.columns is None:
            return rows
        mapped_columns = project_columns(rows, self.columns).columns
        lineage_columns = [
            name
            for name in existing_columns(rows, self.names.lineage)
            if name not in mapped_columns
        ]
        return rows.select(*to_columns(self.columns), *lineage_columns)

    def _delta(self, rows: DataFrame, target: DataFrame | None) -> DataFrame:
        names = self.names
        watermark = None if target is None else get_high_water_mark(target, names)
        if (
            self.sequenced
            and watermark is not None
            and watermark - MIN_TIME > timedelta(days=1)
        ):
            # A predicate on the offset load time cannot be pushed down, so pre-filter loosely on the raw columns.
            is_recent = F.col(names.load_time) > timestamp(
                watermark - timedelta(days=1)
            )
            rows = rows.where(is_recent | (F.col(names.sequence_no) > _TICKS_PER_DAY))
        if self.sequenced:
            rows = offset_load_time_by_sequence(rows, names)
        return (
            rows
            if watermark is None
            else filter_after_high_water_mark(rows, watermark, names)
        )

    def _reduced(self, rows: DataFrame) -> DataFrame:
        if self.group_by:
            max_load_time = F.max(self.names.load_time).alias(self.names.load_time)
            rows = rows.groupBy(*self.group_by).agg(
                *to_columns(self.measures), max_load_time
            )
        return (
            keep_latest(rows, self.key, existing_columns(rows, self.names.arrival))
            if self.key
            else rows
        )

    def _looked_up(
        self, rows: DataFrame, tables: Mapping[str, DataFrame] | None
    ) -> DataFrame:
        enriched_df, added_columns = rows, set()
        for lookup in self.lookups:
            dimension_df = apply_source_filter(tables[lookup.dimension], lookup.where)
            if added_columns.isdisjoint(
                normalize_join_columns(lookup.on)
            ) and have_same_types(rows, dimension_df, lookup.on):
                dimension_df = prune_by_keys(dimension_df, rows, lookup.on)
            enriched_df = self._with_member(enriched_df, dimension_df, lookup)
            added_columns.update(lookup.added_columns)
        return enriched_df

    def _with_member(
        self, rows: DataFrame, dimension_df: DataFrame, lookup: Lookup
    ) -> DataFrame:
        options = {
            "key": lookup.key,
            "column": lookup.column,
            "zero_key": lookup.zero_key,
        }
        if lookup.attributes:
            dimension_df, options["attributes"] = dimension_df.withColumn(
                "_found", F.lit(True)
            ), [*lookup.attributes, "_found"]
        if lookup.at:
            enriched_df = range_lookup(
                rows, dimension_df, lookup.on, lookup.at, names=self.names, **options
            )
        else:
            enriched_df = dimension_lookup(rows, dimension_df, lookup.on, **options)
        for name, default in lookup.attributes.items():
            enriched_df = enriched_df.withColumn(
                name, F.when(F.col("_found"), F.col(name)).otherwise(F.lit(default))
            )
        return enriched_df.drop("_found")

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashes = {
            name: hash_key(rows, key, self.hex_hashes)
            for name, key in self.hash_keys.items()
        }
        hashes |= {
            name: change_hash(rows, payload, self.hex_hashes)
            for name, payload in self.change_hashes.items()
        }
        return rows.withColumns(hashes) if hashes else rows
