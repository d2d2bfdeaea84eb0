"""SCD Type 2 history: one row per key and version, each with its validity interval."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import (
    ACTION,
    CLOSE,
    CLOSED,
    CURRENT,
    DSS,
    INSERT,
    MIN_TIME,
    SystemColumns,
)
from strongroom.functions.columns import Expression, existing_columns, unique_names
from strongroom.functions.hashing import change_hash, format_for_hash
from strongroom.functions.text import empty_as_null
from strongroom.functions.times import TimestampLike, end_before, timestamp
from strongroom.operators.changes import Changes, LoadPattern, select_with_required_key
from strongroom.operators.lookups import lookup
from strongroom.operators.pruning import prune_by_keys
from strongroom.operators.series import (
    Series,
    lead_scan,
    is_change,
    row_number_scan,
    lag_scan,
    running_max,
    running_sum,
)
from strongroom.operators.sizing import is_small, materialize_if_large
from strongroom.operators.staging import (
    get_high_water_mark,
    get_source_audit_columns,
    apply_source_filter,
)
from strongroom.sources.tables import Layout

_IS_INCOMING = "_is_offered"


@dataclass(frozen=True, kw_only=True)
class History(LoadPattern):
    """SCD Type 2 table. A change closes the current version and inserts a new one; keys missing from a load stay open.

    A load processes the batches at or after the table's high-water mark. The result is equivalent to applying
    them sequentially, but is computed in a single window together with the current versions.
    Closed versions are stored in separate files that loads never read. Rows before the mark are counted as skipped.

    Attributes:
        key: The business key.
        payload: The columns stored in each version.
        tracked: The change detection columns that trigger a new version. Defaults to the change hash,
            which is computed from the payload if the stage has none.
        first_start: The start time of a key's first version, as a timestamp or an expression over its row.
        tie_order: Tiebreaker columns for equal load times; the last row is kept. Defaults to the sequence number.
    """

    key: Sequence[str]
    payload: Sequence[str]
    tracked: Sequence[str] | None = None
    first_start: TimestampLike = MIN_TIME
    tie_order: Sequence[str] | None = None

    def __post_init__(self):
        super().__post_init__()
        if not self.key:
            raise ValueError("a history needs a business key")

    @property
    def layout(self) -> Layout:
        return Layout(self.names.current_flag, self.key)

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        names = self.names
        if self.tracked is None and names.change_hash not in staged_df.columns:
            staged_df = staged_df.withColumn(
                names.change_hash, change_hash(staged_df, self.payload)
            )
        tracked_cols = self._tracked(staged_df, self.tracked)
        tiebreak_cols = self._tie_order(staged_df, self.tie_order)
        source_cols = unique_names(
            self.key,
            self.payload,
            existing_columns(staged_df, names.lineage),
            tracked_cols,
        )
        output_cols = [name for name in source_cols if name not in names.stamps]

        incoming_df = select_with_required_key(
            staged_df,
            self.key,
            source_cols,
            tiebreak_cols,
            get_source_audit_columns(staged_df, names),
        )
        candidates_df = incoming_df.withColumn(_IS_INCOMING, F.lit(True))
        skipped_df = None
        if target_df is None:
            candidates_df = self._first_candidates(candidates_df)
        else:
            # The latest load time always belongs to a current version, so these suffice for the high-water mark.
            current_df = get_current_versions(target_df, names=names)
            is_pending = F.col(names.load_time) >= timestamp(
                get_high_water_mark(current_df, names)
            )
            candidates_df = self._among_current(
                candidates_df.where(is_pending), current_df
            )
            skipped_df = staged_df.where(~is_pending)
        series = Series.of(
            candidates_df,
            self.key,
            [_IS_INCOMING, names.load_time],
            last_by=tiebreak_cols,
        )
        versions = series.changes(*tracked_cols).annotate(
            _next=lead_scan(names.load_time),
            _position=row_number_scan(),
            _stored_version=running_max(F.col(names.version)),
        )
        system_cols = self._bookkeeping(now)
        changes_df = versions.rows.where(
            F.col(_IS_INCOMING) | F.col("_next").isNotNull()
        )
        return Changes(
            changes_df.select(
                *output_cols,
                *(value.alias(name) for name, value in system_cols.items()),
            ),
            "append" if target_df is None else "merge",
            key=[*self.key, names.version],
            # A version opened and closed in the same load counts as both inserted and closed.
            tallies={"closed": F.col(names.current_flag) == CLOSED},
            skipped=skipped_df,
        )

    def _first_candidates(self, incoming_df: DataFrame) -> DataFrame:
        """Prepare rows for the initial load by adding typed nulls for the target-only columns."""
        names = self.names
        column_types = {
            names.version: "int",
            **dict.fromkeys([names.start_time, *names.stamps], "timestamp_ntz"),
        }
        null_cols = [
            name
            for name in column_types
            if name not in existing_columns(incoming_df, names.stamps)
        ]
        return incoming_df.withColumns(
            {name: F.lit(None).cast(column_types[name]) for name in null_cols}
        )

    def _among_current(self, pending_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Union the pending rows with the current versions they may close."""
        existing_df = prune_by_keys(current_df, pending_df, self.key).drop(
            self.names.end_time, self.names.current_flag
        )
        existing_df = (
            existing_df if is_small(current_df) else materialize_if_large(existing_df)
        )
        return pending_df.unionByName(
            existing_df.withColumn(_IS_INCOMING, F.lit(False)), allowMissingColumns=True
        )

    def _bookkeeping(self, now: datetime | None) -> dict[str, Column]:
        """The system columns of a version. A stored one comes first in its series and keeps what it has."""
        names, next_row = self.names, F.col("_next")
        version = (
            F.coalesce("_stored_version", F.lit(1)) + F.col("_position") - 1
        ).cast("int")
        start_time = F.when(version == 1, timestamp(self.first_start)).otherwise(
            F.col(names.load_time)
        )
        return {
            names.start_time: F.coalesce(names.start_time, start_time),
            names.end_time: end_before(next_row[names.load_time]),
            names.current_flag: F.when(next_row.isNull(), CURRENT).otherwise(CLOSED),
            names.version: version,
            names.create_time: F.coalesce(names.create_time, timestamp(now)),
            names.update_time: F.coalesce(
                F.when(next_row.isNull(), F.col(names.update_time)), timestamp(now)
            ),
            ACTION: F.when(F.col(_IS_INCOMING), INSERT).otherwise(CLOSE),
        }


def get_current_versions(
    history: DataFrame, where: Expression | None = None, names: SystemColumns = DSS
) -> DataFrame:
    """Return the current version of each key, optionally filtered by `where`."""
    return apply_source_filter(
        history.where(F.col(names.current_flag) == CURRENT), where
    )


def filter_new_history_rows(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return rows that are new or differ from their key's current version. Reverting to an older value is a change."""
    current_df = get_current_versions(history, names=names).select(
        *key, F.struct(*tracked_cols).alias("_current")
    )
    return (
        lookup(df, current_df, key)
        .where(is_change("_current", tracked_cols))
        .drop("_current")
    )


def get_pending_batches(
    df: DataFrame, high_water_mark: datetime, names: SystemColumns = DSS
) -> DataFrame:
    """Return the batches at or after the high-water mark, with their `batch_no` and `row_count`."""
    pending_df = df.where(F.col(names.load_time) >= timestamp(high_water_mark))
    batches_df = pending_df.groupBy(names.load_time).agg(
        F.count("*").alias("row_count")
    )
    numbered_batches = Series.of(
        materialize_if_large(batches_df), [], [names.load_time]
    ).annotate(_no=row_number_scan())
    return numbered_batches.rows.select(
        F.col("_no").cast("int").alias("batch_no"), names.load_time, "row_count"
    )


def build_batch_log(
    df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Compute per-batch load metrics as if the batches were applied sequentially to an empty history table.

    Reports incoming keys (`offered`), `changed` keys and `inserted` versions, plus the table's
    `stored_rows` and `current_rows` after each batch.
    """
    tiebreak_cols = existing_columns(df, [names.sequence_no])
    projected_df = df.select(
        *unique_names(key, [names.load_time], tiebreak_cols, tracked_cols)
    )
    lagged_df = (
        Series.of(projected_df, key, [names.load_time], last_by=tiebreak_cols)
        .annotate(_before=lag_scan(*tracked_cols))
        .rows
    )
    is_new_version = is_change("_before", tracked_cols)
    batches_df = lagged_df.groupBy(names.load_time).agg(
        F.count("*").alias("offered"),
        F.count_if(is_new_version & F.col("_before").isNotNull()).alias("changed"),
        F.count_if(is_new_version).alias("inserted"),
    )
    running_totals = Series.of(
        materialize_if_large(batches_df), [], [names.load_time]
    ).annotate(
        batch_no=row_number_scan(),
        stored_rows=running_sum(F.col("inserted")),
        current_rows=running_sum(F.col("inserted") - F.col("changed")),
    )
    return running_totals.rows.withColumn("batch_no", F.col("batch_no").cast("int"))


def add_change_flags(
    df: DataFrame, key: Sequence[str], names: SystemColumns = DSS
) -> DataFrame:
    """Add `is_hash_change` and `is_load_time_change`: 0 if the value matches the key's previous record, otherwise 1."""
    series = Series.of(df, key, names.arrival, first_by=())
    lagged_df = series.annotate(
        _before=lag_scan(names.change_hash, names.load_time)
    ).rows
    flags = {
        "is_hash_change": names.change_hash,
        "is_load_time_change": names.load_time,
    }
    return lagged_df.select(
        *df.columns,
        *(
            is_change("_before", [name]).cast("int").alias(flag)
            for flag, name in flags.items()
        ),
    )


def get_attribute_changes(
    history: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return an audit trail: one row per version and changed `attribute`, with `old_value` and `new_value`.

    Values are compared and returned as strings, with empty strings treated as null.
    """
    context_cols = [
        *key,
        names.version,
        *existing_columns(history, [names.load_time, names.record_source]),
    ]
    formatted_df = history.select(
        *context_cols,
        *(
            empty_as_null(format_for_hash(history.schema[name])).alias(name)
            for name in attributes
        ),
    )
    previous_row = F.col("_before")
    lagged_df = (
        Series.of(formatted_df, key, [names.version])
        .annotate(_before=lag_scan(*attributes))
        .rows
    )
    change_structs = (
        F.struct(
            F.lit(name).alias("attribute"),
            previous_row[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in attributes
    )
    changes_df = lagged_df.where(previous_row.isNotNull()).select(
        *context_cols, F.inline(F.array(*change_structs))
    )
    return changes_df.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def compare_histories(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Compare two builds of a history table with a full outer join on key and load time.

    Each side's version, end time and attribute columns are prefixed with `old_` or `new_`.
    """
    columns_by_alias = {
        "version": names.version,
        "end": names.end_time,
        **{name: name for name in attributes},
    }
    join_keys = [*key, names.load_time]

    def prefix_columns(history: DataFrame, prefix: str) -> DataFrame:
        return history.select(
            *join_keys,
            *(
                F.col(name).alias(f"{prefix}_{alias}")
                for alias, name in columns_by_alias.items()
            ),
        )

    return prefix_columns(old_df, "old").join(
        prefix_columns(new_df, "new"), join_keys, "full"
    )
