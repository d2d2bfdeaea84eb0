"""Bitemporal queries over insert-only satellites.

System time is when a fact was loaded; business time is when it was valid. Intervals are inclusive at both
ends. When timestamps tie, the earlier row is superseded immediately, so its interval ends before it starts.
Rows that also tie on sequence number and version are ordered by change hash and then by the remaining columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS, MIN_TIME, SystemColumns
from strongroom.functions.columns import existing_columns, union_all, unique_names
from strongroom.functions.times import TimestampLike, end_before, timestamp
from strongroom.operators.lookups import lookup
from strongroom.operators.picking import aggregate_by_key, keep_latest
from strongroom.operators.series import (
    Series,
    lead_scan,
    row_number_scan,
    running_max,
    running_sum,
)
from strongroom.operators.sizing import materialize_if_large


def get_current_satellite_rows(
    satellite: DataFrame,
    key: Sequence[str],
    active: str | None = None,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return the latest row per key. If `active` names a flag column, keep that row only if its flag is 1."""
    order_columns = existing_columns(
        satellite, [names.load_time, names.version, names.event_time, names.sequence_no]
    )
    latest_df = keep_latest(satellite, key, order_columns)
    return latest_df.where(F.col(active) == 1) if active else latest_df


def build_satellite_timeline(
    satellite: DataFrame,
    key: Sequence[str],
    event_time: str | None = None,
    driving_key: Sequence[str] = (),
    active: str | None = None,
    first_start: TimestampLike = MIN_TIME,
    first_effectivity: TimestampLike = MIN_TIME,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Add a system-time interval to each row, plus a business-time interval if `event_time` is given.

    Each key's first row starts at `first_start`. See `build_effectivity_timeline` for the business-time
    interval, which is computed per `driving_key` if one is given.
    """
    arrival_order = _get_deterministic_order(satellite, key, names)
    series = _with_interval(
        Series.of(satellite, key, arrival_order),
        names.load_time,
        first_start,
        _get_system_interval_columns(names),
    )
    if not event_time:
        return series.rows
    if driving_key:
        return build_effectivity_timeline(
            series.rows, driving_key, event_time, active, first_effectivity, names
        )
    event_series = series.along(
        _get_deterministic_order(series.rows, key, names, event_time)
    )
    return _with_business_interval(
        event_series, event_time, active, first_effectivity, names
    )


def build_effectivity_timeline(
    satellite: DataFrame,
    key: Sequence[str],
    event_time: str,
    active: str | None = None,
    first_effectivity: TimestampLike = MIN_TIME,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Add business-time effectivity and expiry timestamps to each row.

    When `key` is a link's driving key, each new relationship end-dates the previous one. A row whose
    `active` flag is 0 expires at its own event time.
    """
    series = Series.of(
        satellite, key, _get_deterministic_order(satellite, key, names, event_time)
    )
    return _with_business_interval(series, event_time, active, first_effectivity, names)


def _get_deterministic_order(
    satellite: DataFrame,
    key: Sequence[str],
    names: SystemColumns,
    *leading_columns: str,
) -> list[str]:
    """Return sort columns on which only exact duplicates tie: `leading_columns`, then arrival order, then content."""
    non_key_columns = [name for name in satellite.columns if name not in key]
    return unique_names(
        leading_columns,
        existing_columns(satellite, [*names.arrival, names.version, names.change_hash]),
        non_key_columns,
    )


def _get_system_interval_columns(names: SystemColumns) -> tuple[str, str]:
    return names.start_time, names.end_time


def _with_interval(
    series: Series,
    time_column: str,
    first_start: TimestampLike,
    interval_columns: tuple[str, str],
) -> Series:
    start_column, end_column = interval_columns
    bounds = {
        start_column: F.when(F.col("_position") == 1, timestamp(first_start)).otherwise(
            F.col(time_column)
        ),
        end_column: end_before(F.col("_next")[time_column]),
    }
    return (
        series.annotate(_position=row_number_scan(), _next=lead_scan(time_column))
        .derive(**bounds)
        .drop("_position", "_next")
    )


def _with_business_interval(
    series: Series,
    event_time: str,
    active: str | None,
    first_effectivity: TimestampLike,
    names: SystemColumns,
) -> DataFrame:
    df = _with_interval(
        series,
        event_time,
        first_effectivity,
        (names.effectivity_time, names.expiry_time),
    ).rows
    if not active:
        return df
    expiry = F.when(F.col(active) == 0, F.col(event_time)).otherwise(
        F.col(names.expiry_time)
    )
    return df.withColumn(names.expiry_time, expiry)


def merge_timelines(
    satellites: Sequence[DataFrame], key: Sequence[str], names: SystemColumns = DSS
) -> DataFrame:
    """Merge satellites into one forward-filled timeline, with a row per key and load time found in any of them.

    Each satellite provides the key, the load time and its own attributes, which are null before its first
    row. Ties on load time go to the lowest sequence number, if present.
    """
    attributes_by_state = {
        f"_state_{index}": [
            name for name in satellite.columns if name not in (*key, *names.arrival)
        ]
        for index, satellite in enumerate(satellites)
    }
    input_dfs = (
        satellite.select(
            *key,
            names.load_time,
            F.struct(*existing_columns(satellite, names.arrival), *columns).alias(
                state
            ),
        )
        for satellite, (state, columns) in zip(satellites, attributes_by_state.items())
    )
    earliest_states = (F.min(state).alias(state) for state in attributes_by_state)
    timeline_df = aggregate_by_key(
        union_all(input_dfs, fill_missing=True),
        [*key, names.load_time],
        *earliest_states,
    )
    series = Series.of(materialize_if_large(timeline_df), key, [names.load_time])
    filled_series = series.annotate(
        **{state: running_max(F.col(state)) for state in attributes_by_state}
    )
    output_columns = (
        f"{state}.{name}"
        for state, columns in attributes_by_state.items()
        for name in columns
    )
    return filled_series.rows.select(*key, names.load_time, *output_columns)


def find_contiguous_periods(
    df: DataFrame,
    key: Sequence[str],
    event_time: str,
    condition: Column,
    ending_columns: Sequence[str] = (),
    names: SystemColumns = DSS,
) -> DataFrame:
    """Find the contiguous business-time periods in which a key's rows satisfy `condition` (gaps and islands).

    Rows with the same event time are deduplicated to the latest arrival. Each period has a `period_start`,
    a `row_count`, and an `ended_by` struct with the event time and `ending_columns` of the row that
    ended it. `ended_by` is null while the period is still open.
    """
    meets_condition = F.coalesce(condition, F.lit(False))
    series = Series.of(
        df, key, [event_time], last_by=existing_columns(df, names.arrival)
    )
    numbered_df = series.annotate(
        _period=running_sum(~meets_condition),
        _next=lead_scan(event_time, *ending_columns),
    ).rows
    periods_df = aggregate_by_key(
        numbered_df.where(meets_condition),
        [*key, "_period"],
        F.min(event_time).alias("period_start"),
        F.count("*").alias("row_count"),
        F.max_by("_next", event_time).alias("ended_by"),
    )
    return periods_df.drop("_period")


def find_restatements(
    df: DataFrame, key: Sequence[str], event_time: str, names: SystemColumns = DSS
) -> DataFrame:
    """Find the batches that restate a key's history, and the business time to rebuild from (`restate_from`).

    A row is late-arriving if its event time is at or before `known_until`, the latest in the key's earlier batches.
    """
    batch_key = [*key, names.load_time]
    batch_bounds_df = df.groupBy(*batch_key).agg(
        F.max(event_time).alias("_newest"), F.min(event_time).alias("restate_from")
    )
    batch_series = Series.of(
        materialize_if_large(batch_bounds_df), key, [names.load_time]
    ).annotate(known_until=running_max(F.col("_newest"), include_current=False))
    restatements_df = batch_series.rows.where(
        F.col("restate_from") <= F.col("known_until")
    ).drop("_newest")
    batch_rows_df = lookup(
        df.select(*unique_names(batch_key, names.arrival), event_time).distinct(),
        restatements_df,
        batch_key,
        "inner",
    )
    return batch_rows_df.groupBy(*batch_key, "known_until", "restate_from").agg(
        F.count_if(F.col(event_time) <= F.col("known_until")).alias("late_count"),
        F.count("*").alias("row_count"),
    )
