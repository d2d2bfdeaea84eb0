"""Snapshots of each key's state, as of a single timestamp or at every step of a snapshot calendar.

Rows are first aggregated to one per key and calendar step, so the calendar length bounds each window partition.
Each row is then forward-filled up to the next one, which avoids a join with the calendar.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.columns import (
    normalize_join_columns,
    existing_columns,
    union_all,
    unique_names,
)
from strongroom.functions.times import TICK, add_ticks, ticks_between, timestamp
from strongroom.operators.lookups import lookup
from strongroom.operators.picking import aggregate_by_key


@dataclass(frozen=True)
class SnapshotCalendar:
    """Evenly spaced snapshot timestamps from `first` to `last`, inclusive."""

    first: datetime
    last: datetime
    step: timedelta

    def __post_init__(self):
        if self.step <= timedelta(0) or self.last < self.first:
            raise ValueError("a calendar must run forwards")

    def __len__(self) -> int:
        return (self.last - self.first) // self.step + 1

    def step_at_or_after(self, time: Column) -> Column:
        """Return the zero-based index of the first snapshot at or after `time`."""
        elapsed_ticks = F.greatest(ticks_between(timestamp(self.first), time), F.lit(0))
        step_ticks = self.step // TICK
        return F.call_function(
            "div", elapsed_ticks + (step_ticks - 1), F.lit(step_ticks)
        )

    def time_of(self, step_index: Column) -> Column:
        """Return the timestamp of the snapshot at `step_index`."""
        return add_ticks(
            timestamp(self.first), step_index.cast("bigint") * (self.step // TICK)
        )


def build_point_in_time(
    hub: DataFrame,
    satellites: Mapping[str, DataFrame],
    key: Sequence[str],
    calendar: SnapshotCalendar,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Build a point-in-time (PIT) table with one row per hub key and snapshot.

    `satellites` maps each output column to a satellite. The column holds the load time of the satellite row
    in effect at the snapshot, or null before its first row. Historical queries then need only equi-joins.
    """
    load_time = F.col(names.load_time)
    input_dfs = [
        hub.select(
            *key, F.lit(0).cast("bigint").alias("_step"), F.lit(True).alias("_in_hub")
        )
    ]
    input_dfs += [
        satellite.select(
            *key,
            calendar.step_at_or_after(load_time).alias("_step"),
            load_time.alias(column),
        )
        for column, satellite in satellites.items()
    ]
    fill_columns = ["_in_hub", *satellites]
    steps_df = (
        union_all(input_dfs, fill_missing=True)
        .where(F.col("_step") < len(calendar))
        .groupBy(*key, "_step")
        .agg(*(F.max(name).alias(name) for name in fill_columns))
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = steps_df.withColumns(
        {name: F.max(name).over(running_window) for name in fill_columns}
    )
    snapshots_df = _forward_fill_snapshots(filled_df, key, len(calendar)).where(
        "_in_hub"
    )
    return snapshots_df.select(
        *key,
        calendar.time_of(F.col("_snapshot")).alias(names.snapshot_time),
        *satellites,
    )


def read_point_in_time(
    pit_df: DataFrame,
    satellites: Mapping[str, DataFrame],
    key: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Join each satellite's attributes to a point-in-time table. See `build_point_in_time` for `satellites`."""
    for column, satellite in satellites.items():
        pit_df = lookup(
            pit_df, satellite, normalize_join_columns(key) | {column: names.load_time}
        )
    return pit_df


def build_daily_snapshot(
    reports: DataFrame,
    key: Sequence[str],
    event_time: str,
    value_columns: Sequence[str],
    start_date: date,
    end_date: date,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return each key's end-of-day `value_columns` per `snapshot_date`, forward-filling days without a report.

    Also adds `days_since_report` and the day's `report_count`. A key has no snapshots before its first report.
    """
    num_days = (end_date - start_date).days + 1
    order_columns = unique_names([event_time], existing_columns(reports, names.arrival))
    # Reports before the start date all map to step -1, since only the latest of them is needed.
    step_index = F.greatest(
        F.datediff(F.col(event_time).cast("date"), F.lit(start_date)), F.lit(-1)
    )
    indexed_df = (
        reports.select(*key, *unique_names(order_columns, value_columns))
        .distinct()
        .withColumn("_step", step_index)
    )
    end_of_day_df = aggregate_by_key(
        indexed_df.where(F.col("_step") < num_days),
        [*key, "_step"],
        F.max(F.struct(*unique_names(order_columns, value_columns))).alias("_closing"),
        F.count("*").alias("_reports"),
    )
    snapshot_date = F.date_add(F.lit(start_date), F.col("_snapshot"))
    return _forward_fill_snapshots(end_of_day_df, key, num_days).select(
        *key,
        snapshot_date.alias("snapshot_date"),
        *(f"_closing.{name}" for name in value_columns),
        F.datediff(snapshot_date, F.col("_closing")[event_time].cast("date")).alias(
            "days_since_report"
        ),
        F.when(F.col("_snapshot") == F.col("_step"), F.col("_reports"))
        .otherwise(0)
        .alias("report_count"),
    )


def _forward_fill_snapshots(
    steps_df: DataFrame, key: Sequence[str], num_snapshots: int
) -> DataFrame:
    """Explode each row into one row per `_snapshot`, from its `_step` up to but excluding the key's next `_step`."""
    next_step = F.lead("_step", default=num_snapshots).over(
        Window.partitionBy(*key).orderBy("_step")
    )
    ranges_df = steps_df.withColumn("_until", next_step - 1)
    return ranges_df.withColumn(
        "_snapshot", F.explode(F.sequence("_step", "_until"))
    ).where(F.col("_snapshot") >= 0)


def build_as_of_snapshot(
    hub: DataFrame,
    satellites: Sequence[DataFrame],
    key: Sequence[str],
    as_of_time: datetime,
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return each hub key with its `first_seen` and the latest satellite attributes loaded by `as_of_time`.

    Each satellite provides the key, the load time and its own attributes, which are null if it had no row
    yet. Ties on load time go to the lowest sequence number, if present. All tables share a single shuffle.
    """
    input_dfs = [
        hub.select(*key, names.load_time, F.col(names.load_time).alias("first_seen"))
    ]
    output_columns = []
    for index, satellite in enumerate(satellites):
        attributes = [
            name for name in satellite.columns if name not in (*key, *names.arrival)
        ]
        inverted_sequence = (
            F.bitwise_not(name).alias(name)
            for name in existing_columns(satellite, [names.sequence_no])
        )
        state = F.struct(names.load_time, *inverted_sequence, *attributes).alias(
            f"_state_{index}"
        )
        input_dfs.append(satellite.select(*key, names.load_time, state))
        output_columns += [f"_state_{index}.{name}" for name in attributes]
    history_df = union_all(input_dfs, fill_missing=True).where(
        F.col(names.load_time) <= timestamp(as_of_time)
    )
    latest_states = (
        F.max(f"_state_{index}").alias(f"_state_{index}")
        for index in range(len(satellites))
    )
    latest_df = aggregate_by_key(
        history_df, key, F.min("first_seen").alias("first_seen"), *latest_states
    )
    return latest_df.where(F.col("first_seen").isNotNull()).select(
        *key, "first_seen", *output_columns
    )
