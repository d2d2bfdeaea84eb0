"""Streaming loads into warehouse tables.

The target table is the only state: there is no state store that grows with key cardinality, and no
watermark that drops late rows. The stream's checkpoint replaces the high-water mark.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.times import timestamp
from strongroom.operators.changes import Changes, LoadPattern, join_stored, is_new
from strongroom.operators.picking import keep_first_per_key
from strongroom.operators.series import Series, running_sum
from strongroom.operators.staging import Stage
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.sources.scratch import materialize, scratch_scope

BatchLoad = Callable[[DataFrame, Run], object]
LoadTimeRange = tuple[datetime, datetime]


@dataclass(frozen=True)
class BoundedRun(Run):
    """A run created by `split_into_bounded_runs`. `span` holds the min and max load time of its rows, if any."""

    span: LoadTimeRange | None = None


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files recursively from a landing folder. `options`, such as `maxBytesPerTrigger`, are passed to Spark."""
    reader = spark.readStream.options(recursiveFileLookup="true", **options)
    return reader.load(folder, format=file_format, schema=schema)


def start_streaming_load(
    stream_df: DataFrame,
    load_fn: BatchLoad,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `load_fn(batch_df, run)` for each micro-batch.

    The query triggers every `trigger_interval` (e.g. `"1 minute"`), or by default processes all available
    data and stops. After a failure, Spark replays the last micro-batch with the same run label. Tables that
    already committed it skip it and the others catch up, so each row is loaded exactly once.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new stream's labels cannot collide with an old stream's.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_fn(batch_df, Run(number=batch_id + 1, label=f"{query_id}-{batch_id}"))

    writer = stream_df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def split_into_bounded_runs(
    load_fn: BatchLoad, max_rows: int, system_columns: SystemColumns = DSS
) -> BatchLoad:
    """Wrap `load_fn` to load each micro-batch in chunks of about `max_rows`, ordered by load time.

    Rows with the same load time stay together, whereas Spark's per-trigger limits can split a multi-file batch.
    Chunk boundaries depend only on the data, so a retry produces the same chunks with the same labels.
    """

    def load_chunks(batch_df: DataFrame, run: Run) -> None:
        load_time = F.col(system_columns.load_time)
        row_count, min_time, max_time = batch_df.agg(
            F.count("*"), F.min(load_time), F.max(load_time)
        ).first()
        if row_count <= max_rows:
            load_fn(
                batch_df,
                BoundedRun(
                    run.number,
                    run.time,
                    run.label,
                    (min_time, max_time) if min_time else None,
                ),
            )
            return
        counts_by_time = Series.of(
            batch_df.groupBy(load_time).count(), [], [system_columns.load_time]
        )
        running_counts_df = counts_by_time.annotate(
            _rows=running_sum(F.col("count"))
        ).rows
        chunk_ranges = (
            running_counts_df.groupBy(F.ceil(F.col("_rows") / max_rows))
            .agg(F.min(load_time), F.max(load_time))
            .collect()
        )
        for chunk_id, min_time, max_time in sorted(chunk_ranges):
            bounded_run = BoundedRun(
                run.number,
                run.time,
                run.label and f"{run.label}-{chunk_id}",
                (min_time, max_time),
            )
            load_fn(
                batch_df.where(
                    load_time.between(timestamp(min_time), timestamp(max_time))
                ),
                bounded_run,
            )

    return load_chunks


def make_staged_batch_load(
    warehouse: Warehouse, stage: Stage, patterns: Mapping[str, LoadPattern]
) -> BatchLoad:
    """Return a function that stages a micro-batch once and loads each target table using its load pattern."""

    @scratch_scope()
    def load_batch(batch_df: DataFrame, run: Run) -> None:
        staged_df = stage.rows(batch_df)
        targets = {
            name: _with_load_time_range(pattern, run)
            for name, pattern in patterns.items()
        }
        warehouse.load_all(
            targets, materialize(staged_df) if len(patterns) > 1 else staged_df, run
        )

    return load_batch


def _with_load_time_range(pattern: LoadPattern, run: Run) -> LoadPattern:
    """Return the pattern with the run's load time range applied, or unchanged if it cannot use the range."""
    if (
        isinstance(run, BoundedRun)
        and isinstance(pattern, DeliveryLog)
        and pattern.times_as_landed
    ):
        return replace(pattern, span=run.span)
    return pattern


@dataclass(frozen=True, kw_only=True)
class DeliveryLog(LoadPattern):
    """An append-only staging table, deduplicated by delivery key (load time and sequence number).

    Incoming rows are compared only with target rows in the same load time range. That filter is pushed
    down to the file scan, so the cost of a load does not grow with the log.

    Attributes:
        span: Min and max load time of the incoming rows. If omitted, computing them takes an extra scan.
        times_as_landed: Whether staging preserves the source load times. If so, a streaming load supplies
            `span`, which it computes while counting the micro-batch.
    """

    payload: Sequence[str]
    span: LoadTimeRange | None = None
    times_as_landed: bool = False

    def changes(
        self,
        target_df: DataFrame | None,
        staged_df: DataFrame,
        now: datetime | None = None,
    ) -> Changes:
        delivery_key = self.names.arrival
        load_time = F.col(self.names.load_time)
        incoming_df = staged_df.select(*self.payload, *delivery_key)
        if target_df is None:
            return Changes.appending(keep_first_per_key(incoming_df, delivery_key, ()))
        if self.span:
            min_time, max_time = map(timestamp, self.span)
        else:
            min_time, max_time = (
                incoming_df.agg(agg_fn(load_time)).scalar() for agg_fn in (F.min, F.max)
            )
        joined_df = join_stored(
            incoming_df,
            target_df.where(load_time.between(min_time, max_time)),
            delivery_key,
            (),
            few_only=True,
        )
        return Changes.appending(joined_df.where(is_new()).select(*incoming_df.columns))
