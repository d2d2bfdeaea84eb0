"""Replay existing landing data through a streaming load as a series of batches.

This backfills a new streaming target using the same code that will process its incremental updates.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.times import timestamp
from strongroom.operators.changes import filter_new_rows
from strongroom.sources.folders import Folder
from strongroom.sources.readers import read_source
from strongroom.sources.scratch import create_scratch_folder, scratch_scope
from strongroom.streaming.loads import (
    BatchLoad,
    read_landing_stream,
    start_streaming_load,
)

_DELIVERY_COLUMN = "delivery"


@scratch_scope()
def replay_as_stream(
    rows: DataFrame,
    load: BatchLoad,
    folder: Folder,
    deliveries: int = 3,
    in_load_order: bool = True,
    names: SystemColumns = DSS,
) -> None:
    """Write `rows` unchanged to the inbox under `folder` in batches, running the stream after each delivery.

    The stream stops between deliveries and resumes from its checkpoint, which is also under `folder`.
    If `in_load_order` is true, rows are range-partitioned by load time; otherwise they are hash-partitioned.
    A restarted replay skips rows that are already in the inbox.
    """
    inbox = folder / "inbox"
    outbox = create_scratch_folder(rows.sparkSession, "outbox", within=folder) / "rows"
    if inbox.children():
        delivered_df = read_source(
            rows.sparkSession, inbox.path, rows.schema, recursiveFileLookup="true"
        )
        rows = filter_new_rows(rows, delivered_df, names.arrival)
    delivery_id = (
        _assign_delivery_by_load_time(rows, deliveries, names)
        if in_load_order
        else _assign_delivery_by_hash(deliveries, names)
    )
    rows.withColumn(
        _DELIVERY_COLUMN, F.lpad(delivery_id.cast("string"), 6, "0")
    ).write.partitionBy(_DELIVERY_COLUMN).parquet(outbox.path)
    if not outbox.children(f"{_DELIVERY_COLUMN}=*"):
        # Write one empty delivery for empty input so that the stream still runs and creates its targets.
        rows.write.parquet((outbox / f"{_DELIVERY_COLUMN}=empty").path)
    inbox.make()
    for delivery in outbox.children(f"{_DELIVERY_COLUMN}=*"):
        (outbox / delivery).move_to(inbox / uuid.uuid4().hex)
        stream_df = read_landing_stream(rows.sparkSession, inbox.path, rows.schema)
        start_streaming_load(
            stream_df, load, (folder / "checkpoint").path
        ).awaitTermination()


def _assign_delivery_by_load_time(
    rows: DataFrame, deliveries: int, names: SystemColumns
) -> Column:
    min_time, max_time = rows.agg(
        F.min(names.load_time), F.max(names.load_time)
    ).first()
    boundaries = (
        [
            min_time + (max_time - min_time) * i / deliveries
            for i in range(1, deliveries)
        ]
        if min_time
        else []
    )
    return sum(
        (
            (F.col(names.load_time) > timestamp(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )


def _assign_delivery_by_hash(deliveries: int, names: SystemColumns) -> Column:
    return F.pmod(F.xxhash64(*names.arrival), F.lit(deliveries))
