"""Week-by-week backfills for loads whose result depends on data stored by earlier loads."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp, week_start
from strongroom.operators.changes import LoadPattern
from strongroom.operators.staging import get_high_water_mark
from strongroom.plans.warehouse import Run, Warehouse
from strongroom.sources.audit import LoadReport
from strongroom.sources.scratch import create_scratch_folder, scratch_scope

_WEEK = "week"
_UNTIL = "-until-"
_UNTIL_FORMAT = "%Y%m%dT%H%M%S%f"


@scratch_scope()
def backfill_weekly(
    warehouse: Warehouse, name: str, pattern: LoadPattern, staged: DataFrame
) -> list[LoadReport]:
    """Backfill in chronological order with one run per week of load times, skipping batches already loaded.

    The backlog is read once and partitioned by week, so each run reads only its own partition. Each run's label
    records its high-water mark. If a week was incomplete, the next call loads its remaining batches.
    """
    labels = sorted(
        label
        for label in warehouse.table(name).labels()
        if label.startswith(f"{_WEEK}-")
    )
    watermarks = dict(map(_parse_progress_label, labels))
    load_time = F.col(pattern.names.load_time)
    pending_df = staged.withColumn(_WEEK, week_start(load_time))
    if watermarks:
        watermark = F.map_from_arrays(
            F.lit(list(watermarks)), F.array(*map(timestamp, watermarks.values()))
        )[F.col(_WEEK)]
        pending_df = pending_df.where(watermark.isNull() | (load_time > watermark))
    backlog_dir = create_scratch_folder(warehouse.spark, "backlog") / "weeks"
    pending_df.write.partitionBy(_WEEK).parquet(backlog_dir.path)

    reports = []
    for run_number, partition_dir in enumerate(
        backlog_dir.children(f"{_WEEK}=*"), start=len(labels) + 1
    ):
        monday = date.fromisoformat(partition_dir.removeprefix(f"{_WEEK}="))
        week_df = warehouse.spark.read.schema(staged.schema).parquet(
            (backlog_dir / partition_dir).path
        )
        label = f"{_WEEK}-{monday}{_UNTIL}{get_high_water_mark(week_df, pattern.names):{_UNTIL_FORMAT}}"
        reports.append(
            warehouse.load(
                name, pattern, week_df, Run(run_number, _end_of_week(monday), label)
            )
        )
    if not reports and not watermarks:
        reports.append(warehouse.load(name, pattern, staged))
    return reports


def _parse_progress_label(label: str) -> tuple[date, datetime]:
    """Parse a run label into its week start date and high-water mark, which defaults to the end of that week."""
    week_str, _, watermark_str = label.removeprefix(f"{_WEEK}-").partition(_UNTIL)
    monday = date.fromisoformat(week_str)
    return monday, (
        datetime.strptime(watermark_str, _UNTIL_FORMAT)
        if watermark_str
        else _end_of_week(monday)
    )


def _end_of_week(monday: date) -> datetime:
    return datetime.combine(monday + timedelta(days=6), time.max)
