"""The quarter's two load runs: one in mid-February and one after the quarter ends."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.conventions import DSS
from strongroom.functions.times import timestamp
from strongroom.plans.warehouse import Run

QUARTER_START = datetime(2024, 1, 1)
MID_QUARTER = Run(1, datetime(2024, 2, 15))
QUARTER_END = Run(2, datetime(2024, 4, 1))
RUNS = (MID_QUARTER, QUARTER_END)


def get_daily_run(run_number: int) -> Run:
    """Return the daily run with the given number, where run 1 takes place at quarter end."""
    return Run(run_number, QUARTER_END.time + timedelta(days=run_number - 1))


def filter_new_in_run(run: Run, rows: DataFrame) -> DataFrame:
    """Return the rows that landed since the previous run."""
    is_before_mid_quarter = F.col(DSS.load_time) < timestamp(MID_QUARTER.time)
    return rows.where(
        is_before_mid_quarter if run == MID_QUARTER else ~is_before_mid_quarter
    )


def filter_landed_by_run(run: Run, rows: DataFrame) -> DataFrame:
    """Return all rows that have landed by the time of the run."""
    return filter_new_in_run(run, rows) if run == MID_QUARTER else rows


def iter_incremental_batches(rows: DataFrame) -> Iterator[tuple[Run, DataFrame]]:
    """Yield each run with only the rows that landed since the previous run."""
    return ((run, filter_new_in_run(run, rows)) for run in RUNS)


def iter_cumulative_batches(rows: DataFrame) -> Iterator[tuple[Run, DataFrame]]:
    """Yield each run with all rows landed so far, so the load must skip rows it has already loaded."""
    return ((run, filter_landed_by_run(run, rows)) for run in RUNS)
