"""Run and audit loads against the tables in a warehouse folder."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from strongroom.conventions import ACTION
from strongroom.functions.columns import JoinColumns
from strongroom.operators.changes import COUNTED_ACTIONS, Changes, LoadPattern
from strongroom.operators.dimensions import Dimension
from strongroom.operators.sizing import estimate_bucket_count, allow_materialization
from strongroom.sources.audit import FAILED, SUCCEEDED, AuditTable, LoadReport
from strongroom.sources.folders import Folder
from strongroom.sources.scratch import create_scratch_folder, scratch_scope
from strongroom.sources.tables import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_AUDIT_FOLDER = "load_audit"
_STREAMS_FOLDER = "streams"
_PARALLEL_LOADS = 8


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single execution of one or more loads, all of which timestamp their rows with `time`.

    Each table is loaded at most once per `label`, so a labelled run is idempotent: a retry skips completed loads.
    """

    number: int = 1
    time: datetime = field(default_factory=_utc_now)
    label: str | None = None


class LoadFailed(RuntimeError):
    """Raised when a load fails. The target table is left unchanged."""

    def __init__(self, report: LoadReport):
        super().__init__(str(report))
        self.report = report


class Warehouse:
    """Named tables under one folder, with an audit table that records every load.

    If `folder` is omitted, tables are written to a scratch folder that exists for the lifetime of the application.
    A table is compacted after `compact_after` loads, or sooner if its merge data grows larger than the rest of it.
    Large tables are bucketed by key to avoid shuffling them during loads. `buckets` sets the bucket count for all
    new tables; by default it is estimated from the size of the first load, then from the table size on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        compact_after: int = 100,
        buckets: int = 0,
    ):
        self.spark = spark
        self.folder = (
            Folder(spark, folder)
            if folder
            else create_scratch_folder(spark, "warehouse")
        )
        self.audit = AuditTable(self.folder / _AUDIT_FOLDER)
        self.compact_after = compact_after
        self.buckets = buckets
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.folder / name))

    def stream_folder(self, name: str) -> Folder:
        """Return the warehouse subfolder for the named stream's checkpoint and inbox."""
        return self.folder / _STREAMS_FOLDER / name

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.table(name).read()

    def load(
        self,
        name: str,
        pattern: LoadPattern,
        staged_df: DataFrame,
        run: Run | None = None,
    ) -> LoadReport:
        """Load staged rows into a table using the given load pattern."""
        run = run or Run()

        def compute_changes(target_df: DataFrame | None) -> Changes:
            return replace(
                pattern.changes(target_df, staged_df, run.time), layout=pattern.layout
            )

        return self.apply(name, compute_changes, run)

    def load_all(
        self,
        patterns: Mapping[str, LoadPattern],
        staged_df: DataFrame,
        run: Run | None = None,
    ) -> list[LoadReport]:
        """Load one stage into several tables in parallel. Hash keys let vault tables load independently."""
        run = run or Run()
        return self.in_parallel(
            partial(self.load, name, pattern, staged_df, run)
            for name, pattern in patterns.items()
        )

    def infer_members(
        self,
        name: str,
        dimension: Dimension,
        facts: DataFrame,
        run: Run | None = None,
        on: JoinColumns | None = None,
    ) -> LoadReport:
        """Insert an inferred member for each business key in `facts` that is missing from the stored dimension."""
        run = run or Run()
        return self.apply(
            name,
            partial(dimension.infer_members, facts=facts, on=on, now=run.time),
            run,
        )

    def replace(self, name: str, rows: DataFrame, run: Run | None = None) -> DataFrame:
        """Overwrite a table with `rows` and return the stored result."""
        self.apply(name, Changes.replacing(rows), run)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, run: Run | None = None) -> LoadReport:
        """Append `rows` to a table."""
        return self.apply(name, Changes.appending(rows), run)

    @scratch_scope()
    def apply(
        self,
        name: str,
        changes: Changes | Callable[[DataFrame | None], Changes],
        run: Run | None = None,
    ) -> LoadReport:
        """Write changes, given directly or computed from the target table by a callable, and audit the load.

        Raises:
            LoadFailed: If a step fails. The table is unchanged, and the audit table records the step and the error.
        """
        run = run or Run()
        table = self.table(name)
        start_time = time.monotonic()
        if run.label and table.holds(run.label):
            return self._report(
                name,
                run,
                start_time,
                SUCCEEDED,
                message=f"{run.label} is already loaded",
            )
        with self._step("compact", name, run, start_time):
            if table.needs_compaction(self.compact_after):
                table.compact()
        with self._step("compare", name, run, start_time), allow_materialization():
            if not isinstance(changes, Changes):
                changes = changes(table.read_if_exists())
        with self._step("write", name, run, start_time):
            counts = self.write(name, changes, run)
        action_counts = {action: counts.pop(action) for action in COUNTED_ACTIONS}
        return self._report(
            name, run, start_time, SUCCEEDED, **action_counts, tallies=counts
        )

    def define_view(
        self, name: str, rows: Callable[[], DataFrame], run: Run | None = None
    ) -> None:
        """Register a temporary view. A query planning error is audited as a failed load."""
        with self._step("define", name, run or Run(), time.monotonic()):
            rows().createOrReplaceTempView(name)

    def write(self, name: str, changes: Changes, run: Run) -> dict[str, int]:
        """Write changes and return their row counts, observed during the write to avoid a second pass."""
        observation = Observation()
        observed_df = changes.rows.observe(observation, *changes.counts())
        table = self.table(name)
        layout = changes.layout.with_buckets(
            self.buckets or estimate_bucket_count(changes.rows)
        )
        skipped_counts = (
            {} if changes.skipped is None else {"skipped": changes.skipped.count()}
        )
        match changes.mode:
            case "append":
                table.append(observed_df.drop(ACTION), run.label, layout)
            case "replace":
                table.replace(observed_df.drop(ACTION), run.label, layout)
            case "merge":
                table.merge(observed_df, changes.key, run.label)
        return observation.get | skipped_counts

    def in_parallel(self, loads: Iterable[Callable[[], Result]]) -> list[Result]:
        """Run independent loads in parallel. If one fails, the others finish before its error is raised."""
        with ThreadPoolExecutor(_PARALLEL_LOADS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(load))
                for load in loads
            ]
        return [future.result() for future in futures]

    @contextmanager
    def _step(
        self, step: str, name: str, run: Run, start_time: float
    ) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise LoadFailed(
                self._report(
                    name, run, start_time, FAILED, step=step, message=str(error)
                )
            ) from error

    def _report(
        self, name: str, run: Run, start_time: float, status: int, **details
    ) -> LoadReport:
        report = LoadReport(
            run.number, run.time, name, status, time.monotonic() - start_time, **details
        )
        log.log(logging.INFO if status == SUCCEEDED else logging.ERROR, "%s", report)
        self.audit.append(report)
        return report
