"""Audit table that records one row per load, including failed loads."""

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.sources.folders import Folder

# Load status codes.
SUCCEEDED = 1
FAILED = -2

_SCHEMA = """
    run_no int, run_time timestamp_ntz, target string, status int, seconds double,
    inserted bigint, updated bigint, closed bigint, deleted bigint, tallies map<string, bigint>,
    step string, message string, load_id string
"""


@dataclass(frozen=True)
class LoadReport:
    """Status and metrics for one load. A failed load records the failing `step` and the error `message`."""

    run_no: int
    run_time: datetime
    target: str
    status: int
    seconds: float
    inserted: int = 0
    updated: int = 0
    closed: int = 0
    deleted: int = 0
    tallies: dict[str, int] = field(default_factory=dict)
    step: str | None = None
    message: str | None = None
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __str__(self) -> str:
        if self.status == FAILED:
            return f"run {self.run_no}: {self.target} failed in step '{self.step}': {self.message}"
        counts = {
            "inserted": self.inserted,
            "updated": self.updated,
            "closed": self.closed,
            "deleted": self.deleted,
        }
        summary = ", ".join(
            f"{count} {name}"
            for name, count in (counts | self.tallies).items()
            if count
        )
        return f"run {self.run_no}: {self.target} in {self.seconds:.1f} s: {self.message or summary or 'no changes'}"


class AuditTable:
    """Stores load reports as JSON files. Appending needs no Spark job, so it works even when jobs are failing."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, report: LoadReport) -> None:
        """Append the audit row for one load."""
        line = json.dumps(asdict(report), default=datetime.isoformat)
        self.folder.add_file(
            f"{report.target}-{report.load_id}.json", f"{line}\n".encode()
        )

    def read(self) -> DataFrame:
        """Return all audit rows, with one column per `LoadReport` field."""
        self.folder.make()
        return self.folder.spark.read.schema(_SCHEMA).json(self.folder.path)
