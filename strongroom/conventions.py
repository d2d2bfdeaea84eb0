"""Column names and constants shared by all warehouse tables."""

from dataclasses import dataclass
from datetime import datetime

# Sentinel timestamps for the start of a key's first version and the end of its current version.
MIN_TIME = datetime(1, 1, 1)
MAX_TIME = datetime(9999, 12, 31)

# Hash format: MD5 over the values as UTF-16LE text, delimited by "||". Persisted keys depend on it.
HASH_ENCODING = "UTF-16LE"
HASH_SEPARATOR = "||"

# Placeholders for a missing business key part, a failed lookup, and a hash with no input.
MISSING_KEY = -1
ZERO_KEY = -1
ZERO_HASH = bytes(16)

# Values of the SCD Type 2 current flag.
CURRENT = "Y"
CLOSED = "N"

# The column holding the action that a load applies to each row, and its values.
ACTION = "dss_action"
INSERT = "insert"
UPDATE = "update"
CLOSE = "close"
DELETE = "delete"
KEEP = "keep"


@dataclass(frozen=True)
class SystemColumns:
    """Names of the metadata columns. Override them through an operator's `names` argument."""

    load_time: str = "dss_load_datetime"
    sequence_no: str = "dss_sequence_no"
    record_source: str = "dss_record_source"
    change_hash: str = "dss_change_hash"
    create_time: str = "dss_create_datetime"
    update_time: str = "dss_update_datetime"
    start_time: str = "dss_start_datetime"
    end_time: str = "dss_end_datetime"
    version: str = "dss_version"
    current_flag: str = "dss_current_flag"
    event_time: str = "dss_event_datetime"
    effectivity_time: str = "dss_effectivity_datetime"
    expiry_time: str = "dss_expiry_datetime"
    is_active: str = "is_active"
    is_full: str = "is_full"
    snapshot_time: str = "snapshot_datetime"

    @property
    def arrival(self) -> tuple[str, str]:
        """The columns that sort rows in arrival order."""
        return self.load_time, self.sequence_no

    @property
    def lineage(self) -> tuple[str, str, str]:
        """The columns that record when a row was loaded and from which source."""
        return self.load_time, self.sequence_no, self.record_source

    @property
    def stamps(self) -> tuple[str, str]:
        """The audit columns that record when a row was created and last updated."""
        return self.create_time, self.update_time


DSS = SystemColumns()
