"""Warehouse tables on plain Parquet, which supports neither updates nor transactions.

Each load writes to its own subfolder of the table and is committed by a `_SUCCESS` marker.
Loads are therefore atomic, files are never overwritten, and previously read DataFrames stay valid.
A single writer per table is assumed. The marker stores the schema, since an empty load may write no data files.

    hub_product/dss_load=00000001.append/
    hub_product/dss_load=00000002.merge.nightly-0412/
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strongroom.conventions import ACTION, DELETE, INSERT
from strongroom.functions.columns import all_of, quoted_col, unique_names
from strongroom.operators.sizing import estimate_bucket_count, estimate_input_bytes
from strongroom.sources.catalog import read_bucketed, write_bucketed
from strongroom.sources.folders import Folder

_LOAD_COLUMN = "dss_load"
_PARTITION_COLUMN = "dss_part"
_TOMBSTONE_PARTITION = "removals"
_SUCCESS_MARKER = "_SUCCESS"
_MERGE_COUNT_THRESHOLD = 4
_LABEL_PATTERN = re.compile(r"[\w-]+", re.ASCII)


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucketing for a table's files. The first load sets it, and compaction may add buckets.

    Filters on the string column `partition_by` use partition pruning. When `buckets` is set, joining or
    grouping by `bucket_by` does not shuffle the table; a merge must not change those columns.
    """

    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def with_buckets(self, buckets: int) -> "Layout":
        """Return a copy with the given bucket count, or with zero buckets if `bucket_by` is empty."""
        return replace(self, buckets=buckets if self.bucket_by else 0)


@dataclass(frozen=True)
class _LoadMetadata:
    """The schema and layout of a load, plus the merge key for a merge."""

    columns: StructType
    layout: Layout
    key: Sequence[str] = ()


@dataclass(frozen=True)
class _Load:
    number: int
    mode: str
    label: str | None = None

    @classmethod
    def parse(cls, folder_name: str) -> "_Load":
        number, *rest = folder_name.removeprefix(f"{_LOAD_COLUMN}=").split(".")
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.mode}" + (
            f".{self.label}" if self.label else ""
        )


class Table:
    """A table stored in a folder. Writes take an optional `label`, which `holds` uses to detect committed writes."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._completed: set[_Load] = set()
        self._shapes: dict[_Load, _LoadMetadata] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        rows = self.read_if_exists()
        if rows is None:
            raise FileNotFoundError(f"nothing has been loaded into {self.folder.path}")
        return rows

    def read_if_exists(self) -> DataFrame | None:
        """Return the current snapshot of the table, or None if no load has been committed."""
        loads = self._live_loads()
        if not loads:
            return None
        metadata = self._shape(loads[-1])
        rows = self._scan(loads, metadata)
        if merges := [load for load in loads if load.mode == "merge"]:
            rows = self._without_superseded(rows, merges).where(
                ~F.col(ACTION).eqNullSafe(DELETE)
            )
        return rows.select(*map(quoted_col, metadata.columns.names))

    def newest_rows(
        self, time_column: str, time_only: bool = False
    ) -> DataFrame | None:
        """Return a subset of rows that includes the maximum `time_column`, for computing a high-water mark.

        Rows are filtered to those at or after the last load's maximum time, so Spark can skip most other data.
        With `time_only`, only that column is returned, and the last load is read just once unless merges are pending.
        Returns None if the table or column does not exist.
        """
        loads = self._live_loads()
        if not loads or time_column not in self._shape(loads[-1]).columns.names:
            return None
        metadata = self._shape(loads[-1])
        rows = self.read().select(time_column if time_only else "*")
        if time_only and len(loads) == 1:
            return rows
        last_load_df = self._scan(loads[-1:], metadata).where(
            ~F.col(ACTION).eqNullSafe(DELETE)
        )
        max_time = last_load_df.agg(F.max(time_column).cast("string")).first()[0]
        if max_time is None:
            return rows
        lower_bound = F.lit(max_time).cast(rows.schema[time_column].dataType)
        if time_only and not self.pending_merges():
            # The lower bound is the last load's maximum, so only earlier loads need scanning for a later time.
            newer_df = (
                self._scan(loads[:-1], metadata)
                .where(F.col(time_column) > lower_bound)
                .select(time_column)
            )
            return newer_df.union(
                self.folder.spark.range(1, numPartitions=1).select(lower_bound)
            )
        return rows.where(F.col(time_column) >= lower_bound)

    def create(self, schema: StructType | str, layout: Layout = Layout()) -> None:
        """Create an empty table if it does not exist. Rows added later are conformed to this schema."""
        if not self._live_loads():
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            )
            self.replace(
                self.folder.spark.range(0).select(*null_columns), layout=layout
            )

    def replace(
        self, rows: DataFrame, label: str | None = None, layout: Layout = Layout()
    ) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        loads = self._live_loads()
        self._write(
            rows,
            "replace",
            label,
            _LoadMetadata(
                rows.schema, self._shape(loads[-1]).layout if loads else layout
            ),
        )

    def append(
        self, rows: DataFrame, label: str | None = None, layout: Layout = Layout()
    ) -> None:
        """Append rows, matching columns by name. Fail if a value cannot be cast losslessly to the target type."""
        loads = self._live_loads()
        metadata = (
            replace(self._shape(loads[-1]), key=())
            if loads
            else _LoadMetadata(rows.schema, layout)
        )
        self._write(
            rows.select(*self._fitted(rows, metadata.columns)),
            "append",
            label,
            metadata,
        )

    def merge(
        self, changes_df: DataFrame, key: Sequence[str], label: str | None = None
    ) -> None:
        """Insert, update and delete by `key`, according to each row's `ACTION`.

        This is merge-on-read: only the changes are written, and readers filter out superseded rows until `compact`.
        """
        loads = self._live_loads()
        if not loads:
            raise FileNotFoundError(
                f"there is no table at {self.folder.path} to merge into"
            )
        metadata = replace(self._shape(loads[-1]), key=key)
        self._write(
            changes_df.select(
                *self._fitted(changes_df.drop(ACTION), metadata.columns), ACTION
            ),
            "merge",
            label,
            metadata,
        )

    def compact(self) -> None:
        """Rewrite the table as a single load, so readers have no merges to apply and fewer files to open."""
        rows, loads = self.read(), self._live_loads()
        layout = self._shape(loads[-1]).layout
        resized_layout = layout.with_buckets(
            max(layout.buckets, estimate_bucket_count(self._files(loads)))
        )
        self._write(rows, "replace", None, _LoadMetadata(rows.schema, resized_layout))

    def pending_merges(self) -> int:
        """Return the number of merges that must be applied on read."""
        return sum(load.mode == "merge" for load in self._live_loads())

    def needs_compaction(self, max_loads: int) -> bool:
        """Return whether the table is due for compaction.

        It is due when it has more than `max_loads` live loads, or at least `_MERGE_COUNT_THRESHOLD` merges
        that together account for over half of its size.
        """
        loads = self._live_loads()
        merges = [load for load in loads if load.mode == "merge"]
        if len(loads) > max_loads or len(merges) < _MERGE_COUNT_THRESHOLD:
            return len(loads) > max_loads
        return 2 * estimate_input_bytes(self._files(merges)) > estimate_input_bytes(
            self._files(loads)
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {load.label for load in self._completed_loads() if load.label}

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def removable_paths(self) -> list[str]:
        """List paths that predate the last replace and are unused by new readers. Deletion is left to the caller.

        For a committed load with a label, only the data is listed, since its folder and marker record the commit.
        """
        live_loads, paths = self._live_loads(), []
        for load in (
            load
            for load in self._loads()
            if live_loads and load.number < live_loads[0].number
        ):
            folder = self._folder(load)
            if load.label and load in self._completed:
                paths += [
                    (folder / name).path
                    for name in folder.children()
                    if name != _SUCCESS_MARKER
                ]
            else:
                paths.append(folder.path)
        return paths

    def _loads(self) -> list[_Load]:
        return [_Load.parse(name) for name in self.folder.children(f"{_LOAD_COLUMN}=*")]

    def _completed_loads(self) -> list[_Load]:
        loads = self._loads()
        unconfirmed_loads = (load for load in loads if load not in self._completed)
        self._completed |= {
            load
            for load in unconfirmed_loads
            if (self._folder(load) / _SUCCESS_MARKER).exists()
        }
        return [load for load in loads if load in self._completed]

    def _live_loads(self) -> list[_Load]:
        """Return the committed loads, starting from the most recent replace."""
        loads = self._completed_loads()
        last_replace_number = max(
            (load.number for load in loads if load.mode == "replace"), default=0
        )
        return [load for load in loads if load.number >= last_replace_number]

    def _folder(self, load: _Load) -> Folder:
        return self.folder / f"{_LOAD_COLUMN}={load.name}"

    def _shape(self, load: _Load) -> _LoadMetadata:
        if load not in self._shapes:
            self._shapes[load] = self._read_shape(self._folder(load))
        return self._shapes[load]

    @staticmethod
    def _read_shape(folder: Folder) -> _LoadMetadata:
        if marker_bytes := folder.read_file(_SUCCESS_MARKER):
            marker_data = json.loads(marker_bytes)
            return _LoadMetadata(
                StructType.fromJson(marker_data["columns"]),
                Layout(**marker_data["layout"]),
                marker_data["key"],
            )
        # Version 0.1 used Spark's empty marker and stored the merge key in the Parquet schema metadata.
        schema = folder.spark.read.parquet(folder.path).schema
        key = schema[ACTION].metadata["key"] if ACTION in schema.names else ()
        return _LoadMetadata(
            StructType([field for field in schema if field.name != ACTION]),
            Layout(),
            key,
        )

    def _fitted(self, rows: DataFrame, columns: StructType) -> list[Column]:
        if set(rows.columns) != set(columns.names):
            raise ValueError(
                f"{self.folder.path} has the columns {columns.names}, not {rows.columns}"
            )
        return [_cast_lossless(rows.schema[field.name], field) for field in columns]

    def _scan(self, loads: Sequence[_Load], metadata: _LoadMetadata) -> DataFrame:
        layout = metadata.layout
        partition_columns = (
            [_LOAD_COLUMN, _PARTITION_COLUMN] if layout.partition_by else [_LOAD_COLUMN]
        )
        schema = StructType(
            [
                *metadata.columns,
                *(
                    StructField(name, StringType())
                    for name in (ACTION, *partition_columns)
                ),
            ]
        )
        if layout.buckets:
            rows = read_bucketed(
                self.folder, schema, partition_columns, layout.bucket_by, layout.buckets
            )
            rows = rows.where(F.col(_LOAD_COLUMN).isin([load.name for load in loads]))
        else:
            reader = self.folder.spark.read.schema(schema).option(
                "basePath", self.folder.path
            )
            rows = reader.parquet(*(self._folder(load).path for load in loads))
        return (
            rows.withColumn(layout.partition_by, F.col(_PARTITION_COLUMN))
            if layout.partition_by
            else rows
        )

    def _files(self, loads: Sequence[_Load]) -> DataFrame:
        """Scan the files directly, bypassing the catalog so that Spark has size statistics for them."""
        return self._scan(loads, replace(self._shape(loads[-1]), layout=Layout()))

    def _without_superseded(
        self, rows: DataFrame, merges: Sequence[_Load]
    ) -> DataFrame:
        metadata = self._shape(merges[-1])
        is_tombstone = (
            F.col(_PARTITION_COLUMN) == _TOMBSTONE_PARTITION
            if metadata.layout.partition_by
            else F.col(ACTION) != INSERT
        )
        equi_join_keys = (
            metadata.layout.bucket_by if metadata.layout.buckets else metadata.key
        )
        aliases = {
            name: f"_removed_{i}"
            for i, name in enumerate(
                unique_names([_LOAD_COLUMN], metadata.key, equi_join_keys)
            )
        }
        tombstones_df = (
            self._scan(merges, metadata)
            .where(is_tombstone)
            .select(*map(quoted_col, aliases))
            .toDF(*aliases.values())
        )

        def build_join_condition(name: str) -> Column:
            row_value = quoted_col(name)
            tombstone_value = F.col(aliases[name])
            if name == _LOAD_COLUMN:
                return row_value < tombstone_value
            # Spark uses buckets only if the equi-join keys match the bucket columns, so other keys use a range predicate.
            return (
                row_value == tombstone_value
                if name in equi_join_keys
                else row_value.between(tombstone_value, tombstone_value)
            )

        return rows.join(
            tombstones_df, all_of(map(build_join_condition, aliases)), "left_anti"
        )

    def _write(
        self, rows: DataFrame, mode: str, label: str | None, metadata: _LoadMetadata
    ) -> None:
        if label and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label takes letters, digits, '-' and '_' only: {label!r}"
            )
        # Never reuse a failed load's number, since its folder may contain partial output.
        load = _Load(
            max((load.number for load in self._loads()), default=0) + 1, mode, label
        )
        folder = self._folder(load)
        layout = metadata.layout
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        if layout.partition_by:
            rows = _assign_partitions(rows, layout.partition_by)
            options = options | {"partitionBy": _PARTITION_COLUMN}
        if layout.buckets:
            write_bucketed(rows, folder, layout.bucket_by, layout.buckets, **options)
        else:
            rows.write.save(folder.path, "parquet", **options)
        marker_data = {
            "columns": metadata.columns.jsonValue(),
            "layout": asdict(layout),
            "key": metadata.key,
        }
        folder.add_file(_SUCCESS_MARKER, json.dumps(marker_data).encode())
        self._completed.add(load)
        self._shapes[load] = metadata


def _assign_partitions(rows: DataFrame, partition_by: str) -> DataFrame:
    """Add the partition column. Updates and deletes emit tombstones to a dedicated partition that all readers scan."""
    if ACTION not in rows.columns:
        return rows.withColumn(_PARTITION_COLUMN, quoted_col(partition_by))
    insert_entry = F.struct(
        F.lit(INSERT).alias(ACTION), quoted_col(partition_by).alias(_PARTITION_COLUMN)
    )
    tombstone_entry = F.struct(
        F.lit(DELETE).alias(ACTION),
        F.lit(_TOMBSTONE_PARTITION).alias(_PARTITION_COLUMN),
    )
    entries = F.array(
        F.when(F.col(ACTION) != DELETE, insert_entry),
        F.when(F.col(ACTION) != INSERT, tombstone_entry),
    )
    return rows.select(
        *map(quoted_col, rows.drop(ACTION).columns), F.inline(F.array_compact(entries))
    )


def _cast_lossless(source_field: StructField, target_field: StructField) -> Column:
    """Cast a column to the target type, failing the job if a value does not round-trip unchanged."""
    value = quoted_col(source_field.name)
    target_type = target_field.dataType.simpleString()
    if source_field.dataType.simpleString() == target_type:
        return value
    cast_value = value.try_cast(target_field.dataType)
    if source_field.dataType.simpleString() == "void":
        return cast_value.alias(source_field.name)
    cast_error = F.raise_error(
        F.lit(f"column {source_field.name} has a value that {target_type} cannot hold")
    )
    return (
        F.when(cast_value.try_cast(source_field.dataType).eqNullSafe(value), cast_value)
        .otherwise(cast_error)
        .alias(source_field.name)
    )
