"""Utilities for processing Arrow batches in Spark tasks with bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import strongroom
from strongroom.llm.arrays import lengths_to_offsets, run_offsets
from strongroom.sources.scratch import create_app_scoped_folder

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, object]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str, *args
) -> DataFrame:
    """Run `func(batches, *args)` on each partition.

    `func` yields dicts keyed by the column names in `schema`. Missing columns are filled with nulls.
    """
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @wraps(func, assigned=["__name__"], updated=[])
    def process_partition(batches):
        for columns in func(batches, *args):
            null_columns = dict.fromkeys(
                arrow_schema.names, pa.nulls(len(next(iter(columns.values()))))
            )
            yield pa.RecordBatch.from_pydict(null_columns | columns, arrow_schema)
        # The Python worker is reused, and its next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Batches, column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks holding about `chunk_bytes` of a text or binary column. Rows are never split."""
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 16
        )
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer = []
            remaining_bytes = chunk_bytes
            start = end
        if start < len(batch):
            buffer.append(pa.concat_batches([batch[start:]]))
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def iter_groups(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Iterate over (key value, batch iterator) pairs. The input must be sorted by the integer column `key`."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group spans multiple batches. Group sizes must be bounded."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        buffer = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from buffer


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(strongroom.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_app_scoped_folder(spark, "code")
        zip_name = f"strongroom-{uuid.uuid4().hex}.zip"
        folder.add_file(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).uri)
    _contexts_with_package.add(spark.sparkContext)
