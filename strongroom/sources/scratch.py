"""Scratch folders on storage shared by all executors. These are the only folders that the library deletes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def create_scratch_folder(
    spark: SparkSession, purpose: str, within: Folder | None = None
) -> Folder:
    """Create a uniquely named folder that is deleted when its `scratch_scope` or the application exits."""
    folder = create_app_scoped_folder(spark, purpose, within)
    _scoped_folders.get([]).append(folder)
    return folder


def create_app_scoped_folder(
    spark: SparkSession, purpose: str, within: Folder | None = None
) -> Folder:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = (
        within or _get_shared_folder(spark)
    ) / f"strongroom-{purpose}-{uuid.uuid4().hex}"
    folder.make()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    This keeps long-running streams from filling up shared storage.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.hadoop_path, True)
            folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss and gives Spark accurate size statistics.
    """
    path = (create_scratch_folder(df.sparkSession, "step") / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> Folder:
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder(spark, shared_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, "file://" + tempfile.gettempdir())
