"""Folder operations on any file system configured for the Spark session."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop `Path` object in the JVM."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop `FileSystem` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, for use outside the JVM."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return sorted(status.getPath().getName() for status in matches)

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file under a name that Spark ignores, then rename it so readers never see a partial write."""
        temp_file = self / f"_{name}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
