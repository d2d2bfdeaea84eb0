"""Binary file I/O for tasks, on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.fs


def write_file(folder_uri: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file, then rename it, so a lost executor leaves no partial file at the target path.

    Task attempts may overwrite each other's output, so they must write identical bytes for a given name.
    """
    file_system, path = _resolve_path(folder_uri, name)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for reading. Files on a locally mounted file system are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_path(folder_uri, name)
    if isinstance(file_system, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _resolve_path(folder_uri: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    file_system, folder = pyarrow.fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", folder_uri)
    )
    return file_system, f"{folder}/{name}"
