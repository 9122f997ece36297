"""Output folder checks for new archives and token stores, and random access to their files from Spark tasks."""

import io

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from panelworks.storage import folders
from panelworks.storage.files import BUFFER_BYTES, resolve_filesystem


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified URI of an output folder. It must be missing or empty, as data is never overwritten."""
    if folders.list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return folders.qualified_uri(spark, path)


def open_file(file_system: fs.FileSystem, path: str) -> io.BufferedReader:
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)


def read_file_range(uri: str, offset: int, size: int) -> pa.Buffer:
    """Read `size` bytes starting at `offset`. Local files are memory-mapped, so only accessed bytes are loaded."""
    file_system, path = resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        file.seek(offset)
        return file.read_buffer(size)
