"""Arrow-based file I/O on executors, for file names and formats that Spark's writers do not support."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.skew import repartition_by_keys
from panelworks.storage.folders import qualified_uri
from panelworks.storage.scratch import materialize

BUFFER_BYTES = 1 << 20

_AUXILIARY_FILE_PATTERN = re.compile(r"\..*\.(unfinished|crc)|_SUCCESS")
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "last_modified": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute local path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, renaming a temporary file once the write completes.

    A failed task leaves at most a hidden temporary file, and retries are idempotent.
    """
    if ".." in name.split("/"):
        raise ValueError(f"The file name {name} leads out of its folder")
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(posixpath.dirname(f"{path}/{name}"))
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def _concat_text_by_name(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate `text` by `name` in a sorted batch, using Arrow to avoid per-row processing in Python."""
    runs = pc.run_end_encode(batch["name"])
    texts = batch["text"]
    grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts)
    return zip(
        runs.values.to_pylist(),
        pc.binary_join(grouped, pa.scalar(b"", texts.type)).to_pylist(),
        strict=True,
    )


def write_text_files(
    df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write one file per `name` containing its rows' `text` in sort order, and return the file names.

    Rows are streamed to the output, so no file has to fit in memory.
    """
    uri = qualified_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = []
        chunks = chain.from_iterable(map(_concat_text_by_name, batches))
        for name, file_chunks in groupby(chunks, lambda chunk: chunk[0]):
            with create_file(uri, name) as file:
                file.writelines(text for _, text in file_chunks)
            names.append(name)
        yield pa.record_batch({"name": pa.array(names, pa.string())})

    sorted_df = repartition_by_keys(df, "name").sortWithinPartitions("name", *order_by)
    return materialize(
        sorted_df.select("name", F.col("text").cast("binary")).mapInArrow(
            write_partition, "name string"
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as `file_name, last_modified, size_bytes`, including empty files, which Spark would skip."""
    file_system, path = resolve_filesystem(qualified_uri(spark, folder))
    entries = file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    files = [
        entry
        for entry in entries
        if entry.is_file and not _AUXILIARY_FILE_PATTERN.fullmatch(entry.base_name)
    ]
    names = [posixpath.relpath(file.path, path) for file in files]
    columns = [names, [file.mtime for file in files], [file.size for file in files]]
    return spark.createDataFrame(pa.table(columns, schema=_LISTING_SCHEMA))


def read_text_files(
    files: DataFrame, folder: str, name: str = "file_name"
) -> DataFrame:
    """Add a `body` column with the full text of each row's file. `name` specifies the file name column."""
    uri = qualified_uri(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_filesystem(uri)
        for batch in batches:
            bodies, buffered_size = [], 0
            for files_read, file_name in enumerate(batch[name].to_pylist(), start=1):
                with file_system.open_input_file(f"{path}/{file_name}") as file:
                    bodies.append(file.read().decode(errors="replace"))
                buffered_size += len(bodies[-1])
                if buffered_size >= BUFFER_BYTES or files_read == len(batch):
                    yield batch[files_read - len(bodies) : files_read].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, buffered_size = [], 0

    return repartition_by_keys(files, name).mapInArrow(
        read_partition, f"{files.schema.toDDL()}, body string"
    )
