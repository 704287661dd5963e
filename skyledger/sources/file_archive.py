"""Restore an input directory from a table that holds one file per row."""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from skyledger import storage


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``file_text`` unchanged, as UTF-8, under its ``file_name`` in a shared directory.

    Spark's writers generate their own file names, so the executors write through Arrow instead.
    Each file is written to a temporary path and then renamed, so task retries are idempotent.
    """
    storage.make_folder(files_df.sparkSession, folder)
    uri = storage.arrow_uri(storage.qualified_uri(files_df.sparkSession, folder))
    written_df = files_df.select("file_name", "file_text").mapInArrow(
        partial(_write_files, uri), "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"Not a plain file name: {name!r}")
            temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            filesystem.move(temp_path, f"{folder}/{name}")
        yield batch.select(["file_name"])
