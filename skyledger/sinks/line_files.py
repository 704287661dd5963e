"""Write lines of text to many small files on a mounted disk.

Without its native library, Hadoop spawns a ``chmod`` process for every file and directory it
creates there, which takes longer than writing a small file. Tasks write through Arrow instead.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from skyledger import storage

_STAGED_FILES_SCHEMA = "folder string, draft string"


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted disk rather than HDFS or an object store."""
    return storage.qualified_uri(spark, path).startswith("file:")


@contextmanager
def drafted(
    lines: DataFrame, parent: str, header: str, max_lines: int
) -> Iterator[DataFrame]:
    """Stage files in a hidden directory under ``parent`` and yield a manifest for :func:`publish`.

    ``lines`` has a ``folder`` column and a binary ``line`` column that includes the terminator.
    Consecutive rows of a partition with the same folder are written to files of up to ``max_lines``
    lines. Files staged by failed tasks are never published.
    """
    staging = storage.ManagedFolder(lines.sparkSession, parent, "_drafts")
    write_fn = partial(
        _write_staged_files,
        _uri(staging.spark, staging.path),
        header.encode(),
        max_lines,
    )
    try:
        lines.select("folder", "line").mapInArrow(
            write_fn, _STAGED_FILES_SCHEMA
        ).write.parquet(f"{staging.path}/list")
        yield storage.read_parquet(
            staging.spark, _STAGED_FILES_SCHEMA, f"{staging.path}/list"
        )
    finally:
        staging.remove()


def publish(staged_df: DataFrame, path: str) -> None:
    """Move each staged file into its subdirectory of ``path`` and write a ``_SUCCESS`` marker."""
    spark = staged_df.sparkSession
    success_marker = f"{path}/_SUCCESS"
    storage.make_folder(spark, path)
    committed_df = staged_df.mapInArrow(
        partial(_commit_staged_files, _uri(spark, path)), _STAGED_FILES_SCHEMA
    )
    committed_df.write.format("noop").mode("append").save()
    if not storage.exists(spark, success_marker):
        storage.publish_text(spark, success_marker, "")


def _uri(spark: SparkSession, path: str) -> str:
    return storage.arrow_uri(storage.qualified_uri(spark, path))


def _write_staged_files(
    uri: str, header: bytes, max_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = FileSystem.from_uri(uri)
    attempt_id = uuid.uuid4().hex
    filesystem.create_dir(f"{staging_dir}/{attempt_id}")
    for (folder, file_number), chunks in groupby(
        _iter_line_chunks(batches, max_lines), itemgetter(0, 1)
    ):
        staged_path = (
            f"{staging_dir}/{attempt_id}/part-{attempt_id}-{file_number:05d}.csv"
        )
        with filesystem.open_output_stream(staged_path, compression=None) as stream:
            stream.write(header)
            stream.writelines(chunk for _, _, chunk in chunks)
        yield pa.record_batch({"folder": [folder], "draft": [staged_path]})


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch], max_lines: int
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield ``(folder, file number, buffer)`` for each chunk of consecutive lines of one file."""
    current_folder = None
    file_number = 0
    remaining = 0
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        start = 0
        for folder, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            while start < end:
                if folder != current_folder or remaining == 0:
                    current_folder = folder
                    file_number = file_number + 1
                    remaining = max_lines
                lines = batch["line"][start : min(end, start + remaining)]
                line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                chunk = pc.binary_join(line_list, pa.scalar(b"", lines.type))[0]
                yield folder, file_number, chunk.as_buffer()
                start = start + len(lines)
                remaining = remaining - len(lines)


def _commit_staged_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(uri)
    for batch in batches:
        for folder, staged_path in zip(
            batch["folder"].to_pylist(), batch["draft"].to_pylist()
        ):
            target_path = f"{path}/{folder}/{staged_path.rpartition('/')[2]}"
            # On a task retry, some files may already have been moved.
            if filesystem.get_file_info(target_path).type == FileType.NotFound:
                filesystem.create_dir(f"{path}/{folder}")
                filesystem.move(staged_path, target_path)
        yield batch
