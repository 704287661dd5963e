"""Shared storage utilities and intermediate results that survive executor loss.

All operations use the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"


class ManagedFolder:
    """A uniquely named folder owned by this application, which never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self, entry: str = "") -> None:
        """Recursively delete ``entry``, or the whole folder if no entry is given."""
        fs, hadoop_path = _resolve(self.spark, f"{self.path}/{entry}")
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's file count and total size in bytes, including subfolders."""
    fs, hadoop_path = _resolve(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI, as in Spark's ``_metadata.file_path``."""
    fs, hadoop_path = _resolve(spark, path)
    _, qualified_path = _resolve(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString().rstrip("/")


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow, which requires ASCII and only accepts ``s3:`` for S3."""
    return re.sub(r"^s3[an]:", "s3:", quote(hadoop_uri, safe="%/:@="))


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, using Spark's cached file listing.

    ``DataFrame.inputFiles`` returns the same paths, but fetches them into Python one at a time.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Strip the empty URI authority, which the listing includes but ``_metadata.file_path`` omits.
    uri = regexp_replace("value", "^([^/]*)///", "$1/").alias("uri")
    return DataFrame(listing.toDF(), spark).select(uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet without a schema inference job. Return no rows if no paths are given."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which holds intermediate results.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(
        _new_folder(spark, tempfile.gettempdir(), "session").path
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder and return its path.

    It is deleted at the end of the enclosing :func:`scratch_scope`, or when the application exits.
    """
    folder = _new_folder(spark, shared_folder(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames that read them must not outlive it."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table to truncate lineage and get accurate size stats."""
    table_path = f"{scratch_folder(frame.sparkSession, label)}/rows"
    frame.write.parquet(table_path)
    return read_parquet(frame.sparkSession, frame.schema, table_path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves partitions and row order."""
    sc = frame.sparkSession.sparkContext
    folder = shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _new_folder(spark: SparkSession, parent: str, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, parent, f"skyledger-{label}")
    fs, hadoop_path = _resolve(spark, folder.path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
