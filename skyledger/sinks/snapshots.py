"""Dated Parquet snapshots of the monthly summary: ``<output>/weather_summary_<execution date>``."""

import logging
import math
import re
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring_index

from skyledger import storage
from skyledger.functions.numbers import total
from skyledger.operators.summary import SUMMARY_METRICS, MONTH_KEYS
from skyledger.session import run_concurrently, create_small_df

logger = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "weather_summary_"

# Column names and types exposed to downstream consumers of a snapshot.
STORED_COLUMNS = {
    "Year": "int",
    "Month": "int",
    "City": "string",
    "AvgTemperature": "double",
    "TotalRainfall": "double",
    "AvgHumidity": "double",
}

# By default, a snapshot is a single file unless it is too large for one task to sort and write.
ROWS_PER_FILE = 10_000_000

_STORED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STORED_COLUMNS.items())
_SNAPSHOT_NAME_PATTERN = SNAPSHOT_PREFIX + r"(\d{4}-\d\d-\d\d)"

# Spark error classes for a directory with missing or corrupt Parquet files.
_READ_ERROR_CLASSES = (
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_READ_FILE_FOOTER",
    "FAILED_READ_FILE",
)


class SnapshotError(RuntimeError):
    """Raised when an expected snapshot is missing, unreadable or empty."""


class SnapshotCheck(NamedTuple):
    """The validation result for one date's snapshot. Counts are ``None`` if it is missing."""

    execution_date: date
    status: str
    summary_rows: int | None = None
    summary_cities: int | None = None


def snapshot_path(output_path: str, execution_date: date) -> str:
    """Return the snapshot directory for an execution date."""
    return f"{output_path}/{SNAPSHOT_PREFIX}{execution_date.isoformat()}"


def target_file_count(row_count: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Return the number of data files for a snapshot, logging a warning if it exceeds one."""
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row")
    num_files = max(1, math.ceil(row_count / rows_per_file))
    if num_files > 1:
        logger.warning(
            "Splitting a snapshot of %d rows into %d sorted files", row_count, num_files
        )
    return num_files


def write_snapshot(
    summary_df: DataFrame, output_path: str, execution_date: date, num_files: int
) -> None:
    """Write a summary sorted by year, month and city, overwriting only this date's snapshot."""
    (
        summary_df.select(*MONTH_KEYS, *SUMMARY_METRICS)
        .repartitionByRange(num_files, *MONTH_KEYS)
        .sortWithinPartitions(*MONTH_KEYS)
        .toDF(*STORED_COLUMNS)
        .write.parquet(snapshot_path(output_path, execution_date), mode="overwrite")
    )


def read_snapshot(
    spark: SparkSession, output_path: str, execution_date: date
) -> DataFrame:
    """Read one date's snapshot and restore the summary's internal column names."""
    snapshot_df = storage.read_parquet(
        spark, _STORED_SCHEMA, snapshot_path(output_path, execution_date)
    )
    return snapshot_df.toDF(*MONTH_KEYS, *SUMMARY_METRICS)


def snapshot_dates(spark: SparkSession, output_path: str) -> list[date]:
    """List the dates that have a snapshot directory, in ascending order."""
    matches = (
        re.fullmatch(_SNAPSHOT_NAME_PATTERN, name)
        for name in storage.list_names(spark, output_path)
    )
    return [date.fromisoformat(match[1]) for match in matches if match]


def read_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all snapshots in a single scan, adding an ``execution_date`` column."""
    paths = [
        snapshot_path(output_path, day) for day in snapshot_dates(spark, output_path)
    ]
    history_df = storage.read_parquet(spark, _STORED_SCHEMA, *paths)
    path_suffix = substring_index(col("_metadata.file_path"), SNAPSHOT_PREFIX, -1)
    execution_date = substring_index(path_suffix, "/", 1).cast("date")
    return history_df.select(execution_date, *STORED_COLUMNS).toDF(
        "execution_date", *MONTH_KEYS, *SUMMARY_METRICS
    )


def check_snapshot(
    spark: SparkSession, output_path: str, execution_date: date
) -> SnapshotCheck:
    """Validate the snapshot for one execution date.

    The status is ``ok`` if it has rows, ``empty`` if it has none, and ``missing`` if it is absent,
    unreadable or does not match the expected schema.
    """
    path = snapshot_path(output_path, execution_date)
    missing_result = SnapshotCheck(execution_date, "missing")
    if not storage.is_folder(spark, path):
        return missing_result
    try:
        snapshot_df = spark.read.parquet(storage.escape_glob(path))
        if snapshot_df.dtypes != list(STORED_COLUMNS.items()):
            return missing_result
        row_count, city_count = (
            snapshot_df.groupBy("City")
            .count()
            .agg(total("count"), count("City"))
            .first()
        )
    except (PySparkException, Py4JJavaError) as error:
        if any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            return missing_result
        raise
    return SnapshotCheck(
        execution_date, "ok" if row_count else "empty", row_count, city_count
    )


def require_snapshot(
    spark: SparkSession, output_path: str, execution_date: date
) -> SnapshotCheck:
    """Raise if this date's snapshot is missing or empty, regardless of other dates."""
    check = check_snapshot(spark, output_path, execution_date)
    if check.status != "ok":
        raise SnapshotError(
            f"{snapshot_path(output_path, execution_date)} is {check.status}"
        )
    return check


def check_snapshots(
    spark: SparkSession,
    output_path: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return a :class:`SnapshotCheck` row for each day in the inclusive date range.

    The result is empty unless both bounds are given. If they are, an output directory with no
    snapshots raises an error instead of reporting every day as missing.
    """
    checks = []
    if start_date and end_date:
        existing_dates = set(snapshot_dates(spark, output_path))
        if not existing_dates:
            raise SnapshotError(
                f"Output folder {output_path} is missing or holds no snapshot"
            )
        dates = {
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        }
        checks = run_concurrently(
            spark, partial(check_snapshot, spark, output_path), dates & existing_dates
        )
        checks += [SnapshotCheck(day, "missing") for day in dates - existing_dates]
    schema = (
        "execution_date date, status string, summary_rows bigint, summary_cities bigint"
    )
    return create_small_df(spark, sorted(checks), schema)
