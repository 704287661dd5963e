"""Build a dated snapshot of the monthly summary from a folder of CSV files."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from skyledger.functions.numbers import total
from skyledger.operators.summary import finalize_summary, raw_partials
from skyledger.sinks.snapshots import (
    ROWS_PER_FILE,
    target_file_count,
    snapshot_path,
    write_snapshot,
)
from skyledger.sources.input_folder import InputFolder
from skyledger.storage import cached

logger = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Input, post-cleaning and summary row counts for a run."""

    rows_read: int
    rows_kept: int
    summary_rows: int


def run_summary_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    num_files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> RowCounts:
    """Summarize all input files, mapping columns by position.

    ``execution_date`` only names the snapshot; it does not filter the input. ``num_files`` sets the
    number of output files. The default is one, or more if the summary exceeds ``rows_per_file`` rows.
    """
    readings = InputFolder(spark, input_path).readings()
    return publish_readings(
        readings, output_path, execution_date, num_files, rows_per_file
    )


def publish_readings(
    readings: DataFrame,
    output_path: str,
    execution_date: date,
    num_files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> RowCounts:
    """Summarize raw readings in a single scan and publish the result."""
    partials = raw_partials(readings)
    return publish_partials(
        partials, output_path, execution_date, num_files, rows_per_file
    )


def publish_partials(
    partials: DataFrame,
    output_path: str,
    execution_date: date,
    num_files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> RowCounts:
    """Publish the summary of the partial aggregates that have a non-null month and city.

    The partials are materialized before any existing snapshot for the date is overwritten, so
    unreadable input leaves that snapshot intact.
    """
    is_valid = col("year").isNotNull() & col("city").isNotNull()
    row_count = col("kept_rows")
    with cached(partials):
        totals_df = partials.agg(
            total(row_count), total(when(is_valid, row_count)), count_if(is_valid)
        )
        counts = RowCounts(*totals_df.first())
        logger.info("Read %d rows and kept %d", counts.rows_read, counts.rows_kept)
        num_files = num_files or target_file_count(counts.summary_rows, rows_per_file)
        write_snapshot(
            finalize_summary(partials.filter(is_valid)),
            output_path,
            execution_date,
            num_files,
        )
    path = snapshot_path(output_path, execution_date)
    logger.info("Wrote %d rows to %s", counts.summary_rows, path)
    return counts
