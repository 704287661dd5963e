"""Build the monthly summary using only files that pass the quality check."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import size

from skyledger.operators.lookup import Lookup
from skyledger.operators.summary import combine_partials, raw_partials
from skyledger.plans.input_checks import check_quality
from skyledger.plans.summary_job import RowCounts, publish_partials
from skyledger.sinks.snapshots import ROWS_PER_FILE
from skyledger.sources.by_name import read_by_name
from skyledger.sources.input_folder import InputFolder


def held_files_path(output_path: str, execution_date: date) -> str:
    """Return the path of the report listing a run's excluded files and their issues."""
    return f"{output_path}/held_files_{execution_date.isoformat()}"


def run_gated_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    rows_per_file: int = ROWS_PER_FILE,
) -> RowCounts:
    """Exclude files with quality issues, list them next to the snapshot, and summarize the rest.

    Columns are matched by header name, so reordered columns load correctly. Failing files are
    filtered out after monthly aggregation, so individual readings are never shuffled for the join
    with the file list. Files that arrive after the check are left for the next run.
    """
    folder = InputFolder(spark, input_path)
    report = check_quality(folder)
    report.issues.write.parquet(
        held_files_path(output_path, execution_date), mode="overwrite"
    )

    file_status = report.files.withColumn("passes", size("issues") == 0).drop("issues")
    partials = raw_partials(read_by_name(folder), "file_name")
    passed = (
        Lookup(file_status, ["file_name"], "data_rows")
        .attach(partials, "inner")
        .filter("passes")
    )
    combined = combine_partials(passed)
    return publish_partials(
        combined, output_path, execution_date, rows_per_file=rows_per_file
    )
