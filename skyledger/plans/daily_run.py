"""The daily pipeline: input check, quality check, summary and output validation."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.bootstrap import bootstrap_input
from skyledger.plans.input_checks import check_quality
from skyledger.plans.summary_job import publish_readings
from skyledger.session import create_small_df
from skyledger.sinks.snapshots import ROWS_PER_FILE, require_snapshot
from skyledger.sources.input_folder import InputFolder


class RunAudit(NamedTuple):
    """Audit record for one run: input counts and the counts read back from its snapshot."""

    execution_date: date
    input_files: int
    total_rows: int
    issue_count: int
    kept_rows: int
    summary_rows: int
    summary_cities: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        count_fields = ", ".join(f"{name} bigint" for name in self._fields[1:])
        return create_small_df(spark, [self], f"execution_date date, {count_fields}")


def run_daily(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    sample_cities: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> RunAudit:
    """Run the pipeline for one execution date and return its audit record.

    An error stops all later steps, and a retry leaves one complete snapshot. Quality issues only
    log warnings. A folder with no input files raises an error, unless ``sample_cities`` is given to
    generate sample data. All steps share one file listing, so files that arrive mid-run are left
    for the next run.
    """
    folder = InputFolder(spark, input_path)
    if sample_cities is not None:
        bootstrap_input(folder, sample_cities)
    file_count = folder.count_files()
    if file_count == 0:
        raise FileNotFoundError(f"There is no CSV file in {input_path}")

    report = check_quality(folder)
    readings = folder.readings()
    counts = publish_readings(
        readings, output_path, execution_date, rows_per_file=rows_per_file
    )
    snapshot = require_snapshot(spark, output_path, execution_date)
    return RunAudit(
        execution_date,
        file_count,
        report.total_rows,
        report.issue_count,
        counts.rows_kept,
        snapshot.summary_rows,
        snapshot.summary_cities,
    )
