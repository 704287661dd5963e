"""CLI subcommands that run the Spark jobs.

Each command's parameters map to CLI options, and those without a default are required. A command
returns the metrics to print on completion.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.numbers import total
from skyledger.operators.generate import sample_cities
from skyledger.plans.bootstrap import bootstrap_input
from skyledger.plans.daily_run import run_daily
from skyledger.plans.gated_summary import run_gated_summary
from skyledger.plans.history import list_runs, replay_runs
from skyledger.plans.input_checks import check_quality
from skyledger.plans.latest_readings import LatestReadings
from skyledger.plans.quarantine import (
    quarantine_malformed_lines,
    quarantine_dropped_rows,
)
from skyledger.plans.stored_summary import StoredSummary
from skyledger.plans.summary_job import run_summary_job
from skyledger.plans.yearly_archive import DEFAULT_FILE_BYTES, YearlyArchive
from skyledger.queries.catalog import all_queries
from skyledger.schema import DEFAULT_SEED, FIRST_DAY, LAST_DAY, MAX_MISSING_PCT
from skyledger.sinks.csv_export import export_by_city
from skyledger.sinks.snapshots import ROWS_PER_FILE, require_snapshot
from skyledger.sources.file_stream import observation_stream
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import TABLE_SCHEMAS, load_table
from skyledger.storage import read_parquet
from skyledger.streaming.csv_jobs import CleanIngest, IncrementalSummary
from skyledger.streaming.job import StreamJob
from skyledger.streaming.monitors import BaselineAlerts, QualityAlerts
from skyledger.streaming.views import DistinctReadings, LatestConditions, WeeklySummary

# Streaming jobs whose only input is the observation stream.
STREAM_VIEWS = {
    "distinct-readings": DistinctReadings,
    "latest-conditions": LatestConditions,
    "quality-alerts": QualityAlerts,
    "weekly-summary": WeeklySummary,
}


def daily_run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    bootstrap: bool = False,
    cities_path: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict:
    """Validate the input, summarise it and validate the resulting snapshot."""
    cities_df = _load_cities(spark, cities_path) if bootstrap else None
    audit = run_daily(
        spark, input_path, output_path, execution_date, cities_df, rows_per_file
    )
    return audit._asdict()


def summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict:
    """Summarise a folder of CSV files into a dated snapshot."""
    counts = run_summary_job(
        spark, input_path, output_path, execution_date, files, rows_per_file
    )
    return counts._asdict()


def gated_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict:
    """Summarise only the files that pass the quality check."""
    counts = run_gated_summary(
        spark, input_path, output_path, execution_date, rows_per_file
    )
    return counts._asdict()


def refresh(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    execution_date: date,
    state_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict:
    """Publish a full snapshot, reading only the files added since the last refresh."""
    job = IncrementalSummary(InputFolder(spark, input_path), state_path)
    return job.publish(output_path, execution_date, rows_per_file)._asdict()


def quality(
    spark: SparkSession,
    input_path: str,
    report_path: str | None = None,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> dict:
    """Check the input files for missing columns and missing values."""
    report = check_quality(InputFolder(spark, input_path), max_missing_pct)
    if report_path:
        report.to_frame().write.parquet(report_path)
    return {"total_rows": report.total_rows, "issue_count": report.issue_count}


def damage(
    spark: SparkSession, input_path: str, output_path: str, report_path: str
) -> dict:
    """Quarantine input lines that are unparseable or have the wrong field count; report per file."""
    report_df = quarantine_malformed_lines(InputFolder(spark, input_path), output_path)
    sum_exprs = [
        total(name).alias(name) for name in report_df.columns if name != "file_name"
    ]
    return _write_report(report_df, report_path).agg(*sum_exprs).first().asDict()


def validate(spark: SparkSession, output_path: str, execution_date: date) -> dict:
    """Fail unless the snapshot for the execution date is readable and non-empty."""
    return require_snapshot(spark, output_path, execution_date)._asdict()


def sample_input(
    spark: SparkSession,
    input_path: str,
    cities_path: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    seed: int = DEFAULT_SEED,
) -> dict:
    """Generate sample readings in the input folder if it contains no CSV files."""
    folder = InputFolder(spark, input_path)
    cities_df = _load_cities(spark, cities_path)
    return {"filled": bootstrap_input(folder, cities_df, first_day, last_day, seed)}


def ingest(
    spark: SparkSession, input_path: str, state_path: str, every: str | None = None
) -> dict:
    """Ingest new CSV files into a typed table, quarantining rows with no date or city."""
    return _run_stream(CleanIngest(InputFolder(spark, input_path), state_path), every)


def maintain(
    spark: SparkSession,
    view: str,
    inbox_path: str,
    state_path: str,
    every: str | None = None,
) -> dict:
    """Incrementally update a materialised view from the observations in a landing folder."""
    return _run_stream(
        STREAM_VIEWS[view](observation_stream(spark, inbox_path), state_path), every
    )


def baseline_alerts(
    spark: SparkSession,
    inbox_path: str,
    state_path: str,
    cities_path: str,
    every: str | None = None,
) -> dict:
    """Raise an alert for each new temperature that deviates too far from its seasonal baseline."""
    stream_df = observation_stream(spark, inbox_path)
    cities_df = _load_cities(spark, cities_path)
    return _run_stream(BaselineAlerts(stream_df, state_path, cities_df), every)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict:
    """Rebuild the snapshot for each archived daily run, using the data as of that run."""
    runs = list_runs(load_table(spark, data_dir, "daily_runs"))
    replay_runs(
        load_table(spark, data_dir, "observations"), runs, output_path, rows_per_file
    )
    return {"execution_dates": sorted({run.execution_date for run in runs})}


def reconcile(
    spark: SparkSession, data_dir: str, output_path: str, report_path: str
) -> dict:
    """Quarantine the observations dropped by cleaning and reconcile row counts per file."""
    report_df = quarantine_dropped_rows(
        load_table(spark, data_dir, "observations"), output_path
    )
    totals_df = _write_report(report_df, report_path).filter(
        col("source_file").isNull()
    )
    return totals_df.drop("source_file").first().asDict()


def export(spark: SparkSession, data_dir: str, output_path: str) -> dict:
    """Export the raw observations as CSV, partitioned by city."""
    path = export_by_city(load_table(spark, data_dir, "observations"), output_path)
    return {"path": path, "files": InputFolder(spark, path).count_files()}


def upsert(spark: SparkSession, data_dir: str, state_path: str) -> dict:
    """Upsert observations into the latest readings table, keyed by city and date."""
    table = LatestReadings(spark, state_path)
    table.merge(load_table(spark, data_dir, "observations"))
    return {"rows": table.read().count()}


def archive(spark: SparkSession, data_dir: str, state_path: str) -> dict:
    """Append raw observations to an archive partitioned by year."""
    yearly_archive = YearlyArchive(spark, state_path)
    yearly_archive.append(load_table(spark, data_dir, "observations"))
    return {"rows": yearly_archive.read().count()}


def compact(
    spark: SparkSession, state_path: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> dict:
    """Compact small files in each yearly archive partition and list superseded folders to expire."""
    yearly_archive = YearlyArchive(spark, state_path)
    return {
        "years": yearly_archive.compact(file_bytes),
        "superseded": yearly_archive.superseded_folders(),
    }


def apply_changes(spark: SparkSession, data_dir: str, state_path: str) -> dict:
    """Apply file overwrites and deletes to a stored summary, building it on the first call."""
    stored_summary = StoredSummary(spark, state_path)
    if not stored_summary.is_built:
        stored_summary.build(load_table(spark, data_dir, "observations"))
    stored_summary.apply_changes(
        load_table(spark, data_dir, "file_changes"),
        load_table(spark, data_dir, "reissued_rows"),
    )
    return {"summary_rows": stored_summary.read().count()}


def query(spark: SparkSession, name: str, data_dir: str, report_path: str) -> dict:
    """Run a named query against the archive and write the result to Parquet."""
    return {
        "rows": _write_report(all_queries()[name](spark, data_dir), report_path).count()
    }


def _load_cities(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_parquet(spark, TABLE_SCHEMAS["cities"], path)
        if path
        else sample_cities(spark)
    )


def _write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a report to Parquet and read it back. ``path`` must not already exist."""
    report_df.write.parquet(path)
    return read_parquet(report_df.sparkSession, report_df.schema, path)


def _run_stream(job: StreamJob, every: str | None) -> dict:
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
    return {"rows": job.read().count()}
