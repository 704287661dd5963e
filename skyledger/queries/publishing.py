"""Queries that run the snapshot publishing and table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.daily_run import run_daily
from skyledger.plans.gated_summary import run_gated_summary
from skyledger.plans.history import Run, list_runs, replay_runs
from skyledger.plans.latest_readings import LatestReadings
from skyledger.plans.stored_summary import StoredSummary
from skyledger.plans.summary_job import publish_readings, run_summary_job
from skyledger.plans.yearly_archive import YearlyArchive
from skyledger.queries.common_sql import (
    FOLDER_SQL,
    MEASURES_SQL,
    QUALITY_SQL,
    valid_rows_sql,
    summary_sql,
)
from skyledger.queries.inputs import EXECUTION_DATE, restore_input_folder
from skyledger.sinks.snapshots import check_snapshots, read_history, read_snapshot
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder
from skyledger.streaming.replay import split_by_arrival


def summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on the input folder and return its dated snapshot.

    Columns are read by position. Rows without a valid date or city are dropped, nulls are imputed
    with the city mean, and mean temperature, total rainfall and mean humidity are computed monthly.
    """
    output_dir = scratch_folder(spark, "output")
    run_summary_job(
        spark, restore_input_folder(spark, data_dir).path, output_dir, EXECUTION_DATE
    )
    return read_snapshot(spark, output_dir, EXECUTION_DATE)


SUMMARY_JOB_SQL = f"WITH {FOLDER_SQL}, {summary_sql('by_position')} FROM summary"


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dated summary snapshot of the full archive and read it back."""
    output_dir = scratch_folder(spark, "output")
    publish_readings(
        load_table(spark, data_dir, "observations"), output_dir, EXECUTION_DATE
    )
    return read_snapshot(spark, output_dir, EXECUTION_DATE)


PARQUET_SNAPSHOT_SQL = f"WITH {summary_sql()} FROM summary"


def validated_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return its audit record.

    The steps are input validation, quality check, summary and output validation. Quality issues
    only produce warnings. The run fails if there are no input files or the snapshot is empty.
    """
    output_dir = f"{scratch_folder(spark, 'output')}/snapshots"
    audit = run_daily(
        spark, restore_input_folder(spark, data_dir).path, output_dir, EXECUTION_DATE
    )
    return audit.to_frame(spark)


VALIDATED_DAILY_RUN_SQL = f"""
WITH {QUALITY_SQL}, {summary_sql("by_position")}
SELECT DATE '{EXECUTION_DATE}' AS execution_date,
       (SELECT count(*) FROM input_files) AS input_files,
       (SELECT count(*) FROM data_lines) AS total_rows,
       (SELECT count(*) FROM issues) AS issue_count,
       (SELECT count(*) FROM kept) AS kept_rows,
       count(*) AS summary_rows, count(DISTINCT city) AS summary_cities
FROM summary
"""


def quality_gated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a snapshot built only from files that pass the quality check.

    Rejected files contribute to no rows or means. They are listed with their issues alongside the
    snapshot.
    """
    output_dir = scratch_folder(spark, "output")
    run_gated_summary(
        spark, restore_input_folder(spark, data_dir).path, output_dir, EXECUTION_DATE
    )
    return read_snapshot(spark, output_dir, EXECUTION_DATE)


QUALITY_GATED_SUMMARY_SQL = f"""
WITH {QUALITY_SQL},
passed AS (FROM by_name ANTI JOIN issues USING (file_name)), {summary_sql("passed")}
FROM summary
"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs and return their snapshots, each as of the run's start time.

    This shows what consumers saw on each date. A rerun overwrites that date's earlier snapshot.
    """
    output_dir, _ = _replay_daily_runs(spark, data_dir)
    return read_history(spark, output_dir)


_HISTORY_SQL = f"""
seen AS (
    SELECT execution_date, o.*
    FROM (SELECT execution_date, max(started_at) AS started_at FROM daily_runs GROUP BY ALL)
    JOIN observations AS o ON arrived_at <= started_at
), {summary_sql("seen", "execution_date, city")}"""

SNAPSHOT_HISTORY_SQL = f"""
WITH {_HISTORY_SQL} SELECT execution_date, * EXCLUDE (execution_date) FROM summary
"""


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot status for every date from the first run to the last.

    The status is ``ok``, ``empty`` or ``missing``, based only on that date's files, so a skipped
    run is detected even when the output folder contains other snapshots.
    """
    output_dir, runs = _replay_daily_runs(spark, data_dir)
    dates = [run.execution_date for run in runs]
    return check_snapshots(
        spark, output_dir, min(dates, default=None), max(dates, default=None)
    )


VALIDATE_SNAPSHOTS_SQL = f"""
WITH {_HISTORY_SQL},
published AS (
    SELECT execution_date, count(city) AS summary_rows, count(DISTINCT city) AS summary_cities
    FROM (SELECT DISTINCT execution_date FROM daily_runs) LEFT JOIN summary USING (execution_date)
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(execution_date), max(execution_date), INTERVAL 1 DAY))::DATE
        AS execution_date
    FROM daily_runs
)
SELECT execution_date,
       CASE WHEN summary_rows > 0 THEN 'ok' WHEN summary_rows = 0 THEN 'empty' ELSE 'missing' END
           AS status,
       summary_rows, summary_cities
FROM days LEFT JOIN published USING (execution_date)
"""


def latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the latest-readings table in batches and return the result.

    For each city and date, the last row to arrive overwrites all columns, even with nulls.
    """
    table = LatestReadings(spark, scratch_folder(spark, "latest"))
    for batch in split_by_arrival(load_table(spark, data_dir, "observations")):
        table.merge(batch)
    return table.read().drop("arrived_at")


LATEST_READING_UPSERT_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, obs_day, obs_id, source_file, {MEASURES_SQL} FROM kept
QUALIFY row_number() OVER (PARTITION BY city, obs_day ORDER BY arrived_at DESC, obs_id DESC) = 1
"""


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact the yearly archive, then return every row with its year.

    Each batch appends a small file to every year partition it touches. Compaction merges these
    files without changing any rows.
    """
    archive = YearlyArchive(spark, scratch_folder(spark, "archive"))
    for batch in split_by_arrival(load_table(spark, data_dir, "observations")):
        archive.append(batch)
    archive.compact()
    return archive.read()


COMPACT_ARCHIVE_SQL = f"""
WITH {valid_rows_sql()}
SELECT obs_id, year(obs_day)::INT AS archive_year, obs_date, city, {MEASURES_SQL}, source_file,
       arrived_at
FROM dated
"""


def summary_after_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's stored summary after applying file overwrites and deletes.

    Only the latest change per file applies. Its old rows are fully removed, including from the
    city means.
    """
    summary = StoredSummary(spark, scratch_folder(spark, "summary"))
    summary.build(load_table(spark, data_dir, "observations"))
    summary.apply_changes(
        load_table(spark, data_dir, "file_changes"),
        load_table(spark, data_dir, "reissued_rows"),
    )
    return summary.read()


SUMMARY_AFTER_FILE_CHANGES_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (source_file) * FROM file_changes ORDER BY changed_at DESC, change_id DESC
),
current_rows AS (
    SELECT obs_date, city, {MEASURES_SQL} FROM observations ANTI JOIN latest USING (source_file)
    UNION ALL
    SELECT obs_date, city, {MEASURES_SQL} FROM reissued_rows JOIN latest USING (change_id)
    WHERE NOT is_deleted
), {summary_sql("current_rows")}
FROM summary
"""


def _replay_daily_runs(spark: SparkSession, data_dir: str) -> tuple[str, list[Run]]:
    output_dir = scratch_folder(spark, "output")
    runs = list_runs(load_table(spark, data_dir, "daily_runs"))
    replay_runs(load_table(spark, data_dir, "observations"), runs, output_dir)
    return output_dir, runs
