"""Queries that replay the archive to streaming jobs in three batches, with restarts in between."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.common_sql import (
    CURVE_SQL,
    FOLDER_SQL,
    MEASURES_SQL,
    TOKENS_SQL,
    valid_rows_sql,
    summary_sql,
    finite_values_sql,
)
from skyledger.queries.inputs import EXECUTION_DATE
from skyledger.sinks.snapshots import read_snapshot
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder
from skyledger.streaming.csv_jobs import CleanIngest, IncrementalSummary
from skyledger.streaming.monitors import BaselineAlerts, QualityAlerts
from skyledger.streaming.replay import JobFactory, land_files, replay_observations
from skyledger.streaming.views import DistinctReadings, LatestConditions, WeeklySummary


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily snapshots incrementally as CSV files arrive and return the latest one.

    Each run reads only new files, but its snapshot matches the batch summary job's output for all
    files received so far.
    """
    input_folder = InputFolder(spark, scratch_folder(spark, "input"))
    job = IncrementalSummary(input_folder, scratch_folder(spark, "job"))
    output_dir = scratch_folder(spark, "output")
    for batch_index in land_files(
        load_table(spark, data_dir, "raw_files"), input_folder.path
    ):
        execution_date = EXECUTION_DATE + timedelta(days=batch_index)
        job.publish(output_dir, execution_date)
    return read_snapshot(spark, output_dir, execution_date)


INCREMENTAL_SUMMARY_SQL = (
    f"WITH {FOLDER_SQL}, {summary_sql('by_position')} FROM summary"
)


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving CSV files into a typed table and return it. Invalid rows are quarantined."""
    input_folder = InputFolder(spark, scratch_folder(spark, "input"))
    job = CleanIngest(input_folder, scratch_folder(spark, "job"))
    for _ in land_files(load_table(spark, data_dir, "raw_files"), input_folder.path):
        job.catch_up()
    return job.read()


STREAM_CLEAN_INGEST_SQL = f"""
WITH {FOLDER_SQL}, {valid_rows_sql("by_position")}
SELECT file_name, city, obs_day, year, month, {MEASURES_SQL} FROM kept
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for source files with over 10% missing values in a required column.

    An alert clears when later rows from the same file bring the rate back within the threshold.
    """
    return _replay(spark, data_dir, QualityAlerts)


STREAM_QUALITY_ALERTS_SQL = f"""
WITH flags AS (
    SELECT source_file, coalesce(COLUMNS('^(obs_date|city)$'), '') IN ({TOKENS_SQL}),
           coalesce(isnan(COLUMNS('^(temperature|rainfall|humidity)$')), true)
    FROM observations
)
SELECT source_file, column_name, count(*) AS data_rows, count(*) FILTER (lacks) AS missing_rows,
       100 * missing_rows / data_rows AS missing_pct
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE lacks)
GROUP BY source_file, column_name HAVING missing_rows * 10 > data_rows
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings across all batches.

    The deduplication key is city, date and all five measures, so conflicting rows are all retained.
    """
    return _replay(spark, data_dir, DistinctReadings)


STREAM_DROP_REPEATS_SQL = f"""
WITH {valid_rows_sql()} SELECT DISTINCT city, obs_day, {MEASURES_SQL} FROM kept
"""


def stream_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly metrics per city, updating past weeks with late-arriving rows."""
    return _replay(spark, data_dir, WeeklySummary)


STREAM_WEEKLY_SUMMARY_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, date_trunc('week', obs_day)::DATE AS week_start, count(*) AS kept_rows,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       sum(rainfall) FILTER (isfinite(rainfall)) AS total_rainfall
FROM kept GROUP BY ALL
"""


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finite value per city and measure.

    Missing values and late-arriving rows for earlier dates never overwrite the current value.
    """
    return _replay(spark, data_dir, LatestConditions)


STREAM_LATEST_CONDITIONS_SQL = f"""
WITH {valid_rows_sql()}, {finite_values_sql()}
SELECT city, measure, obs_day, obs_id, reading FROM finite_values WHERE obs_day <= arrived_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY city, measure ORDER BY obs_day DESC, arrived_at DESC, obs_id DESC
) = 1
"""


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each temperature over nine degrees from its city's seasonal baseline."""
    cities = load_table(spark, data_dir, "cities")
    return _replay(spark, data_dir, partial(BaselineAlerts, cities=cities))


STREAM_BASELINE_ALERTS_SQL = f"""
WITH {valid_rows_sql()}
SELECT obs_id, city, obs_day, temperature, {CURVE_SQL} + temp_offset AS baseline,
       temperature - baseline AS residual
FROM kept JOIN cities USING (city) WHERE isfinite(temperature) AND round(abs(residual), 6) > 9
"""


def _replay(spark: SparkSession, data_dir: str, make_job: JobFactory) -> DataFrame:
    observations = load_table(spark, data_dir, "observations")
    return replay_observations(observations, scratch_folder(spark, "replay"), make_job)
