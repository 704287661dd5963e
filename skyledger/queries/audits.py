"""Data quality audits of the archive's contents, completeness and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, coverage, sensor_faults
from skyledger.plans.quarantine import quarantine_dropped_rows
from skyledger.queries.common_sql import MEASURES_SQL, valid_rows_sql, finite_values_sql
from skyledger.queries.inputs import load_valid_observations
from skyledger.schema import FIRST_DAY, LAST_DAY, SYMMETRIC_MEASURES
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder

# Defines the calendar CTE: each listed city's expected days, with is_complete null if unreported.
_CALENDAR_SQL = f"""{valid_rows_sql()},
expected AS (
    SELECT city, unnest(generate_series(
        greatest(opened_on, DATE '{FIRST_DAY}'), DATE '{LAST_DAY}', INTERVAL 1 DAY
    ))::DATE AS obs_day
    FROM cities
),
reported AS (
    SELECT city, obs_day, count(*) FILTER (
        isfinite(temperature) AND isfinite(rainfall) AND isfinite(humidity)
    ) > 0 AS is_complete
    FROM kept GROUP BY ALL
),
calendar AS (FROM expected LEFT JOIN reported USING (city, obs_day))"""


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file and in total, and quarantine dropped rows.

    In each result row, rows read equals rows kept plus the rows dropped for each reason.
    """
    observations = load_table(spark, data_dir, "observations")
    return quarantine_dropped_rows(observations, scratch_folder(spark, "output"))


ROW_RECONCILIATION_SQL = f"""
WITH {valid_rows_sql()}
SELECT source_file, count(*) AS rows_read, count(*) - count(obs_date) AS null_date,
       count(obs_date) - count(obs_day) AS invalid_date,
       count(obs_day) FILTER (city IS NULL) AS null_city,
       count(obs_day) FILTER (city IS NOT NULL) AS rows_kept
FROM dated GROUP BY ROLLUP (source_file)
"""


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days with multiple rows, whether exact duplicates or conflicting readings.

    ``versions`` is 1 if all of the day's rows match on every measure. In either case, the summary
    counts every row, so the day's rainfall is added to the monthly total more than once.
    """
    return audits.find_duplicates(load_valid_observations(spark, data_dir))


DUPLICATE_READINGS_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, obs_day, count(*) AS row_count, count(DISTINCT [{MEASURES_SQL}]) AS versions,
       count(DISTINCT source_file) AS source_files,
       max(temperature) FILTER (isfinite(temperature))
           - min(temperature) FILTER (isfinite(temperature)) AS temperature_spread
FROM kept GROUP BY ALL HAVING count(*) > 1
"""


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check names against the cities table for variants, unknown cities and cities with no data.

    All other queries match names exactly, so a variant in case or whitespace is treated as a
    separate city with its own means.
    """
    observations = load_table(spark, data_dir, "observations")
    return audits.audit_spellings(observations, load_table(spark, data_dir, "cities"))


CITY_SPELLING_AUDIT_SQL = """
WITH names AS (
    SELECT city, coalesce(n, 0) AS row_count, temp_offset IS NOT NULL AS is_listed
    FROM (SELECT city, count(*) AS n FROM observations WHERE city IS NOT NULL GROUP BY city)
    FULL JOIN cities USING (city)
),
matched AS (
    SELECT *, (SELECT min(c.city) FROM cities AS c
               WHERE lower(trim(c.city, ' ')) = lower(trim(names.city, ' '))) AS closest
    FROM names
)
SELECT city, row_count,
       CASE WHEN is_listed THEN if(row_count > 0, 'listed', 'silent')
            ELSE if(closest IS NULL, 'unknown', 'variant') END AS status,
       if(is_listed, city, closest) AS listed_city
FROM matched
"""


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, reported and complete days per listed city and month.

    Unlike the summary, this includes months with no data. A day is complete if at least one of its
    rows has a finite temperature, rainfall and humidity.
    """
    cities = load_table(spark, data_dir, "cities")
    return coverage.coverage_by_month(load_valid_observations(spark, data_dir), cities)


MONTHLY_COVERAGE_SQL = f"""
WITH {_CALENDAR_SQL}
SELECT city, year(obs_day)::INT AS year, month(obs_day)::INT AS month,
       count(*)::INT AS expected_days, count(is_complete)::INT AS reported_days,
       count(*) FILTER (is_complete)::INT AS complete_days
FROM calendar GROUP BY ALL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no readings for each listed city, so they can be backfilled.

    ``is_open`` marks a gap that extends to the last expected day: the city may have stopped reporting.
    """
    cities = load_table(spark, data_dir, "cities")
    return coverage.find_gaps(load_valid_observations(spark, data_dir), cities)


REPORTING_GAPS_SQL = f"""
WITH {_CALENDAR_SQL}
SELECT city, min(obs_day) AS gap_start, max(obs_day) AS gap_end, count(*)::INT AS gap_days,
       max(obs_day) = DATE '{LAST_DAY}' AS is_open
FROM (SELECT *, obs_day - row_number() OVER (PARTITION BY city ORDER BY obs_day)::INT AS run
      FROM calendar WHERE is_complete IS NULL)
GROUP BY city, run
"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows per day, including expected days on which no city reported."""
    return coverage.count_rows_per_day(load_valid_observations(spark, data_dir))


DATE_SPINE_SQL = f"""
WITH {valid_rows_sql()}
SELECT obs_day, count(obs_id) AS kept_rows
FROM (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
          AS obs_day)
FULL JOIN kept USING (obs_day) GROUP BY obs_day
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and the number of city-months affected by late rows, per arrival day.

    A row is late if it arrived two or more calendar months after its observation month. A negative
    lag indicates a future-dated row.
    """
    return audits.report_lateness(load_valid_observations(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {valid_rows_sql()}
SELECT arrival_day, count(*) AS kept_rows, count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (lag < 0) AS future_rows, quantile_disc(lag, 0.5) AS median_lag_days,
       max(lag) AS max_lag_days,
       count(DISTINCT (city, year, month)) FILTER (is_late) AS reopened_months
FROM (SELECT *, arrived_at::DATE AS arrival_day, (arrival_day - obs_day)::INT AS lag,
             (year(arrival_day) - year) * 12 + month(arrival_day) - month >= 2 AS is_late
      FROM kept)
GROUP BY arrival_day
"""


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their city and time of year.

    Outliers distort means and imputed values. A value is flagged if it is over four standard
    deviations from the mean for its city and calendar month, given at least 30 values in that group.
    """
    return sensor_faults.find_outliers(load_valid_observations(spark, data_dir))


OUTLIER_READINGS_SQL = f"""
WITH {valid_rows_sql()}, {finite_values_sql(measures=SYMMETRIC_MEASURES)},
seasons AS (
    SELECT city, month, measure, avg(reading) AS mean, stddev_samp(reading) AS deviation
    FROM finite_values GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT reading) > 1
)
SELECT obs_id, measure, city, obs_day, reading, (reading - mean) / deviation AS z_score
FROM finite_values JOIN seasons USING (city, month, measure) WHERE abs(z_score) > 4
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical readings on five or more consecutive days, which null checks cannot detect.

    Only the latest row per city and day is used. A day without a finite value ends a run.
    """
    return sensor_faults.find_stuck_runs(load_valid_observations(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {valid_rows_sql()},
latest AS (
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY city, obs_day ORDER BY arrived_at DESC, obs_id DESC) = 1
), {finite_values_sql("latest", sensor_faults.STUCK_CHECK_MEASURES)}
SELECT city, measure, min(obs_day) AS run_start, max(obs_day) AS run_end,
       count(*)::INT AS run_days, reading
FROM (SELECT *, obs_day - row_number() OVER same_value::INT AS run FROM finite_values
      WINDOW same_value AS (PARTITION BY city, measure, reading ORDER BY obs_day))
GROUP BY city, measure, reading, run HAVING count(*) >= 5
"""


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source file's temperatures with those of other files for the same city and day."""
    return sensor_faults.compare_feeds(load_valid_observations(spark, data_dir))


FEED_DISAGREEMENT_SQL = f"""
WITH {valid_rows_sql()},
days AS (
    SELECT source_file, city, obs_day, avg(temperature) AS value
    FROM kept WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
),
differences AS (
    SELECT own.source_file, city, obs_day, avg(own.value - other.value) AS difference
    FROM days AS own JOIN days AS other USING (city, obs_day)
    WHERE own.source_file <> other.source_file GROUP BY ALL
)
SELECT source_file, city, count(*) AS shared_days, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_absolute_difference
FROM differences GROUP BY ALL
"""
