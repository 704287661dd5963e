"""Queries for the archive's monthly summary and the climate metrics derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_ntz_lit
from skyledger.models.trend import estimate_trends
from skyledger.operators import baseline, climatology, summary
from skyledger.operators.ordering import with_row_position
from skyledger.queries.common_sql import (
    CURVE_SQL,
    repeat_sql,
    valid_rows_sql,
    summary_sql,
)
from skyledger.queries.inputs import load_valid_observations
from skyledger.sources.tables import load_table

_FINITE_SUMMARY_SQL = f"""{summary_sql()},
figures AS (
    SELECT * REPLACE ({repeat_sql("if(isfinite({0}), {0}, NULL) AS {0}", summary.SUMMARY_METRICS)}) FROM summary
)"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per city after imputation, numbering rows by year, month and city.

    Rainfall totals include imputed values. A metric is null if the city has never reported the
    underlying measure.
    """
    return with_row_position(_summary(spark, data_dir), summary.MONTH_KEYS)


MONTHLY_SUMMARY_SQL = f"""
WITH {summary_sql()}
SELECT *, row_number() OVER (ORDER BY year, month, city) AS row_position FROM summary
"""


def annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each city's cleaned readings by quarter, by year and over its full history.

    Readings are equally weighted, so row counts and rainfall are additive across ``grain`` levels.
    """
    return summary.roll_up(load_valid_observations(spark, data_dir))


ANNUAL_ROLLUP_SQL = f"""
WITH {summary_sql()}
SELECT city, CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
           AS grain,
       year, quarter, count(*) AS kept_rows, avg(temperature) AS avg_temperature,
       sum(rainfall) AS total_rainfall, avg(humidity) AS avg_humidity
FROM (SELECT *, quarter(obs_day)::INT AS quarter FROM cleaned)
GROUP BY city, ROLLUP (year, quarter)
"""


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly metrics that were added or restated between the first and last runs.

    New rows change a city's means and therefore its previously imputed values. The result tells
    consumers which of the metrics they have already loaded are stale.
    """
    runs = load_table(spark, data_dir, "daily_runs")
    first_run_at, last_run_at = runs.agg(
        F.min("started_at"), F.max("started_at")
    ).first()
    return summary.find_restatements(
        load_valid_observations(spark, data_dir),
        timestamp_ntz_lit(first_run_at),
        timestamp_ntz_lit(last_run_at),
    )


_DIFFERS_SQL = """
    if(isfinite(old.{0}) AND isfinite(new.{0}),
       abs(old.{0} - new.{0}) > 0.00001, old.{0} IS DISTINCT FROM new.{0})"""

SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH seen AS (
    SELECT 'old' AS side, * FROM observations
    WHERE arrived_at <= (SELECT min(started_at) FROM daily_runs)
    UNION ALL
    SELECT 'new', * FROM observations WHERE arrived_at <= (SELECT max(started_at) FROM daily_runs)
), {summary_sql("seen", "side, city")}
SELECT year, month, city, if(old.side IS NULL, 'added', 'restated') AS change_kind,
       old.avg_temperature AS old_temperature, new.avg_temperature AS new_temperature,
       old.total_rainfall AS old_rainfall, new.total_rainfall AS new_rainfall,
       old.avg_humidity AS old_humidity, new.avg_humidity AS new_humidity
FROM (FROM summary WHERE side = 'new') AS new
LEFT JOIN (FROM summary WHERE side = 'old') AS old USING (year, month, city)
WHERE old.side IS NULL OR {repeat_sql(_DIFFERS_SQL, summary.SUMMARY_METRICS, " OR ")}
"""


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature, rainfall and humidity normals per city and calendar month.

    Normals are means of the summary's finite metrics, so every year has equal weight.
    """
    return climatology.normals_by_month(_summary(spark, data_dir))


MONTHLY_NORMALS_SQL = f"""
WITH {_FINITE_SUMMARY_SQL}
SELECT city, month, count(*)::INT AS year_count, avg(avg_temperature) AS normal_temperature,
       avg(total_rainfall) AS normal_rainfall, avg(avg_humidity) AS normal_humidity,
       stddev_samp(avg_temperature) AS temperature_deviation
FROM figures GROUP BY ALL
"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's anomalies from monthly normals and year-over-year temperature change."""
    return climatology.anomalies_by_month(_summary(spark, data_dir))


MONTHLY_ANOMALIES_SQL = f"""
WITH {_FINITE_SUMMARY_SQL}
SELECT f.year, f.month, f.city,
       f.avg_temperature - avg(f.avg_temperature) OVER all_years AS temperature_anomaly,
       f.total_rainfall - avg(f.total_rainfall) OVER all_years AS rainfall_anomaly,
       f.avg_temperature - earlier.avg_temperature AS temperature_change
FROM figures AS f LEFT JOIN figures AS earlier
    ON earlier.city = f.city AND earlier.month = f.month AND earlier.year = f.year - 1
WINDOW all_years AS (PARTITION BY f.city, f.month)
"""


def wet_season_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet-season rainfall per city and year with the other months and the season average.

    The wet season is June to September. Only seasons with all four months count towards the city's
    average and are compared with it.
    """
    return climatology.wet_seasons(_summary(spark, data_dir))


WET_SEASON_RAINFALL_SQL = f"""
WITH {_FINITE_SUMMARY_SQL},
years AS (
    SELECT city, year, count(*) FILTER (is_wet)::INT AS wet_months,
           count(*) FILTER (NOT is_wet)::INT AS other_months,
           sum(total_rainfall) FILTER (is_wet) AS wet_rainfall,
           sum(total_rainfall) FILTER (NOT is_wet) AS other_rainfall
    FROM (SELECT *, month BETWEEN 6 AND 9 AS is_wet FROM figures WHERE total_rainfall IS NOT NULL)
    GROUP BY ALL
),
usual AS (SELECT city, avg(wet_rainfall) AS season FROM years WHERE wet_months = 4 GROUP BY city)
SELECT years.*, if(wet_months = 4, wet_rainfall - season, NULL) AS wet_departure
FROM years LEFT JOIN usual USING (city)
"""


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's seasonally adjusted temperature trend per decade.

    Uses the seasonal Theil-Sen estimator, which is robust to outliers: the median slope over all
    pairs of the same calendar month in different years.
    """
    return estimate_trends(_summary(spark, data_dir))


TEMPERATURE_TREND_SQL = f"""
WITH {_FINITE_SUMMARY_SQL},
used AS (
    SELECT *, count(*) OVER (PARTITION BY city)::INT AS month_count
    FROM figures WHERE avg_temperature IS NOT NULL
)
SELECT a.city, a.month_count, count(*) AS pair_count,
       10 * median((b.avg_temperature - a.avg_temperature) / (b.year - a.year)) AS trend_per_decade
FROM used AS a JOIN used AS b ON a.city = b.city AND a.month = b.month AND a.year < b.year
GROUP BY ALL
"""


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature residuals from the seasonal curve plus offset, per city and year."""
    cities = load_table(spark, data_dir, "cities")
    return baseline.residuals_from_baseline(
        load_valid_observations(spark, data_dir), cities
    )


BASELINE_RESIDUALS_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, year, count(*) AS readings, avg(baseline) AS mean_baseline,
       avg(temperature - baseline) AS mean_residual,
       sqrt(avg((temperature - baseline) ** 2)) AS rms_residual
FROM (SELECT *, {CURVE_SQL} + temp_offset AS baseline FROM kept JOIN cities USING (city))
WHERE isfinite(temperature) GROUP BY ALL
"""


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize_months(load_valid_observations(spark, data_dir))
