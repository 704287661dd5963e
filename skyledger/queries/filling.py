"""Queries for alternative imputation strategies and the impact of imputation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import humidity, robust_means
from skyledger.operators import gap_filling, summary
from skyledger.queries.common_sql import (
    repeat_sql,
    valid_rows_sql,
    summary_sql,
    finite_values_sql,
)
from skyledger.queries.inputs import load_valid_observations
from skyledger.schema import MEASURES, SYMMETRIC_MEASURES


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each monthly metric comes from observed versus imputed values.

    Observed and imputed rainfall sum to the total in the published summary.
    """
    return summary.audit_imputation(load_valid_observations(spark, data_dir))


IMPUTATION_AUDIT_SQL = f"""
WITH {summary_sql()}
SELECT k.year, k.month, k.city, count(*) AS kept_rows,
       {repeat_sql("count(c.{0}) - count(k.{0}) AS filled_{0}", summary.SUMMARY_MEASURES)},
       coalesce(sum(k.rainfall), 0) AS observed_rainfall,
       coalesce(sum(c.rainfall) FILTER (k.rainfall IS NULL), 0) AS imputed_rainfall
FROM kept AS k JOIN cleaned AS c USING (obs_id) GROUP BY ALL
"""


def impute_seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in valid rows with the city's mean for that calendar month.

    This preserves seasonality. NaN and infinite values are also treated as missing.
    """
    imputed = gap_filling.fill_by_season(load_valid_observations(spark, data_dir))
    return imputed.select("obs_id", "city", "obs_day", *MEASURES)


IMPUTE_SEASONAL_MEAN_SQL = f"""
WITH {valid_rows_sql()}
SELECT obs_id, city, obs_day,
       {repeat_sql("coalesce({0}, avg({0}) OVER season, avg({0}) OVER history) AS {0}")}
FROM (SELECT * REPLACE ({repeat_sql("if(isfinite({0}), {0}, NULL) AS {0}")}) FROM kept)
WINDOW season AS (PARTITION BY city, month), history AS (PARTITION BY city)
"""


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out mean absolute error of city-mean and seasonal-mean imputation."""
    return gap_filling.backtest_imputation(load_valid_observations(spark, data_dir))


IMPUTATION_BACKTEST_SQL = f"""
WITH {valid_rows_sql()}, {finite_values_sql()},
estimates AS (
    SELECT city, measure, reading, avg(reading) OVER history AS by_city,
           avg(reading) OVER season AS by_season
    FROM finite_values
    WINDOW history AS (PARTITION BY city, measure
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
           season AS (PARTITION BY city, measure, month
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT city, measure, count(*) AS tested_values, avg(abs(reading - by_city)) AS city_mean_error,
       avg(abs(reading - by_season)) AS seasonal_mean_error
FROM estimates WHERE by_season IS NOT NULL GROUP BY ALL
"""


def interpolate_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series per city, filling gaps of up to seven days.

    Missing days are linearly interpolated between the nearest known days. Longer gaps are unfilled.
    """
    return gap_filling.interpolate_temperature(load_valid_observations(spark, data_dir))


INTERPOLATE_DAILY_SERIES_SQL = f"""
WITH {valid_rows_sql()},
known AS (
    SELECT city, obs_day, avg(temperature) AS value FROM kept WHERE isfinite(temperature)
    GROUP BY ALL
),
spans AS (
    SELECT *, lead(obs_day) OVER days - obs_day AS span, lead(value) OVER days AS next_value
    FROM known WINDOW days AS (PARTITION BY city ORDER BY obs_day)
)
SELECT city, obs_day, value AS temperature, false AS is_interpolated FROM known
UNION ALL
SELECT city, obs_day + step::INT, (value * (span - step) + next_value * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 8)
"""


def gap_filled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly summary with each calendar day counted exactly once.

    In the standard summary, missing days understate monthly rainfall and duplicate rows inflate it.
    """
    return gap_filling.summarize_calendar_days(load_valid_observations(spark, data_dir))


GAP_FILLED_SUMMARY_SQL = f"""
WITH {valid_rows_sql()},
days AS (
    SELECT city, obs_day, true AS is_reported,
           {repeat_sql("avg({0}) FILTER (isfinite({0})) AS {0}", summary.SUMMARY_MEASURES)}
    FROM kept GROUP BY city, obs_day
),
calendar AS (
    SELECT *, make_date(year, month, unnest(range(1, day(month_end) + 1))) AS obs_day
    FROM (SELECT DISTINCT year, month, city, last_day(obs_day) AS month_end FROM kept)
),
filled AS (
    SELECT year, month, city, is_reported,
           {repeat_sql("coalesce({0}, avg({0}) OVER history) AS {0}", summary.SUMMARY_MEASURES)}
    FROM calendar LEFT JOIN days USING (city, obs_day) WINDOW history AS (PARTITION BY city)
)
SELECT year, month, city, count(is_reported)::INT AS reported_days,
       avg(temperature) AS avg_temperature, sum(rainfall) AS total_rainfall,
       avg(humidity) AS avg_humidity
FROM filled GROUP BY ALL
"""


def robust_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city means for imputation that are robust to sentinel values and outliers.

    Sigma clipping drops values over three standard deviations from the mean, for up to ten rounds.
    """
    return robust_means.sigma_clipped_means(load_valid_observations(spark, data_dir))


ROBUST_CITY_MEANS_SQL = f"""
WITH RECURSIVE {valid_rows_sql()}, {finite_values_sql(measures=SYMMETRIC_MEASURES)},
survivors AS (
    SELECT 0 AS pass, city, measure, reading FROM finite_values
    UNION ALL
    SELECT pass + 1, city, measure, reading FROM survivors WHERE pass < 10
    WINDOW peers AS (PARTITION BY city, measure)
    QUALIFY min(reading) OVER peers = max(reading) OVER peers
        OR abs(reading - avg(reading) OVER peers) <= 3 * stddev_samp(reading) OVER peers
),
passes AS (
    SELECT city, measure, pass, count(*) AS n, avg(reading) AS mean FROM survivors GROUP BY ALL
)
SELECT city, measure, max(n) AS value_count, min(n) AS remaining_count,
       max_by(mean, pass) AS robust_mean, (count(DISTINCT n) - 1)::INT AS rounds
FROM passes GROUP BY ALL
"""


def learned_humidity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict humidity where it is missing, and on a holdout of every fifth day to measure error.

    The model trains on the remaining rows, with the other measures, season and city as features.
    """
    return humidity.predict_humidity(
        load_valid_observations(spark, data_dir), humidity.is_holdout_day()
    )
