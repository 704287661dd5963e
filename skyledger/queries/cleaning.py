"""Queries for the full cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, baseline, cleaning
from skyledger.queries.common_sql import (
    CURVE_SQL,
    MEASURES_SQL,
    repeat_sql,
    valid_rows_sql,
    summary_sql,
)
from skyledger.queries.inputs import load_valid_observations
from skyledger.schema import MEASURES, READING_COLUMNS
from skyledger.sources.tables import load_table


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed date, year and month, or nulls if the date string is invalid."""
    parsed_df = cleaning.parse_dates(load_table(spark, data_dir, "observations"))
    return cleaning.add_calendar_columns(parsed_df).select(
        "obs_id", "obs_day", "year", "month"
    )


PARSE_DATES_SQL = (
    f"WITH {valid_rows_sql()} SELECT obs_id, obs_day, year, month FROM dated"
)


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a city or valid date, leaving the measures unchanged."""
    return load_valid_observations(spark, data_dir).select(
        "obs_id", "city", "obs_day", *MEASURES
    )


DROP_MISSING_KEYS_SQL = (
    f"WITH {valid_rows_sql()} SELECT obs_id, city, obs_day, {MEASURES_SQL} FROM kept"
)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary grouping keys (year, month and city) for each valid row."""
    return load_valid_observations(spark, data_dir).select(
        "obs_id", "year", "month", "city"
    )


CALENDAR_COLUMNS_SQL = (
    f"WITH {valid_rows_sql()} SELECT obs_id, year, month, city FROM kept"
)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's rows before and after cleaning."""
    return audits.count_stages(load_table(spark, data_dir, "observations"))


STAGE_ROW_COUNTS_SQL = f"""
WITH {valid_rows_sql()}
SELECT (SELECT count(*) FROM dated) AS rows_read, (SELECT count(*) FROM kept) AS rows_kept
"""


def city_history(
    spark: SparkSession, data_dir: str, city: str = "Quorvenhal"
) -> DataFrame:
    """Return all raw readings for one city."""
    observations = load_table(spark, data_dir, "observations")
    return cleaning.filter_by_key(observations, city).select("obs_id", *READING_COLUMNS)


CITY_HISTORY_SQL = f"""
SELECT obs_id, obs_date, city, {MEASURES_SQL} FROM observations WHERE city = 'Quorvenhal'
"""


def city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's full-history means, which are used to impute its missing values.

    Only valid rows are included. Nulls are ignored, but a single NaN propagates to the mean.
    """
    return cleaning.group_means(load_valid_observations(spark, data_dir))


CITY_MEANS_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, count(*) AS kept_rows, {repeat_sql("avg({0}) AS mean_{0}")} FROM kept GROUP BY city
"""


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid row's temperature with its city's mean temperature."""
    valid_df = load_valid_observations(spark, data_dir).select(
        "city", "obs_id", "temperature"
    )
    return cleaning.join_group_means(valid_df, measures=["temperature"])


JOIN_GROUP_STATS_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, obs_id, temperature, avg(temperature) OVER (PARTITION BY city) AS mean_temperature
FROM kept
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null temperature and rainfall from seasonal baselines, which need no historical data."""
    offsets = baseline.city_offsets(load_table(spark, data_dir, "cities"))
    imputed_df = baseline.impute_from_baseline(
        load_valid_observations(spark, data_dir), offsets
    )
    return imputed_df.select("obs_id", "temperature", "rainfall")


FILL_NULLS_SQL = f"""
WITH {valid_rows_sql()}
SELECT obs_id, coalesce(temperature, {CURVE_SQL} + temp_offset) AS temperature,
       coalesce(rainfall, if(month BETWEEN 6 AND 9, 5, 0.5)) AS rainfall
FROM kept LEFT JOIN cities USING (city)
"""


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the mean per source file and city, which later files cannot affect."""
    valid_df = load_valid_observations(spark, data_dir).select(
        "obs_id", "source_file", "city", *MEASURES
    )
    return cleaning.impute_group_mean(valid_df, keys=["source_file", "city"])


IMPUTE_GROUP_MEAN_SQL = f"""
WITH {summary_sql(keys="source_file, city")}
SELECT obs_id, source_file, city, {MEASURES_SQL} FROM cleaned
"""


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a valid date and city, imputing null measures with city means.

    Non-null values are never modified, even if implausible. A measure that a city has never
    reported stays null.
    """
    cleaned_df = cleaning.clean_readings(load_table(spark, data_dir, "observations"))
    return cleaned_df.select("obs_id", "city", "obs_day", *MEASURES, "year", "month")


CLEAN_OBSERVATIONS_SQL = f"""
WITH {summary_sql()} SELECT obs_id, city, obs_day, {MEASURES_SQL}, year, month FROM cleaned
"""


def clamp_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp rainfall, humidity and wind speed to their ranges and count clamped values per row.

    Null and NaN are preserved so that missing readings are not assigned a value.
    """
    clamped_df = cleaning.clamp_measures(load_table(spark, data_dir, "observations"))
    return clamped_df.select(
        "obs_id", "rainfall", "humidity", "wind_speed", "clamped_values"
    )


CLAMP_MEASURES_SQL = """
SELECT obs_id,
       if(o.rainfall < 0, 0, o.rainfall) AS rainfall,
       CASE WHEN o.humidity < 30 THEN 30 WHEN too_humid THEN 95 ELSE o.humidity END AS humidity,
       if(o.wind_speed < 0, 0, o.wind_speed) AS wind_speed,
       if(o.rainfall < 0, 1, 0) + if(o.humidity < 30 OR too_humid, 1, 0)
           + if(o.wind_speed < 0, 1, 0) AS clamped_values
FROM (SELECT *, humidity > 95 AND NOT isnan(humidity) AS too_humid FROM observations) AS o
"""
