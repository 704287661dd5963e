"""Compute climate normals and monthly and seasonal anomalies for each city.

These operators take the monthly summary and treat NaN and infinite metrics as missing. The summary
is already partitioned by city, so they add no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.functions.seasons import WET_MONTHS, is_wet_season
from skyledger.operators.summary import SUMMARY_METRICS, MONTH_KEYS


def normals_by_month(summary: DataFrame) -> DataFrame:
    """Compute climate normals per city and calendar month, weighting all years equally."""
    return (
        _nullify_non_finite_metrics(summary)
        .groupBy("city", "month")
        .agg(
            count("*").cast("int").alias("year_count"),
            avg("avg_temperature").alias("normal_temperature"),
            avg("total_rainfall").alias("normal_rainfall"),
            avg("avg_humidity").alias("normal_humidity"),
            stddev_samp("avg_temperature").alias("temperature_deviation"),
        )
    )


def anomalies_by_month(summary: DataFrame) -> DataFrame:
    """Compute monthly anomalies from city normals and the year-over-year temperature change."""
    month_window = Window.partitionBy("city", "month")
    prior_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    temperature = col("avg_temperature")
    rainfall = col("total_rainfall")
    return _nullify_non_finite_metrics(summary).select(
        *MONTH_KEYS,
        (temperature - avg(temperature).over(month_window)).alias(
            "temperature_anomaly"
        ),
        (rainfall - avg(rainfall).over(month_window)).alias("rainfall_anomaly"),
        (temperature - F.max(temperature).over(prior_year_window)).alias(
            "temperature_change"
        ),
    )


def wet_seasons(summary: DataFrame) -> DataFrame:
    """Compute yearly rainfall per city in and outside the wet season, and the wet-season anomaly.

    Only wet seasons with data for every month get an anomaly or contribute to the city's normal.
    """
    is_wet = is_wet_season(col("month"))
    rainfall = col("total_rainfall")
    yearly_stats = (
        summary.filter(is_finite(rainfall))
        .groupBy("city", "year")
        .agg(
            count_if(is_wet).cast("int").alias("wet_months"),
            count_if(~is_wet).cast("int").alias("other_months"),
            F.sum(when(is_wet, rainfall)).alias("wet_rainfall"),
            F.sum(when(~is_wet, rainfall)).alias("other_rainfall"),
        )
    )
    full_season_rainfall = when(
        col("wet_months") == len(WET_MONTHS), col("wet_rainfall")
    )
    normal_rainfall = avg(full_season_rainfall).over(Window.partitionBy("city"))
    return yearly_stats.withColumn(
        "wet_departure", full_season_rainfall - normal_rainfall
    )


def _nullify_non_finite_metrics(summary: DataFrame) -> DataFrame:
    return summary.withColumns({name: finite_or_null(name) for name in SUMMARY_METRICS})
