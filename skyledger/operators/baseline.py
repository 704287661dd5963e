"""Compare readings with their expected seasonal values.

The *baseline* of a city in the cities table is the seasonal temperature curve plus the city's
``temp_offset``. It requires no historical data, so it also applies to a city's first readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hypot, isnull, stddev_pop

from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.functions.seasons import (
    city_baseline,
    is_wet_season,
    seasonal_rainfall,
    seasonal_temperature,
)
from skyledger.operators.cleaning import fill_nulls
from skyledger.operators.lookup import Lookup

# Alert when a temperature differs from its baseline by more than this many degrees. The residual
# is rounded first so that floating-point error in the sine cannot push it over the threshold.
MAX_RESIDUAL = 9.0
RESIDUAL_DECIMALS = 6


def city_offsets(cities: DataFrame) -> Lookup:
    """Build a lookup of ``temp_offset`` by city for joining to readings."""
    return Lookup(cities.select("city", "temp_offset"), ["city"])


def remove_city_offsets(readings: DataFrame, offsets: Lookup) -> DataFrame:
    """Add ``levelled_temperature`` (temperature minus city offset), dropping unlisted cities."""
    adjusted = col("temperature") - col("temp_offset")
    return offsets.attach(readings, "inner").withColumn(
        "levelled_temperature", adjusted
    )


def impute_from_baseline(valid_df: DataFrame, offsets: Lookup) -> DataFrame:
    """Impute null temperature and rainfall with the expected seasonal values for the day.

    Null temperatures of unlisted cities stay null because their offset is unknown.
    """
    expected_df = offsets.attach(valid_df, needed=isnull("temperature")).withColumns(
        {"baseline": city_baseline(), "expected_rainfall": seasonal_rainfall("obs_day")}
    )
    fallbacks = {"temperature": "baseline", "rainfall": "expected_rainfall"}
    return fill_nulls(expected_df, fallbacks).select(*valid_df.columns)


def find_baseline_alerts(
    valid_df: DataFrame, offsets: Lookup, max_residual: float = MAX_RESIDUAL
) -> DataFrame:
    """Return listed cities' finite temperatures more than ``max_residual`` from the baseline."""
    abs_error = F.abs("residual")
    # Rounding is slow, so short-circuit on the unrounded comparison, which few rows pass.
    is_alert = (abs_error > max_residual) & (
        F.round(abs_error, RESIDUAL_DECIMALS) > max_residual
    )
    return (
        offsets.attach(valid_df.filter(is_finite("temperature")), "inner")
        .withColumn("baseline", city_baseline())
        .withColumn("residual", col("temperature") - col("baseline"))
        .filter(is_alert)
        .select("obs_id", "city", "obs_day", "temperature", "baseline", "residual")
    )


def residuals_from_baseline(valid_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute baseline residual statistics of finite temperatures per listed city and year.

    An offset shifts the mean residual without affecting the variance, so offsets are joined after
    aggregating by city and year rather than to every reading.
    """
    seasonal_residual = col("temperature") - col("curve")
    yearly_stats = (
        valid_df.filter(is_finite("temperature"))
        .withColumn("curve", seasonal_temperature("obs_day"))
        .groupBy("city", "year")
        .agg(
            count("*").alias("readings"),
            avg("curve").alias("mean_curve"),
            avg(seasonal_residual).alias("mean_off_curve"),
            stddev_pop(seasonal_residual).alias("deviation"),
        )
    )
    residual = col("mean_off_curve") - col("temp_offset")
    return yearly_stats.join(cities, "city").select(
        "city",
        "year",
        "readings",
        (col("mean_curve") + col("temp_offset")).alias("mean_baseline"),
        residual.alias("mean_residual"),
        hypot(residual, "deviation").alias("rms_residual"),
    )


def rainfall_by_season(valid_df: DataFrame) -> DataFrame:
    """Compute mean finite and expected rainfall per city, in and outside the wet season."""
    by_season = valid_df.groupBy(
        "city",
        is_wet_season(col("month")).alias("is_wet_season"),
        seasonal_rainfall("obs_day").alias("expected_rainfall"),
    )
    return by_season.agg(avg(finite_or_null("rainfall")).alias("mean_rainfall"))
