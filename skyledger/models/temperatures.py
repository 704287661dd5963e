"""Aggregations of plausible temperatures, shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, forall, lit, pmod, when

from skyledger.functions.dates import month_number
from skyledger.schema import PLAUSIBLE_RANGES

MONTHS = range(1, 13)

# Minimum number of readings required for a monthly mean.
MIN_CELL_VALUES = 10

# Round to this precision so identical readings give identical profiles in any summation order.
PROFILE_DECIMALS = 12


def filter_plausible_temperatures(clean_df: DataFrame) -> DataFrame:
    """Keep rows whose temperature is within the plausible range for a working sensor."""
    return clean_df.filter(col("temperature").between(*PLAUSIBLE_RANGES["temperature"]))


def yearly_profiles(clean_df: DataFrame) -> DataFrame:
    """Build each city's ``profile`` of twelve calendar-month means, dropping incomplete ones."""
    means = [avg(when(col("month") == month, col("temperature"))) for month in MONTHS]
    profile = array(*(F.round(mean, PROFILE_DECIMALS) for mean in means))
    profiles_df = (
        filter_plausible_temperatures(clean_df)
        .groupBy("city")
        .agg(profile.alias("profile"))
    )
    return profiles_df.filter(forall("profile", lambda mean: mean.isNotNull()))


def monthly_cells(clean_df: DataFrame) -> DataFrame:
    """Average ``temperature`` by city and ``month_number``, dropping groups with too few values."""
    return (
        filter_plausible_temperatures(clean_df)
        .groupBy("city", month_number("obs_day").alias("month_number"))
        .agg(avg("temperature").alias("temperature"), count("*").alias("values"))
        .filter(col("values") >= MIN_CELL_VALUES)
        .drop("values")
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``month_number``."""
    month_index = col("month_number")
    return df.withColumns(
        {
            "year": floor(month_index / 12).cast("int"),
            "month": pmod(month_index, lit(12)) + 1,
        }
    )
