"""Daily rainfall return levels per city, from a Gumbel fit to the annual maxima."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    log,
    stddev_samp,
)

from skyledger.functions.masks import mask_bit
from skyledger.functions.numbers import is_finite

RETURN_YEARS = (2, 10, 50)

# A year with fewer measured days may be missing its true maximum, and fewer annual maxima give an
# unreliable standard deviation.
MIN_MEASURED_DAYS = 300
MIN_PEAKS = 5


def estimate_return_levels(
    clean_df: DataFrame, return_periods: Sequence[int] = RETURN_YEARS
) -> DataFrame:
    """Estimate each city's daily rainfall exceeded on average once per return period (in years).

    A day counts as measured if it has a finite, non-negative rainfall. Days are counted with a
    monthly bitmask, so readings are aggregated before the shuffle and duplicates have no effect.
    """
    monthly_df = (
        clean_df.filter(is_finite("rainfall") & (col("rainfall") >= 0))
        .groupBy("city", "year", "month")
        .agg(
            bit_count(bit_or(mask_bit(dayofmonth("obs_day")))).alias("days"),
            F.max("rainfall").alias("peak"),
        )
    )
    city_stats_df = (
        monthly_df.groupBy("city", "year")
        .agg(F.sum("days").alias("days"), F.max("peak").alias("peak"))
        .filter(col("days") >= MIN_MEASURED_DAYS)
        .groupBy("city")
        .agg(
            count("*").cast("int").alias("year_count"),
            F.max("peak").alias("highest_peak"),
            avg("peak").alias("mean"),
            stddev_samp("peak").alias("deviation"),
        )
        .filter(col("year_count") >= MIN_PEAKS)
    )
    period = col("return_years")
    scale = col("deviation") * math.sqrt(6) / math.pi
    level = col("mean") - scale * (np.euler_gamma + log(log(period / (period - 1))))
    return city_stats_df.withColumn(
        "return_years", explode(lit(list(return_periods)))
    ).select(
        "city",
        "return_years",
        "year_count",
        "highest_peak",
        level.alias("return_level"),
    )
