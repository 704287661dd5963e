"""Measure each listed city's coverage of its expected reporting days.

Days are encoded as bitmasks to avoid shuffling readings or a calendar at daily granularity.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
    zeroifnull,
)

from skyledger.functions.dates import first_expected_day
from skyledger.functions.masks import MASK_BITS, mask_bit, mask_runs
from skyledger.functions.numbers import is_finite
from skyledger.schema import FIRST_DAY, LAST_DAY
from skyledger.session import shuffle_partitions


def coverage_by_month(
    valid_df: DataFrame,
    cities: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count expected, reported and complete days per listed city and month, including empty months.

    A day is complete if at least one of its rows has finite temperature, rainfall and humidity.
    """
    day_bit = mask_bit(dayofmonth("obs_day"))
    is_complete = (
        is_finite("temperature") & is_finite("rainfall") & is_finite("humidity")
    )
    reported_masks = valid_df.groupBy("city", "year", "month").agg(
        bit_or(day_bit).alias("reported"),
        bit_or(when(is_complete, day_bit)).alias("complete"),
    )

    one_month = expr("interval 1 month")
    month_starts = sequence(trunc("opens", "month"), lit(last_day), one_month)
    first_day_in_month = dayofmonth(greatest("month_start", "opens"))
    last_day_in_month = dayofmonth(least(F.last_day("month_start"), lit(last_day)))
    # Repartition before the explode, which expands the small cities table into many monthly rows.
    expected_masks = (
        _expected_start_days(cities, first_day, last_day)
        .repartition(shuffle_partitions(cities.sparkSession), "city")
        .withColumn("month_start", explode(month_starts))
        .select(
            "city",
            year("month_start").alias("year"),
            month("month_start").alias("month"),
            (mask_bit(last_day_in_month + 1) - mask_bit(first_day_in_month)).alias(
                "expected"
            ),
        )
    )
    day_counts = [
        zeroifnull(bit_count(col(name).bitwiseAND(col("expected")))).alias(
            f"{name}_days"
        )
        for name in ("expected", "reported", "complete")
    ]
    join_keys = ["city", "year", "month"]
    return expected_masks.join(reported_masks, join_keys, "left").select(
        *join_keys, *day_counts
    )


def find_gaps(
    valid_df: DataFrame,
    cities: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find each listed city's maximal ranges of expected days with no readings.

    Uses a gaps-and-islands approach, where each island is a run of consecutive reported days.
    """
    offset = datediff("obs_day", lit(first_day))
    block_masks = (
        valid_df.filter(col("obs_day").between(first_day, last_day))
        .groupBy("city", date_sub("obs_day", offset % MASK_BITS).alias("block_start"))
        .agg(bit_or(mask_bit(offset)).alias("mask"))
    )
    reported_ranges = block_masks.select("*", inline(mask_runs(col("mask")))).select(
        "city",
        date_add("block_start", col("first")).alias("first"),
        date_add("block_start", col("last")).alias("last"),
    )
    # A sentinel row per city just after last_day closes any trailing gap and holds the start date.
    sentinels = _expected_start_days(cities, first_day, last_day).withColumn(
        "first", date_add(lit(last_day), 1)
    )

    city_window = Window.partitionBy("city")
    after_previous = date_add(lag("last").over(city_window.orderBy("first")), 1)
    return (
        reported_ranges.unionByName(sentinels, allowMissingColumns=True)
        .withColumns(
            {
                "after_previous": after_previous,
                "opens": F.max("opens").over(city_window),
            }
        )
        .filter(col("opens").isNotNull())
        .select(
            "city",
            greatest("after_previous", "opens").alias("gap_start"),
            date_sub("first", 1).alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .withColumn("is_open", col("gap_end") == last_day)
    )


def count_rows_per_day(
    valid_df: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Count valid rows per day as ``kept_rows``, filling in 0 for expected days with no rows.

    Days outside the expected range appear only if they have rows.
    """
    daily_counts = valid_df.groupBy("obs_day").agg(count("*").alias("kept_rows"))
    days = valid_df.sparkSession.range((last_day - first_day).days + 1, numPartitions=1)
    calendar = days.select(
        date_add(lit(first_day), col("id").cast("int")).alias("obs_day")
    )
    return calendar.join(daily_counts, "obs_day", "full").fillna(0, ["kept_rows"])


def _expected_start_days(
    cities: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each city's first expected day as ``opens``, omitting cities with none in range."""
    start_days = cities.select("city", first_expected_day(first_day).alias("opens"))
    return start_days.filter(col("opens") <= last_day)
