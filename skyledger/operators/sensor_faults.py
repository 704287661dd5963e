"""Detect faulty readings: outliers, stuck sensors and biased feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    isnan,
    lag,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from skyledger.functions.numbers import finite_or_null, plausible_or_null
from skyledger.operators.daily import (
    DAY_KEYS,
    city_day_window,
    find_consecutive_runs,
    latest_per_day,
    with_day_number,
)
from skyledger.operators.lookup import Lookup
from skyledger.operators.reshape import unpivot_measures
from skyledger.partitioning import GATHERED_DAY, CityWeekPartitioner
from skyledger.schema import SYMMETRIC_MEASURES

# Measures that should never stay constant. Rainfall and wind can legitimately be zero for days.
STUCK_CHECK_MEASURES = ("temperature", "humidity", "pressure")


def find_outliers(
    valid_df: DataFrame,
    measures: Sequence[str] = SYMMETRIC_MEASURES,
    max_z_score: float = 4.0,
    min_samples: int = 30,
) -> DataFrame:
    """Find finite z-score outliers within each city and calendar month, pooled across years."""
    keys = ("city", "month")
    statistics, outlier_columns = [], {}
    for name in measures:
        value = finite_or_null(name)
        can_score = (count(value) >= min_samples) & (F.min(value) < F.max(value))
        statistics.append(avg(value).alias(f"{name}_mean"))
        statistics.append(
            when(can_score, stddev_samp(value)).alias(f"{name}_deviation")
        )

        z_score = try_divide(value - col(f"{name}_mean"), col(f"{name}_deviation"))
        outlier = struct(value.alias("reading"), z_score.alias("z_score"))
        outlier_columns[name] = when(
            (F.abs(z_score) > max_z_score) & ~isnan(z_score), outlier
        )

    group_stats = valid_df.groupBy(*keys).agg(count("*").alias("rows"), *statistics)
    joined = Lookup(group_stats, keys, weight="rows").attach(valid_df, "inner")
    return unpivot_measures(
        joined, ("obs_id", *DAY_KEYS), outlier_columns, "outlier"
    ).select("obs_id", "measure", *DAY_KEYS, "outlier.*")


def find_stuck_runs(
    valid_df: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_days: int = 5,
) -> DataFrame:
    """Find runs of consecutive days whose latest readings have the same finite value.

    ``min_days`` is the minimum run length to report. A single day never counts as a run.
    """
    daily = with_day_number(latest_per_day(valid_df))
    is_consecutive = lag("day_number").over(city_day_window()) == col("day_number") - 1
    repeated_values = {
        name: when(
            is_consecutive & (lag(name).over(city_day_window()) == col(name)),
            finite_or_null(name),
        )
        for name in measures
    }
    # Only days that repeat the previous day's value are kept, so each run starts one day earlier.
    runs = find_consecutive_runs(
        unpivot_measures(daily, DAY_KEYS, repeated_values),
        "city",
        "measure",
        reading=F.min("reading"),
    )
    return runs.select(
        "city",
        "measure",
        date_sub("first_day", 1).alias("run_start"),
        col("last_day").alias("run_end"),
        (col("days") + 1).alias("run_days"),
        "reading",
    ).filter(col("run_days") >= min_days)


def compare_feeds(valid_df: DataFrame) -> DataFrame:
    """Compare each source file's daily temperatures with the mean of the other files, per city.

    Only days reported by multiple files are included. The other files' mean is derived from the
    daily sum, which avoids a self-join and shuffles the readings only once.
    """
    temperature = col("temperature")
    day_window = Window.partitionBy(*GATHERED_DAY)
    readings = valid_df.filter(plausible_or_null("temperature").isNotNull())
    daily_by_file = (
        CityWeekPartitioner(readings)
        .gather(readings.select(*DAY_KEYS, "source_file", temperature))
        .groupBy(*GATHERED_DAY, "source_file")
        .agg(
            (F.sum(temperature * col("copies")) / F.sum("copies")).alias("temperature")
        )
        .withColumns(
            {
                "files": count("*").over(day_window),
                "sum": F.sum(temperature).over(day_window),
            }
        )
    )

    difference = temperature - (col("sum") - temperature) / (col("files") - 1)
    return (
        daily_by_file.filter(col("files") > 1)
        .groupBy("source_file", "city")
        .agg(
            count("*").alias("shared_days"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_absolute_difference"),
        )
    )
