"""Daily time series operators for each city.

Readings are aggregated to one row per city and day before any window is applied. Window size is
therefore bounded by the number of calendar days, regardless of how many feeds a city has.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    dayofyear,
    desc,
    get,
    length,
    lit,
    pmod,
    position,
    sort_array,
    split,
    unix_date,
    when,
)

from skyledger.functions.masks import MASK_BITS, mask_bit, mask_text
from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.operators.lookup import Lookup
from skyledger.partitioning import CityWeekPartitioner

DAY_KEYS = ("city", "obs_day")

# Minimum rainfall, in mm, for a day to count as wet.
WET_DAY_RAINFALL = 1.0

_MASKS_PER_YEAR = 6


def aggregate_daily(
    kept: DataFrame,
    partitioner: CityWeekPartitioner | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate readings to one row per city and day using the given expressions.

    Pass a ``partitioner`` sized on these rows or a superset of them to skip the counting pass.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (partitioner or CityWeekPartitioner(kept)).aggregate(kept, *agg_exprs)


def latest_per_day(kept: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Deduplicate to the latest arrival per city and day, breaking ties by highest ``obs_id``.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    ``keys`` may include a column that the data is already partitioned by, which avoids the shuffle.
    """
    latest_first = Window.partitionBy(*keys).orderBy(desc("arrived_at"), desc("obs_id"))
    ranked = kept.withColumn("_place", F.row_number().over(latest_first))
    return ranked.filter(col("_place") == 1).drop("_place")


def with_day_number(daily_df: DataFrame) -> DataFrame:
    """Add ``day_number`` (days since the Unix epoch) for use in range-based window frames."""
    return daily_df.withColumn("day_number", unix_date("obs_day").cast("bigint"))


def city_day_window() -> WindowSpec:
    """Return a per-city window with ranges in calendar days. Requires :func:`with_day_number`."""
    return Window.partitionBy("city").orderBy("day_number")


def find_consecutive_runs(
    daily_df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Collapse runs of distinct, consecutive days into ``first_day``, ``last_day`` and ``days``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_day"))
    return (
        daily_df.withColumn("_run", unix_date("obs_day").cast("bigint") - row_number)
        .groupBy(*keys, "_run")
        .agg(
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            count("*").cast("int").alias("days"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .drop("_run")
    )


def valid_rainfall() -> Column:
    """Return rainfall if it is finite and non-negative, otherwise null."""
    return when(col("rainfall") >= 0, finite_or_null("rainfall"))


def compute_rolling_metrics(kept: DataFrame) -> DataFrame:
    """Compute the trailing 7-day mean temperature and 30-day total rainfall per reported day.

    Missing days and values are not imputed.
    """
    daily_df = aggregate_daily(
        kept,
        temperature=avg(finite_or_null("temperature")),
        rain=avg(finite_or_null("rainfall")),
    )
    last_7d = city_day_window().rangeBetween(-6, 0)
    last_30d = city_day_window().rangeBetween(-29, 0)
    return with_day_number(daily_df).select(
        *DAY_KEYS,
        avg("temperature").over(last_7d).alias("temperature_7d"),
        F.sum("rain").over(last_30d).alias("rainfall_30d"),
        count("temperature").over(last_7d).cast("int").alias("temperature_days"),
        count("rain").over(last_30d).cast("int").alias("rainfall_days"),
    )


def find_record_days(kept: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each city's hottest, coldest, wettest and windiest days. Ties go to the earlier day."""
    extremes = {
        "hottest": F.max(finite_or_null("temperature")),
        "coldest": F.min(finite_or_null("temperature")),
        "wettest": F.max(finite_or_null("rainfall")),
        "windiest": F.max(finite_or_null("wind_speed")),
    }
    reading = col("reading")
    sort_key = when(col("kind") == "coldest", reading).otherwise(-reading)
    rank = F.row_number().over(
        Window.partitionBy("city", "kind").orderBy(sort_key, "obs_day")
    )
    return (
        aggregate_daily(_record_candidates(kept, top_n), **extremes)
        .unpivot(list(DAY_KEYS), list(extremes), "kind", "reading")
        .filter(reading.isNotNull())
        .select("city", "kind", rank.alias("place"), "obs_day", "reading")
        .filter(col("place") <= top_n)
    )


def _record_candidates(kept: DataFrame, top_n: int) -> DataFrame:
    """Prune rows that cannot rank in their city's ``top_n`` days for any record type.

    Each city's days are split into a few buckets. Bucket maxima fall on distinct days, so a reading
    that scores below ``top_n`` of them cannot be a record. With fewer maxima, no threshold applies.
    """
    scores = {
        "heat": finite_or_null("temperature"),
        "cold": -finite_or_null("temperature"),
        "rain": finite_or_null("rainfall"),
        "wind": finite_or_null("wind_speed"),
    }
    bucket = pmod(unix_date("obs_day"), lit(2 * top_n + 1))
    bucket_maxima = kept.groupBy("city", bucket).agg(
        count("*").alias("rows"),
        *(F.max(score).alias(name) for name, score in scores.items()),
    )
    cutoffs = bucket_maxima.groupBy("city").agg(
        F.sum("rows").alias("rows"),
        *(
            get(sort_array(collect_list(name), asc=False), top_n - 1).alias(name)
            for name in scores
        ),
    )
    filters = (score >= coalesce(name, score) for name, score in scores.items())
    readings = kept.select(*DAY_KEYS, "temperature", "rainfall", "wind_speed")
    return (
        Lookup(cutoffs, ["city"], "rows")
        .attach(readings)
        .filter(reduce(operator.or_, filters))
    )


def find_heat_waves(
    kept: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of days whose high exceeds the exact ``percentile`` of the city's daily highs."""
    daily_highs = aggregate_daily(
        kept.filter(is_finite("temperature")), high=F.max("temperature")
    )
    window = Window.partitionBy("city").orderBy("high")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = (
        F.row_number().over(window) * 100.0 >= count("*").over(full_window) * percentile
    )
    hot_days = (
        daily_highs.withColumn("upper_high", when(in_tail, col("high")))
        .withColumn("threshold", F.min("upper_high").over(full_window))
        .filter(col("high") > col("threshold"))
    )
    runs = find_consecutive_runs(
        hot_days, "city", threshold=F.min("threshold"), peak=F.max("high")
    )
    return runs.filter(col("days") >= min_days).toDF(
        "city", "wave_start", "wave_end", "wave_days", "threshold", "peak_temperature"
    )


def find_dry_spells(kept: DataFrame) -> DataFrame:
    """Count dry days and find the longest dry spell per city and year, taking the earliest on ties.

    A year's days fit in six bitmasks, so the only shuffle is a single aggregation by city and year.
    A wet or unmeasured day ends a spell.
    """
    offset = col("offset")
    is_wet = col("rainfall") >= WET_DAY_RAINFALL

    def build_mask(index: int, condition: Column) -> Column:
        in_block = offset.between(index * MASK_BITS, (index + 1) * MASK_BITS - 1)
        return bit_or(when(in_block & condition, mask_bit(offset)).otherwise(0))

    measured_masks = [build_mask(i, lit(True)) for i in range(_MASKS_PER_YEAR)]
    dry_masks = [
        mask.bitwiseXOR(build_mask(i, is_wet)) for i, mask in enumerate(measured_masks)
    ]
    yearly_stats = (
        kept.filter(valid_rainfall().isNotNull())
        .withColumn("offset", dayofyear("obs_day") - 1)
        .groupBy("city", "year")
        .agg(
            sum(map(bit_count, measured_masks)).alias("measured_days"),
            sum(map(bit_count, dry_masks)).alias("dry_days"),
            concat(*map(mask_text, dry_masks)).alias("dry_pattern"),
            F.min("obs_day").alias("first_day"),
        )
        # Dry spells are runs of ones in the bit string. The longest sorts last lexicographically.
        .withColumn("longest", array_max(split("dry_pattern", "0")))
    )
    start = date_add(
        "first_day", position("longest", "dry_pattern") - dayofyear("first_day")
    )
    return yearly_stats.select(
        "city",
        "year",
        "measured_days",
        "dry_days",
        length("longest").alias("longest_spell_days"),
        when(col("dry_days") > 0, start).alias("spell_start"),
    )
