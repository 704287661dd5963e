"""Repartitioning helpers that size shuffle tasks by row count.

Spark sizes tasks by compressed bytes. Readings are about twenty times larger in memory, so a
default-sized task cannot sort or aggregate its rows without spilling to disk.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from skyledger.functions.dates import month_number, week_start
from skyledger.session import shuffle_partitions

ROWS_PER_TASK = 1_000_000

# City-day keys that let aggregations and windows run after :func:`repartition_by_city_period`
# without a second shuffle.
GATHERED_DAY = ("city", "obs_week", "obs_day")

# Supported period columns, mapped to the functions that derive them from the observation day.
_PERIODS = {"obs_week": week_start, "obs_month": month_number}

# City-periods are counted in this many hash buckets, which bounds the data collected to the driver.
_BUCKETS = 1024


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to average at most ``ROWS_PER_TASK`` rows each.

    The result is never lower than the session's shuffle partition count.
    """
    return max(shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition about ``count`` rows by key. AQE may coalesce partitions only for small input."""
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(task_count(rows.sparkSession, count), *keys)


def repartition_by_city_period(
    rows: DataFrame, count: int, period: str = "obs_week"
) -> DataFrame:
    """Add the ``period`` column and repartition about ``count`` distinct rows by city and period.

    Most days have one row, so map-side aggregation would buffer a task's entire input for little
    benefit. Weeks still spread a large city across partitions and compress better than single days.
    """
    with_period = rows.withColumn(period, _PERIODS[period]("obs_day"))
    return repartition_by_keys(with_period, ("city", period), count)


class CityWeekPartitioner:
    """Skew-aware partitioner by city and week, for readings with any number of duplicates.

    A city-week is skewed if it would fill a task on its own. Only skewed weeks are pre-aggregated
    before the shuffle. Set ``period`` to ``obs_month`` to partition by month instead. ``weight``
    optionally names a column with the number of readings each row represents, which avoids a pass
    over the underlying readings.
    """

    def __init__(
        self, readings: DataFrame, period: str = "obs_week", weight: str | None = None
    ) -> None:
        bucket = pmod(xxhash64("city", _PERIODS[period]("obs_day")), lit(_BUCKETS))
        count = F.sum(weight) if weight else F.count("*")
        bucket_sizes = dict(readings.groupBy(bucket).agg(count).collect())
        self._period = period
        self._count = sum(bucket_sizes.values())
        threshold = ROWS_PER_TASK + self._count / _BUCKETS
        skewed_buckets = [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
        self._is_crowded = bucket.isin(skewed_buckets) if skewed_buckets else None

    def gather(self, rows: DataFrame) -> DataFrame:
        """Apply :func:`repartition_by_city_period` after deduplicating rows in skewed periods.

        The added ``copies`` column is the number of identical input rows each row represents.
        """
        weighted = rows.withColumn("copies", lit(1).cast("bigint"))
        if self._is_crowded is not None:
            deduplicated = rows.filter(self._is_crowded).groupBy(*rows.columns).count()
            weighted = weighted.filter(~self._is_crowded).union(deduplicated)
        return repartition_by_city_period(weighted, self._count, self._period)

    def aggregate(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute the given aggregates per city and day."""
        non_skewed = (
            rows if self._is_crowded is None else rows.filter(~self._is_crowded)
        )
        partitioned = repartition_by_city_period(non_skewed, self._count, self._period)
        daily = (
            partitioned.groupBy("city", self._period, "obs_day")
            .agg(*aggregates)
            .drop(self._period)
        )
        if self._is_crowded is None:
            return daily
        return daily.union(
            rows.filter(self._is_crowded).groupBy("city", "obs_day").agg(*aggregates)
        )
