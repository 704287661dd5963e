"""Detect temperature bias in feeds and merge the feeds with bias correction.

The consensus temperature for a city and day is the median across its feeds. Unlike a mean, this
keeps a faulty feed from making accurate ones look biased, and it needs no pairwise comparison.

Medians are computed over plausible temperatures in integer tenths of a degree. Spark stores a count
per distinct value, so aggregation state is bounded regardless of the number of feeds or days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode_outer,
    least,
    lit,
    median,
    percentile,
    row_number,
    when,
)

from skyledger.functions.dates import month_number
from skyledger.functions.numbers import plausible_or_null, total
from skyledger.operators.daily import DAY_KEYS
from skyledger.operators.lookup import Lookup
from skyledger.partitioning import (
    GATHERED_DAY,
    CityWeekPartitioner,
    repartition_by_city_period,
)
from skyledger.storage import materialize

DEFAULT_TOLERANCE = 1.0
DEFAULT_MIN_DAYS = 30


def daily_medians_by_feed(valid_df: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Materialize each feed's median temperature per city and day, in ``tenths`` of a degree.

    Files not registered in ``feed_files`` share a null ``feed_id``. The consensus is computed while
    a day's readings are co-located, so they are shuffled only once. ``voters`` counts the day's
    registered feeds, and ``distance`` is a feed's signed deviation from their median, in tenths.
    """
    tenths = F.round(plausible_or_null("temperature") * 10).cast("int")
    df = valid_df.select(*DAY_KEYS, "source_file", tenths.alias("tenths")).dropna(
        subset="tenths"
    )
    day_window = Window.partitionBy("city", "obs_month", "obs_day")
    feed_window = Window.partitionBy("city", "obs_month", "obs_day", "feed_id").orderBy(
        "tenths"
    )
    full_feed_window = feed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    registered_tenths = when(col("feed_id").isNotNull(), col("tenths"))
    # Computing the median over a window avoids serialising state for each of the many small groups.
    daily_medians = (
        _attach_feed_ids(df, feed_files)
        .select(
            *DAY_KEYS,
            "obs_month",
            "feed_id",
            row_number().over(feed_window).alias("place"),
            percentile("tenths", 0.5, col("copies"))
            .over(full_feed_window)
            .alias("tenths"),
        )
        .filter(col("place") == 1)
        .select(
            *DAY_KEYS,
            "feed_id",
            "tenths",
            F.count("feed_id").over(day_window).alias("voters"),
            (col("tenths") - median(registered_tenths).over(day_window)).alias(
                "distance"
            ),
        )
    )
    return materialize(daily_medians, "feed-days")


def evaluate_feed_bias(
    daily_medians: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    min_days: int = DEFAULT_MIN_DAYS,
) -> DataFrame:
    """Estimate each registered feed's bias in degrees and assign a ``verdict``.

    ``bias`` is the median deviation from the consensus on ``voted_days`` (three or more feeds).
    Given at least ``min_days`` of those, a feed is ``miscalibrated`` if its absolute bias reaches
    ``tolerance``, and ``sound`` otherwise. ``pair_gap`` is the median difference from the other
    feed on ``paired_days`` (exactly two feeds). It cannot identify which feed is biased, so it
    marks a feed ``disputed`` at worst. A feed with too few days of both kinds is ``unchecked``.
    ``daily_medians`` is the output of :func:`daily_medians_by_feed`.
    """
    delta_counts = (
        daily_medians.filter(col("feed_id").isNotNull())
        .groupBy("feed_id", least("voters", lit(3)).alias("feeds"), "distance")
        .count()
    )
    feed_count = col("feeds")
    delta = col("distance")
    count = col("count")
    has_consensus = col("voted_days") >= min_days
    has_pairs = col("paired_days") >= min_days
    verdict = (
        when(
            has_consensus,
            when(F.abs("bias") >= tolerance, "miscalibrated").otherwise("sound"),
        )
        .when(
            has_pairs,
            when(F.abs("pair_gap") >= tolerance, "disputed").otherwise("sound"),
        )
        .otherwise("unchecked")
    )
    return (
        delta_counts.groupBy("feed_id")
        .agg(
            total(count).alias("days"),
            total(when(feed_count > 2, count)).alias("voted_days"),
            (percentile(when(feed_count > 2, delta), 0.5, count) / 10).alias("bias"),
            total(when(feed_count == 2, count)).alias("paired_days"),
            (percentile(when(feed_count == 2, 2 * delta), 0.5, count) / 10).alias(
                "pair_gap"
            ),
        )
        .withColumn("verdict", verdict)
    )


def merge_feeds(daily_medians: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Average feeds into one ``temperature`` per city and day, correcting miscalibrated feeds.

    Feeds are weighted equally regardless of row count. A day ``is_disputed`` if any of its feeds
    is disputed.
    """
    verdict = col("verdict")
    flagged = verdicts.filter(verdict.isin("miscalibrated", "disputed")).select(
        "feed_id",
        "verdict",
        when(verdict == "miscalibrated", col("bias")).alias("bias"),
    )
    joined = Lookup(flagged, ["feed_id"]).attach(
        daily_medians, needed=col("feed_id").isNotNull()
    )
    return (
        repartition_by_city_period(joined, daily_medians.count())
        .groupBy(*GATHERED_DAY)
        .agg(
            avg(col("tenths") / 10 - coalesce("bias", lit(0.0))).alias("temperature"),
            F.count("*").alias("feeds"),
            F.count("bias").alias("corrected_feeds"),
            bool_or(verdict.eqNullSafe("disputed")).alias("is_disputed"),
        )
        .drop("obs_week")
    )


def _attach_feed_ids(readings: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Partition readings by city and ``obs_month``, adding ``copies`` and the file's ``feed_id``.

    The file registry grows with the archive, and joining it directly would also shuffle the
    readings by file. Instead, each entry is replicated to every city and month its file covers.
    """
    file_months = readings.groupBy(
        "source_file", "city", month_number("obs_day").alias("month")
    )
    row_counts = file_months.agg(
        F.min("obs_day").alias("obs_day"), F.count("*").alias("rows")
    )
    file_stats = materialize(row_counts.drop("month"), "file-months")
    registry_entries = Lookup(feed_files, ["source_file"]).attach(
        file_stats.drop("rows"), "inner"
    )
    combined = readings.unionByName(registry_entries, allowMissingColumns=True)
    file_window = Window.partitionBy("city", "obs_month", "source_file")
    return (
        CityWeekPartitioner(file_stats, "obs_month", weight="rows")
        .gather(combined)
        .withColumn("feed_ids", collect_list("feed_id").over(file_window))
        .filter(col("tenths").isNotNull())
        .withColumn("feed_id", explode_outer("feed_ids"))
        .drop("source_file", "feed_ids")
    )
