"""Data quality audits: dropped rows, duplicates, misspelt cities and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    desc,
    lit,
    lower,
    to_date,
    trim,
    when,
)

from skyledger.functions.dates import month_number
from skyledger.functions.numbers import finite_or_null, total
from skyledger.operators.cleaning import DROP_REASONS, drop_reason
from skyledger.partitioning import GATHERED_DAY, CityWeekPartitioner
from skyledger.schema import MEASURES

# A row is late if it arrives at least this many calendar months after its observation month.
LATE_AFTER_MONTHS = 2


def count_stages(readings_df: DataFrame) -> DataFrame:
    """Return one row with the counts before (``rows_read``) and after (``rows_kept``) cleaning."""
    valid_count = count_if(drop_reason().isNull())
    return readings_df.agg(
        F.count("*").alias("rows_read"), valid_count.alias("rows_kept")
    )


def reconcile_rows(observations_df: DataFrame) -> DataFrame:
    """Count the rows read, dropped (by reason) and kept for each source file.

    The result includes a grand total row with a null ``source_file``.
    """
    reason = col("reason")
    counts = {
        "rows_read": F.count("*"),
        **{name: count_if(reason == name) for name in DROP_REASONS},
        "rows_kept": count_if(reason.isNull()),
    }
    file_counts_df = (
        observations_df.withColumn("reason", drop_reason())
        .groupBy("source_file")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    totals_df = file_counts_df.agg(*(total(name).alias(name) for name in counts))
    return file_counts_df.unionByName(totals_df, allowMissingColumns=True)


def find_duplicates(clean_df: DataFrame) -> DataFrame:
    """Find city-days with more than one row.

    ``versions`` is 1 for exact duplicates and higher for conflicting values. Distinct versions and
    files are counted with ``dense_rank`` to avoid holding sets of them in memory.
    """
    day_window = Window.partitionBy(*GATHERED_DAY)
    version_window = day_window.orderBy(*MEASURES)
    full_day_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_df = (
        CityWeekPartitioner(clean_df)
        .gather(clean_df.select("city", "obs_day", "source_file", *MEASURES))
        .withColumns(
            {
                "rows": F.sum("copies").over(full_day_window),
                "version": dense_rank().over(version_window),
            }
        )
        .filter(col("rows") > 1)
        .withColumn("file", dense_rank().over(day_window.orderBy("source_file")))
    )
    spread = F.max(finite_or_null("temperature")) - F.min(finite_or_null("temperature"))
    daily_df = duplicates_df.groupBy(*GATHERED_DAY).agg(
        F.sum("copies").alias("row_count"),
        F.max("version").cast("bigint").alias("versions"),
        F.max("file").cast("bigint").alias("source_files"),
        spread.alias("temperature_spread"),
    )
    return daily_df.drop("obs_week")


def audit_spellings(readings_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Classify each city name as ``listed``, ``silent``, ``variant`` or ``unknown``.

    A ``silent`` city is listed but has no readings. A ``variant`` differs from a listed name only
    in case or in leading and trailing spaces.
    """
    normalized_name = lower(trim("city")).alias("folded")
    names_df = (
        readings_df.filter(col("city").isNotNull())
        .select("city", lit(False).alias("listed"))
        .unionByName(cities.select("city", lit(True).alias("listed")))
        .groupBy("city")
        .agg(
            count_if(~col("listed")).alias("row_count"),
            bool_or("listed").alias("listed"),
        )
    )
    canonical_names_df = cities.groupBy(normalized_name).agg(
        F.min("city").alias("match")
    )

    is_listed = col("listed")
    status = (
        when(is_listed & (col("row_count") > 0), "listed")
        .when(is_listed, "silent")
        .when(col("match").isNotNull(), "variant")
        .otherwise("unknown")
    )
    listed_city = when(is_listed, col("city")).otherwise(col("match"))
    return (
        names_df.select("*", normalized_name)
        .join(canonical_names_df, "folded", "left")
        .select(
            "city",
            "row_count",
            status.alias("status"),
            listed_city.alias("listed_city"),
        )
    )


def report_lateness(clean_df: DataFrame) -> DataFrame:
    """Report lag statistics and the number of city-months with late rows, per arrival day.

    The exact median is computed from cumulative row counts per lag, which avoids sorting
    individual rows when a full backfill arrives on a single day.
    """
    arrivals_df = clean_df.withColumn("arrival_day", to_date("arrived_at"))
    lag = datediff("arrival_day", "obs_day")
    is_late = month_number("arrival_day") - month_number("obs_day") >= LATE_AFTER_MONTHS

    arrival_window = Window.partitionBy("arrival_day")
    cumulative_count = F.sum("count").over(arrival_window.orderBy(desc("obs_day")))
    count = col("count")
    lag_stats_df = (
        arrivals_df.groupBy("arrival_day", "obs_day")
        .count()
        .withColumn(
            "reaches_middle", cumulative_count * 2 >= F.sum(count).over(arrival_window)
        )
        .groupBy("arrival_day")
        .agg(
            F.sum(count).alias("kept_rows"),
            total(when(is_late, count)).alias("late_rows"),
            total(when(lag < 0, count)).alias("future_rows"),
            F.min(when(col("reaches_middle"), lag)).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
    reopened_df = (
        arrivals_df.filter(is_late)
        .groupBy("arrival_day")
        .agg(count_distinct("city", "year", "month").alias("reopened_months"))
    )
    return lag_stats_df.join(reopened_df, "arrival_day", "left").fillna(
        0, ["reopened_months"]
    )
