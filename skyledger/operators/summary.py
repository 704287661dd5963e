"""Compute the monthly summary per city in a single scan, without a join.

Imputing nulls with the city's mean and then summing a month is equivalent to summing the non-null
values and adding the mean once per null. Readings are therefore reduced to partial aggregates
(*partials*): the row count and each measure's count and sum, per city and month. Partials are
combined map-side, which mitigates skew from high-volume cities, and are additive across
deliveries. This leaves twelve rows per city per year.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, try_divide, when

from skyledger.functions.numbers import is_finite
from skyledger.operators.cleaning import add_calendar_columns, parse_dates

MONTH_KEYS = ("year", "month", "city")
SUMMARY_MEASURES = ("temperature", "rainfall", "humidity")
SUMMARY_METRICS = ("avg_temperature", "total_rainfall", "avg_humidity")

# Finite metrics that differ by no more than this are treated as unchanged.
RESTATEMENT_TOLERANCE = 0.00001


def monthly_partials(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to ``kept_rows``, ``<measure>_count`` and ``<measure>_sum`` per city and month."""
    return readings.groupBy(*extra_keys, *MONTH_KEYS).agg(
        F.count("*").alias("kept_rows"),
        *(F.count(name).alias(f"{name}_count") for name in SUMMARY_MEASURES),
        *(F.sum(name).alias(f"{name}_sum") for name in SUMMARY_MEASURES),
    )


def raw_partials(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partials from raw readings, keeping rows with no date or city under null keys.

    This lets the same scan count the dropped rows. An accumulator would be unreliable, because it
    double-counts tasks that are rerun after an executor is lost.
    """
    return monthly_partials(add_calendar_columns(parse_dates(readings)), *extra_keys)


def combine_partials(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the partials that belong to the same month and city."""
    stat_columns = [
        f"{name}_{stat}" for stat in ("count", "sum") for name in SUMMARY_MEASURES
    ]
    sums = [F.sum(name).alias(name) for name in ("kept_rows", *stat_columns)]
    return partials.groupBy(*extra_keys, *MONTH_KEYS).agg(*sums)


def impute_partials(
    partials: DataFrame, slots: str = "kept_rows", keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Add each key's all-time ``<measure>_mean`` and the imputed monthly ``<measure>_total``.

    ``slots`` names the column with the expected number of values. The total is the sum of the
    observed values plus the mean for each missing one.
    """
    history_window = Window.partitionBy(*keys)
    means, totals = {}, {}
    for name in SUMMARY_MEASURES:
        count = col(f"{name}_count")
        observed_sum = col(f"{name}_sum")
        means[f"{name}_mean"] = try_divide(
            F.sum(observed_sum).over(history_window), F.sum(count).over(history_window)
        )
        missing_count = col(slots) - count
        imputed_total = coalesce(observed_sum, lit(0.0)) + missing_count * col(
            f"{name}_mean"
        )
        # A month with no missing values must not use the mean, because 0 * NaN is NaN.
        totals[f"{name}_total"] = when(missing_count == 0, observed_sum).otherwise(
            imputed_total
        )
    return partials.withColumns(means).withColumns(totals)


def summary_metric_columns(slots: str = "kept_rows") -> list[Column]:
    """Return the three published metrics, derived from the totals of :func:`impute_partials`."""
    return [
        (col("temperature_total") / col(slots)).alias("avg_temperature"),
        col("rainfall_total").alias("total_rainfall"),
        (col("humidity_total") / col(slots)).alias("avg_humidity"),
    ]


def finalize_summary(partials: DataFrame) -> DataFrame:
    """Convert partials to summary rows. The partials must cover each city's full history."""
    return impute_partials(partials).select(*MONTH_KEYS, *summary_metric_columns())


def summarize_months(valid_df: DataFrame) -> DataFrame:
    """Compute monthly mean temperature, total rainfall and mean humidity per city, imputing nulls.

    A metric is null, never 0, if the city has no values at all for that measure.
    """
    return finalize_summary(monthly_partials(valid_df))


def audit_imputation(valid_df: DataFrame) -> DataFrame:
    """Report the number of imputed values and the amount of imputed rainfall per month and city."""
    imputed_counts = {
        f"filled_{name}": when(
            col(f"{name}_mean").isNotNull(), col("kept_rows") - col(f"{name}_count")
        ).otherwise(0)
        for name in SUMMARY_MEASURES
    }
    rainfall_fill_count = col("filled_rainfall")
    imputed_rainfall = when(
        rainfall_fill_count > 0, rainfall_fill_count * col("rainfall_mean")
    )
    return (
        impute_partials(monthly_partials(valid_df))
        .withColumns(imputed_counts)
        .select(
            *MONTH_KEYS,
            "kept_rows",
            *imputed_counts,
            coalesce("rainfall_sum", lit(0.0)).alias("observed_rainfall"),
            imputed_rainfall.otherwise(0.0).alias("imputed_rainfall"),
        )
    )


def roll_up(valid_df: DataFrame) -> DataFrame:
    """Roll up each city's summary metrics to quarterly, yearly and all-time grains."""
    total_columns = ["kept_rows", *(f"{name}_total" for name in SUMMARY_MEASURES)]
    grain = (
        when(col("quarter").isNotNull(), "quarter")
        .when(col("year").isNotNull(), "year")
        .otherwise("all")
    )
    grouping_sets = [("city", "year", "quarter"), ("city", "year"), ("city",)]
    return (
        impute_partials(monthly_partials(valid_df))
        .withColumn("quarter", ceil(col("month") / 3).cast("int"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*(F.sum(name).alias(name) for name in total_columns))
        .select(
            "city",
            grain.alias("grain"),
            "year",
            "quarter",
            "kept_rows",
            *summary_metric_columns(),
        )
    )


def find_restatements(
    valid_df: DataFrame, old_cutoff: Column, new_cutoff: Column
) -> DataFrame:
    """Find summary rows ``added`` or ``restated`` by readings that arrived between two cutoffs.

    The old and new summaries each impute nulls with their own means, so a month can change even if
    it received no new rows. Both summaries are computed in a single scan.
    """
    arrived = valid_df.filter(col("arrived_at") <= new_cutoff)
    partials = monthly_partials(
        arrived.withColumn("is_old", arrived.arrived_at <= old_cutoff), "is_old"
    )
    sides = when(col("is_old"), lit(["old", "new"])).otherwise(lit(["new"]))
    per_side = combine_partials(partials.withColumn("side", explode(sides)), "side")
    imputed = impute_partials(per_side, keys=("side", "city"))
    summaries = imputed.select("side", *MONTH_KEYS, *summary_metric_columns())

    pivoted_metrics = {
        f"{side}_{name}": F.max(when(col("side") == side, col(metric)))
        for name, metric in zip(SUMMARY_MEASURES, SUMMARY_METRICS)
        for side in ("old", "new")
    }
    comparison = summaries.groupBy(*MONTH_KEYS).agg(
        when(F.count("*") == 1, "added").otherwise("restated").alias("change_kind"),
        *(value.alias(name) for name, value in pivoted_metrics.items()),
    )
    changes = [
        _differs(col(f"old_{name}"), col(f"new_{name}")) for name in SUMMARY_MEASURES
    ]
    return comparison.filter(
        reduce(operator.or_, changes, col("change_kind") == "added")
    )


def _differs(old: Column, new: Column) -> Column:
    exceeds_tolerance = F.abs(new - old) > RESTATEMENT_TOLERANCE
    return when(is_finite(old) & is_finite(new), exceeds_tolerance).otherwise(
        ~old.eqNullSafe(new)
    )
