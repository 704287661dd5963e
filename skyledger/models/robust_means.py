"""Sigma-clipped city means that are robust to sentinel values and outliers.

Each iteration permanently drops values more than ``MAX_DEVIATIONS`` sample standard deviations from
the mean of the remaining values. Clipping stops when nothing is dropped, or after ``MAX_PASSES``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, sqrt, try_divide

from skyledger.functions.numbers import finite_or_null
from skyledger.operators.lookup import Lookup
from skyledger.operators.reshape import unpivot_measures
from skyledger.schema import SYMMETRIC_MEASURES
from skyledger.storage import materialize

MAX_DEVIATIONS = 3.0
MAX_PASSES = 10

_KEYS = ["city", "measure"]
_FIGURES = ["value_count", "remaining_count", "robust_mean"]


def sigma_clipped_means(
    clean_df: DataFrame, measures: Sequence[str] = SYMMETRIC_MEASURES
) -> DataFrame:
    """Compute the sigma-clipped mean of the finite values for each city and measure.

    Iterations run on value counts, which are small because readings are rounded, and never collect
    a city's rows. Variance is computed in two passes (mean, then squared deviations), so a dropped
    outlier of any size leaves no numerical error. Converged groups skip later iterations.
    """
    values_df = unpivot_measures(
        clean_df, ["city"], {name: finite_or_null(name) for name in measures}, "value"
    )
    counts_df = materialize(values_df.groupBy(*_KEYS, "value").count(), "value-counts")
    remaining_df = counts_df.withColumn("value_count", lit(None).cast("bigint"))
    converged_dfs = []
    for iteration in range(MAX_PASSES + 1):
        means = Lookup(_means(remaining_df), _KEYS, weight="distinct_values")
        stats_df = means.table.select(*_KEYS, *_FIGURES, lit(iteration).alias("rounds"))
        unconverged = Lookup(
            _groups_with_outliers(counts_df, means), _KEYS, weight="distinct_values"
        )
        if unconverged.is_empty or iteration == MAX_PASSES:
            break
        converged_dfs.append(stats_df.join(unconverged.table, _KEYS, "left_anti"))
        is_inlier = F.abs(col("value") - col("robust_mean")) <= col("reach")
        remaining_df = _within_range(counts_df, unconverged).filter(is_inlier)
    return reduce(DataFrame.union, converged_dfs, stats_df)


def _means(remaining_df: DataFrame) -> DataFrame:
    """Compute per-group statistics. The remaining values are exactly those in ``[low, high]``."""
    value = col("value")
    total_count = F.sum("count")
    return remaining_df.groupBy(*_KEYS).agg(
        coalesce(first("value_count"), total_count).alias("value_count"),
        total_count.alias("remaining_count"),
        (F.sum(value * col("count")) / total_count).alias("robust_mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count("*").alias("distinct_values"),
    )


def _groups_with_outliers(counts_df: DataFrame, means: Lookup) -> DataFrame:
    """Return groups with a value further from the mean than the clipping threshold, ``reach``."""
    deviation = F.abs(col("value") - col("robust_mean"))
    variance = try_divide(
        F.sum(deviation**2 * col("count")), col("remaining_count") - 1
    )
    return (
        _within_range(counts_df, means)
        .filter(col("low") < col("high"))
        .groupBy(*means.table.columns)
        .agg(
            (sqrt(variance) * MAX_DEVIATIONS).alias("reach"),
            F.max(deviation).alias("furthest"),
        )
        .filter((col("reach") > 0) & (col("furthest") > col("reach")))
    )


def _within_range(counts_df: DataFrame, bounds: Lookup) -> DataFrame:
    return bounds.attach(counts_df, "inner").filter(
        col("value").between(col("low"), col("high"))
    )
