"""Warming per decade by the seasonal Kendall slope of Hirsch, Slack and Smith (1982)."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    shiftright,
    size,
    struct,
)

from skyledger.functions.numbers import is_finite

# Maximum number of slopes that a task holds in memory. A century of monthly data has 59,400.
BLOCK_SLOPES = 1_000_000


def estimate_trends(summary_df: DataFrame) -> DataFrame:
    """Estimate each city's trend per decade from the median same-month slope across years.

    Each city is aggregated into one row of up to twelve short series with one value per year.
    Pairwise slopes are computed inside :func:`median_slope` and never materialized as rows.
    """

    @pandas_udf("double")
    def compute_annual_slope(years: pd.Series, temperatures: pd.Series) -> pd.Series:
        return pd.Series(map(median_slope, years, temperatures), dtype=float)

    year_count = size("years").cast("bigint")
    return (
        summary_df.where(is_finite("avg_temperature"))
        .groupBy("city", "month")
        .agg(collect_list(struct("year", "avg_temperature")).alias("points"))
        .withColumns(
            {"years": col("points.year"), "values": col("points.avg_temperature")}
        )
        .groupBy("city")
        .agg(
            F.sum(year_count).cast("int").alias("month_count"),
            shiftright(F.sum(year_count * (year_count - 1)), 1).alias("pair_count"),
            collect_list(struct("years", "values")).alias("seasons"),
        )
        .where(col("pair_count") > 0)
        .withColumn(
            "trend_per_decade",
            compute_annual_slope("seasons.years", "seasons.values") * 10,
        )
        .drop("seasons")
    )


def median_slope(
    years: list[np.ndarray], values: list[np.ndarray], block_slopes: int = BLOCK_SLOPES
) -> float:
    """Compute the exact median of all within-series pairwise slopes in bounded memory."""

    def iter_blocks() -> Iterator[np.ndarray]:
        for x, y in zip(years, values):
            block_size = max(1, block_slopes // len(x))
            for start in range(0, len(x), block_size):
                dx = x - x[start : start + block_size, None]
                dy = y - y[start : start + block_size, None]
                yield dy[dx > 0] / dx[dx > 0]

    count = sum(len(x) * (len(x) - 1) // 2 for x in years)
    if count <= block_slopes:
        return float(np.median(np.concatenate(list(iter_blocks()))))
    return float(
        np.mean(
            [_quickselect(iter_blocks, rank) for rank in {(count - 1) // 2, count // 2}]
        )
    )


def _quickselect(iter_blocks: Callable[[], Iterator[np.ndarray]], rank: int) -> float:
    """Return the value at zero-based ``rank`` in sorted order, using multi-pass quickselect."""
    low, high = -np.inf, np.inf
    while True:
        candidates = (
            block[(block >= low) & (block <= high)] for block in iter_blocks()
        )
        medians = sorted(
            np.sort(block)[len(block) // 2] for block in candidates if len(block)
        )
        pivot = medians[len(medians) // 2]
        counts = [
            ((block < pivot).sum(), (block <= pivot).sum()) for block in iter_blocks()
        ]
        count_lt, count_le = np.sum(counts, axis=0)
        if rank < count_lt:
            high = np.nextafter(pivot, -np.inf)
        elif rank >= count_le:
            low = np.nextafter(pivot, np.inf)
        else:
            return pivot
