"""Detect persistent level shifts in a city's temperatures, such as those from a relocated sensor.

Monthly anomalies shared by all cities are subtracted first, so that weather and climate are not
mistaken for a shift. The remainder is searched for changepoints, in the manner of the standard
normal homogeneity test (Alexandersson, 1986).
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    pandas_udf,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    when,
)

from skyledger.models.temperatures import with_year_and_month
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize

# Minimum months on either side of a shift, and its minimum size in degrees and standard errors.
MIN_SEGMENT_MONTHS = 6
MIN_SHIFT = 0.8
MIN_T_VALUE = 4.5

# A city needs this many years of a calendar month to contribute to the shared anomaly. With fewer
# than MIN_NETWORK_CITIES such cities, a shift in one city could bias the others.
MIN_NORMAL_YEARS = 3
MIN_NETWORK_CITIES = 5

# Noise floor for monthly means, in degrees. Keeps the test well defined on a noiseless series.
_MIN_NOISE = 0.05


def homogenize(monthly_df: DataFrame) -> DataFrame:
    """Adjust each city's monthly series to the level of its latest ``segment``.

    ``shift`` is the step size in the first month of a new segment, and null elsewhere. Each city's
    series is collected into a single row, whose size is bounded by the number of months.
    """

    @pandas_udf("array<double>")
    def find_shifts_udf(month_numbers: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(map(find_shifts, month_numbers, values))

    materialized_df = materialize(monthly_df, "cells")
    local_signal = col("temperature") - coalesce("shared_anomaly", lit(0.0))
    point = struct("month_number", "temperature", local_signal.alias("own_part"))
    shifts_df = (
        Lookup(_shared_anomalies(materialized_df), ["month_number"])
        .attach(materialized_df)
        .groupBy("city")
        .agg(sort_array(collect_list(point)).alias("point"))
        .withColumn("shift", find_shifts_udf("point.month_number", "point.own_part"))
        .select("city", inline(arrays_zip("point", "shift")))
        .select("city", "point.*", "shift")
    )

    running_window = Window.partitionBy("city").orderBy("month_number")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjusted_df = with_year_and_month(shifts_df).withColumns(
        {
            "segment": (count_if(col("shift") != 0).over(running_window) + 1).cast(
                "int"
            ),
            "adjustment": F.sum("shift").over(full_window)
            - F.sum("shift").over(running_window),
        }
    )
    return adjusted_df.select(
        "city",
        "year",
        "month",
        "segment",
        nullifzero("shift").alias("shift"),
        col("temperature").alias("raw_temperature"),
        "adjustment",
        (col("temperature") + col("adjustment")).alias("adjusted_temperature"),
    )


def find_shifts(month_numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the size of the level shift starting at each month of a series, or 0 if none.

    Shifts are fitted jointly with the seasonal cycle, which a mid-year shift would otherwise bias.
    Forward selection adds the best changepoint until none is significant. Backward elimination
    then removes those whose jointly fitted size is below ``MIN_SHIFT``.
    """
    shifts = np.zeros(len(values))
    if len(values) < 3 * MIN_SEGMENT_MONTHS:
        return shifts
    angles = np.outer(month_numbers % 12, [1, 2]) * math.tau / 12
    harmonics = np.column_stack([np.ones(len(values)), np.sin(angles), np.cos(angles)])

    def build_design(breaks: list[int]) -> np.ndarray:
        return np.column_stack(
            [harmonics, np.arange(len(values))[:, None] >= np.array(breaks)]
        )

    breaks: list[int] = []
    while (
        changepoint := _find_next_changepoint(build_design(breaks), values, breaks)
    ) is not None:
        breaks.append(changepoint)
    while breaks:
        shift_sizes = np.linalg.lstsq(build_design(breaks), values)[0][
            harmonics.shape[1] :
        ]
        if np.abs(shift_sizes).min() >= MIN_SHIFT:
            shifts[breaks] = shift_sizes
            break
        breaks.pop(np.abs(shift_sizes).argmin())
    return shifts


def _find_next_changepoint(
    design: np.ndarray, values: np.ndarray, breaks: list[int]
) -> int | None:
    """Return the changepoint that most reduces the squared error, or None if not significant."""
    left_vectors, singular_values, _ = np.linalg.svd(design, full_matrices=False)
    basis = left_vectors[:, singular_values > 1e-8]
    residuals = values - basis @ (basis.T @ values)

    # Use suffix sums to score all candidate changepoints at once.
    months = np.arange(len(values))
    suffix_sums = np.cumsum(np.column_stack([residuals, basis])[::-1], axis=0)[::-1]
    sq_norms = len(values) - months - (suffix_sums[:, 1:] ** 2).sum(axis=1)
    boundary_distance = np.abs(months[:, None] - [0, *breaks, len(values)]).min(axis=1)
    is_valid = (boundary_distance >= MIN_SEGMENT_MONTHS) & (sq_norms > 1e-8)
    gains = np.divide(
        suffix_sums[:, 0] ** 2, sq_norms, out=np.zeros(len(values)), where=is_valid
    )

    best = int(gains.argmax())
    variance = (residuals @ residuals - gains[best]) / (
        len(values) - basis.shape[1] - 1
    )
    return best if gains[best] > MIN_T_VALUE**2 * max(variance, _MIN_NOISE**2) else None


def _shared_anomalies(monthly_df: DataFrame) -> DataFrame:
    """Return each month's median anomaly across cities, relative to each city's monthly normal."""
    month_window = Window.partitionBy("city", pmod("month_number", lit(12)))
    anomaly = col("temperature") - avg("temperature").over(month_window)
    has_normal = count("*").over(month_window) >= MIN_NORMAL_YEARS
    median = when(
        count("anomaly") >= MIN_NETWORK_CITIES, percentile_approx("anomaly", 0.5)
    )
    anomalies_df = monthly_df.withColumn("anomaly", when(has_normal, anomaly))
    return anomalies_df.groupBy("month_number").agg(median.alias("shared_anomaly"))
