"""Numeric range checks that distinguish null, NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from skyledger.schema import PLAUSIBLE_RANGES


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above them. Propagates null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregations skip them."""
    return when(is_finite(col_name), col(col_name))


def plausible_or_null(measure: str) -> Column:
    """Replace values outside the measure's plausible sensor range with null."""
    return when(col(measure).between(*PLAUSIBLE_RANGES[measure]), col(measure))


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves null and NaN."""
    clamped = when(isnan(value), value)
    if low is not None:
        clamped = clamped.when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
