"""Transform raw readings into the cleaned daily table.

A *valid* row has a non-null city and a parseable date. Cities are matched exactly, duplicate rows
are retained, and NaN and infinities are not treated as missing values.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, month, when, year

from skyledger.functions.dates import parse_day
from skyledger.functions.numbers import clamp
from skyledger.operators.lookup import Lookup
from skyledger.schema import ALLOWED_RANGES, MEASURES

DROP_REASONS = ("null_date", "invalid_date", "null_city")


def parse_dates(
    df: DataFrame, text_col: str = "obs_date", date_col: str = "obs_day"
) -> DataFrame:
    """Parse ``text_col`` into ``date_col``, using null for unparseable values."""
    return df.withColumn(date_col, parse_day(col(text_col)))


def drop_missing_keys(
    readings: DataFrame, keys: Sequence[str] = ("city", "obs_day")
) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this allows predicate pushdown."""
    return readings.filter(
        reduce(operator.and_, (col(key).isNotNull() for key in keys))
    )


def add_calendar_columns(readings: DataFrame, date_col: str = "obs_day") -> DataFrame:
    """Add ``year`` and ``month`` (1 to 12) columns derived from ``date_col``."""
    return readings.withColumns({"year": year(date_col), "month": month(date_col)})


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Filter raw readings to valid rows and add ``obs_day``, ``year`` and ``month``."""
    return add_calendar_columns(drop_missing_keys(parse_dates(readings)))


def drop_reason() -> Column:
    """Return the first of ``DROP_REASONS`` that applies to a raw reading, or null if valid."""
    return (
        when(col("obs_date").isNull(), "null_date")
        .when(parse_day(col("obs_date")).isNull(), "invalid_date")
        .when(col("city").isNull(), "null_city")
    )


def dropped_rows(readings: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`filter_valid_readings`, with their ``reason``."""
    return readings.withColumn("reason", drop_reason()).filter(
        col("reason").isNotNull()
    )


def filter_by_key(readings: DataFrame, value: str, key: str = "city") -> DataFrame:
    """Return rows where ``key`` equals ``value`` exactly. The filter is pushed down to the scan."""
    return readings.filter(col(key) == value)


def group_means(
    readings: DataFrame,
    keys: Sequence[str] = ("city",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute each group's row count (``kept_rows``) and ``mean_<measure>`` of non-null values."""
    means = [avg(name).alias(f"mean_{name}") for name in measures]
    return readings.groupBy(*keys).agg(count("*").alias("kept_rows"), *means)


def join_group_means(
    readings: DataFrame,
    keys: Sequence[str] = ("city",),
    measures: Sequence[str] = MEASURES,
    needed: Column | None = None,
) -> DataFrame:
    """Join group means to every row, or at least to the rows matching ``needed`` if given."""
    means = Lookup(group_means(readings, keys, measures), keys, weight="kept_rows")
    return means.attach(readings, needed=needed).drop("kept_rows")


def fill_nulls(readings: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column from its fallback column, then drop the fallback columns."""
    filled = {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    return readings.withColumns(filled).drop(*fallbacks.values())


def impute_group_mean(
    readings: DataFrame,
    keys: Sequence[str] = ("city",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Impute nulls with the group mean, skipping measures that are not in the DataFrame.

    All measures share one aggregation and one join. A window would send all rows for a key to a
    single task.
    """
    columns = [name for name in measures if name in readings.columns]
    if not columns:
        return readings
    has_null = reduce(operator.or_, (col(name).isNull() for name in columns))
    joined = join_group_means(readings, keys, columns, needed=has_null)
    return fill_nulls(joined, {name: f"mean_{name}" for name in columns}).select(
        *readings.columns
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid rows and impute nulls with city means computed from those rows only."""
    return impute_group_mean(filter_valid_readings(readings))


def clamp_measures(
    readings: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]] = ALLOWED_RANGES,
) -> DataFrame:
    """Clamp measures to their ranges and count each row's changes in ``clamped_values``."""
    clamped = {name: clamp(col(name), *bounds) for name, bounds in ranges.items()}
    changes = [
        (~value.eqNullSafe(col(name))).cast("int") for name, value in clamped.items()
    ]
    return readings.withColumn("clamped_values", sum(changes, lit(0))).withColumns(
        clamped
    )
