"""Alternatives to imputing with the city's all-time mean, and a backtest of their accuracy.

Unlike in the cleaning module, NaN and infinite values are treated as missing here.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.operators.cleaning import add_calendar_columns, fill_nulls
from skyledger.operators.daily import city_day_window, aggregate_daily, with_day_number
from skyledger.operators.lookup import Lookup
from skyledger.operators.reshape import unpivot_measures
from skyledger.operators.summary import (
    MONTH_KEYS,
    SUMMARY_MEASURES,
    summary_metric_columns,
    impute_partials,
    monthly_partials,
)
from skyledger.schema import MEASURES

_SEASON_KEYS = ("city", "month")


def fill_by_season(
    valid_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Impute missing values with the city's calendar-month mean, or else its overall mean."""
    fill_columns = {name: f"{name}_fill" for name in measures}
    means = [
        coalesce(
            try_divide(f"{name}_season_sum", f"{name}_season_count"),
            try_divide(f"{name}_city_sum", f"{name}_city_count"),
        ).alias(fill_column)
        for name, fill_column in fill_columns.items()
    ]
    fill_values = _seasonal_sums(valid_df, measures).select(
        *_SEASON_KEYS, "rows", *means
    )

    finite_df = valid_df.withColumns({name: finite_or_null(name) for name in measures})
    has_missing = reduce(operator.or_, (col(name).isNull() for name in measures))
    joined = Lookup(fill_values, _SEASON_KEYS, weight="rows").attach(
        finite_df, needed=has_missing
    )
    return fill_nulls(joined, fill_columns).select(*valid_df.columns)


def backtest_imputation(
    valid_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the leave-one-out mean absolute error of city-mean and seasonal imputation.

    Leave-one-out means are derived from the group's sum and count, so all values are evaluated in
    one pass. A value is tested only if its city has another value in the same calendar month.
    """
    metrics = {}
    for name in measures:
        value = when(col(f"{name}_season_count") > 1, finite_or_null(name))
        for scope in ("city", "season"):
            remaining_sum = col(f"{name}_{scope}_sum") - value
            estimate = try_divide(remaining_sum, col(f"{name}_{scope}_count") - 1)
            metrics[f"{name}_{scope}_error"] = avg(F.abs(value - estimate))
        metrics[f"{name}_tested"] = count(value)

    sums_lookup = Lookup(
        _seasonal_sums(valid_df, measures), _SEASON_KEYS, weight="rows"
    )
    per_city = (
        sums_lookup.attach(valid_df, "inner")
        .groupBy("city")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    results = {
        name: struct(
            col(f"{name}_tested").alias("tested_values"),
            col(f"{name}_city_error").alias("city_mean_error"),
            col(f"{name}_season_error").alias("seasonal_mean_error"),
        )
        for name in measures
    }
    per_measure = unpivot_measures(per_city, ["city"], results, "result").select(
        "city", "measure", "result.*"
    )
    return per_measure.filter(col("tested_values") > 0)


def interpolate_temperature(valid_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return each city's daily mean temperature, linearly interpolating short gaps."""
    daily = aggregate_daily(
        valid_df.filter(is_finite("temperature")), known=avg("temperature")
    )
    spans = with_day_number(daily).withColumns(
        {
            "span": lead("day_number").over(city_day_window()) - col("day_number"),
            "following": lead("known").over(city_day_window()),
        }
    )
    span = col("span")
    step = col("step")
    observed = col("known")
    days_to_fill = when(span <= max_gap_days + 1, span - 1).otherwise(0).cast("int")
    interpolated = observed + (col("following") - observed) * (step / span)
    return spans.withColumn("step", explode(sequence(lit(0), days_to_fill))).select(
        "city",
        date_add("obs_day", step).alias("obs_day"),
        when(step == 0, observed).otherwise(interpolated).alias("temperature"),
        (step > 0).alias("is_interpolated"),
    )


def summarize_calendar_days(valid_df: DataFrame) -> DataFrame:
    """Compute the monthly summary with every calendar day weighted equally.

    Days with no value, including days with no rows, are imputed with the mean of the city's daily
    values. They are accounted for by count, so no rows are generated for them.
    """
    daily = aggregate_daily(
        valid_df, **{name: avg(finite_or_null(name)) for name in SUMMARY_MEASURES}
    )
    month_days = dayofmonth(last_day("obs_day"))
    partials = monthly_partials(
        add_calendar_columns(daily).withColumn("month_days", month_days), "month_days"
    )
    return impute_partials(partials, slots="month_days").select(
        *MONTH_KEYS,
        col("kept_rows").cast("int").alias("reported_days"),
        *summary_metric_columns("month_days"),
    )


def _seasonal_sums(valid_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum and count the finite values per city and calendar month, and add city-level totals."""
    measure_stats = [(name, stat) for name in measures for stat in ("sum", "count")]
    agg_funcs = {"sum": F.sum, "count": count}
    seasonal_stats = valid_df.groupBy(*_SEASON_KEYS).agg(
        count("*").alias("rows"),
        *(
            agg_funcs[stat](finite_or_null(name)).alias(f"{name}_season_{stat}")
            for name, stat in measure_stats
        ),
    )
    city_window = Window.partitionBy("city")
    return seasonal_stats.withColumns(
        {
            f"{name}_city_{stat}": F.sum(f"{name}_season_{stat}").over(city_window)
            for name, stat in measure_stats
        }
    )
