"""Impute humidity from the reading's other measurements, the season and the city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofmonth,
    lit,
    log1p,
    sin,
    when,
)

from skyledger.functions.numbers import clamp, plausible_or_null
from skyledger.functions.seasons import season_angle
from skyledger.models.regression import fit_linear
from skyledger.operators.lookup import Lookup
from skyledger.schema import PLAUSIBLE_RANGES


def is_holdout_day() -> Column:
    """Flag the days of the month on which humidity is held out to measure imputation error."""
    return dayofmonth("obs_day").isin(5, 10, 15, 20, 25, 30)


def predict_humidity(readings: DataFrame, is_holdout: Column) -> DataFrame:
    """Return ``predicted_humidity`` for each row that is held out or has no plausible humidity.

    The prediction is the city's mean humidity plus a linear correction on features centered by
    city. The coefficients are pooled across cities, so even those with a short history benefit.
    A city without training rows falls back to global means. Held-out humidity is never fitted on.
    """
    inputs = {"actual_humidity": plausible_or_null("humidity"), **_build_features()}
    is_training = ~is_holdout & col("actual_humidity").isNotNull()
    df = readings.select(
        "obs_id",
        "city",
        "obs_day",
        *(expr.alias(name) for name, expr in inputs.items()),
    ).withColumn("is_training", is_training)

    means = [
        avg(when(df.is_training, col(name))).alias(f"mean_{name}") for name in inputs
    ]
    city_means = Lookup(
        df.groupBy("city").agg(count("*").alias("rows"), *means), ["city"], "rows"
    )
    global_means = city_means.table.agg(
        *(avg(f"mean_{name}").alias(name) for name in inputs)
    ).first()
    baselines = {
        name: coalesce(f"mean_{name}", lit(global_means[name])) for name in inputs
    }
    label, *features = (col(name) - baselines[name] for name in inputs)
    correction = fit_linear(
        city_means.attach(df.filter("is_training")), features, label
    )

    low, high = PLAUSIBLE_RANGES["humidity"]
    predicted = (
        coalesce(baselines["actual_humidity"], lit((low + high) / 2)) + correction
    )
    return city_means.attach(df.filter(~col("is_training"))).select(
        "obs_id",
        "city",
        "obs_day",
        "actual_humidity",
        clamp(predicted, low, high).alias("predicted_humidity"),
    )


def _build_features() -> dict[str, Column]:
    return {
        "has_rain": (plausible_or_null("rainfall") > 0).cast("double"),
        "log_rain": log1p(plausible_or_null("rainfall")),
        "temperature": plausible_or_null("temperature"),
        "wind_speed": plausible_or_null("wind_speed"),
        "pressure": plausible_or_null("pressure"),
        "season_sin": sin(season_angle("obs_day")),
        "season_cos": cos(season_angle("obs_day")),
    }
