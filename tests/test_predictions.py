"""Holdout accuracy and data leakage tests for the imputation and forecast models."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, when, zeroifnull

from skyledger.models.humidity import is_holdout_day, predict_humidity
from skyledger.models.next_day import forecast_rain, forecast_temperature
from skyledger.models.regression import fit_linear, fit_logistic
from skyledger.queries import filling, models
from skyledger.queries.inputs import load_valid_observations
from skyledger.queries.models import FIRST_FORECAST
from skyledger.schema import MEASURES
from tests.archives import INF, NAN, valid_observations, reading
from tests.compare import assert_rows, assert_same_frames, kept_rows

# awkward_archive is random noise, so it can sanity-check predictions but cannot validate accuracy.
ARCHIVES = pytest.mark.parametrize(
    ("archive", "is_learnable"), [("medium_archive", True), ("awkward_archive", False)]
)


def split_train_forecast(daily_values: pd.Series) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Pair each daily value with its one-day lag, then split into training and forecast sets."""
    previous = daily_values.rename(lambda day: day + timedelta(days=1), level="obs_day")
    pairs = pd.concat(
        {"actual": daily_values, "previous": previous}, axis=1, join="inner"
    ).sort_index()
    is_forecast = pairs.index.get_level_values("obs_day") >= FIRST_FORECAST
    return pairs[~is_forecast], pairs[is_forecast]


def index_by_city_day(forecasts_df: DataFrame) -> pd.DataFrame:
    return (
        forecasts_df.toArrow()
        .to_pandas()
        .set_index(["city", "target_day"])
        .sort_index()
    )


def test_fit_linear_recovers_known_relationship(spark):
    df = spark.range(1000).select(
        (col("id") % 7 - 3).alias("x"), nullifzero(col("id") % 11 - 5).alias("y")
    )
    label = 3 + 2 * df.x - zeroifnull(df.y)
    predicted = fit_linear(df, [df.x, df.y, df.x, lit(None)], label)
    assert df.agg(F.max(F.abs(predicted - label))).first()[0] < 0.01


def test_fit_logistic_recovers_known_probabilities(spark):
    df = spark.range(1000).withColumn("is_rainy_half", col("id") >= 500)
    probability = when(df.is_rainy_half, 0.8).otherwise(0.1)
    predicted = fit_logistic(df, [df.is_rainy_half], df.id % 10 < probability * 10)
    assert df.agg(F.max(F.abs(predicted - probability))).first()[0] < 0.01


@ARCHIVES
def test_humidity_model_beats_city_mean_baseline(spark, request, archive, is_learnable):
    data_dir = request.getfixturevalue(archive)
    pdf = kept_rows(data_dir).set_index("obs_id").sort_index()
    pdf["humidity"] = pdf.humidity.where(pdf.humidity.between(0, 100))
    needs_prediction = pdf.humidity.isna() | pdf.obs_day.map(
        lambda day: day.day % 5 == 0
    )
    test_pdf = pdf[needs_prediction]
    train_pdf = pdf[~needs_prediction]

    result = filling.learned_humidity_fill(spark, data_dir).toArrow().to_pandas()

    result = result.set_index("obs_id").sort_index()
    assert result.actual_humidity.equals(test_pdf.humidity)
    assert result.predicted_humidity.between(0, 100).all()
    city_means = test_pdf.city.map(train_pdf.groupby("city").humidity.mean())
    predictions = (
        result.predicted_humidity,
        city_means.fillna(train_pdf.humidity.mean()),
    )
    model_mae, baseline_mae = (
        (pred - test_pdf.humidity).abs().mean() for pred in predictions
    )
    assert model_mae <= (0.8 if is_learnable else 1.05) * baseline_mae


@ARCHIVES
def test_rain_forecast_beats_base_rate_baseline(spark, request, archive, is_learnable):
    data_dir = request.getfixturevalue(archive)
    pdf = kept_rows(data_dir)
    valid_pdf = pdf[np.isfinite(pdf.rainfall) & (pdf.rainfall >= 0)]
    train_pdf, test_pdf = split_train_forecast(
        valid_pdf.groupby(["city", "obs_day"]).rainfall.max() >= 1
    )

    result = index_by_city_day(models.rain_next_day(spark, data_dir))

    assert result.is_wet.equals(test_pdf.actual)
    assert result.wet_probability.between(0, 1).all()
    predictions = (result.wet_probability.to_numpy(), train_pdf.actual.mean())
    model_brier, baseline_brier = (
        ((pred - test_pdf.actual) ** 2).mean() for pred in predictions
    )
    assert model_brier <= (0.75 if is_learnable else 1.05) * baseline_brier


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
def test_temperature_forecast_beats_persistence_baseline(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    pdf = kept_rows(data_dir)
    valid_pdf = pdf[pdf.temperature.between(-90, 60)]
    _, test_pdf = split_train_forecast(
        valid_pdf.groupby(["city", "obs_day"]).temperature.mean()
    )

    result = index_by_city_day(models.temperature_next_day(spark, data_dir))

    assert result.index.equals(test_pdf.index)
    np.testing.assert_allclose(
        result[["actual_temperature", "previous_temperature"]], test_pdf
    )
    mae = result.sub(result.actual_temperature, axis=0).abs().mean(skipna=False)
    assert mae.forecast_temperature <= 0.98 * mae.previous_temperature


def test_holdout_humidity_does_not_leak_into_predictions(spark, small_archive):
    original_df = load_valid_observations(spark, small_archive)
    perturbed_df = original_df.withColumn(
        "humidity", when(is_holdout_day(), 1.0).otherwise(original_df.humidity)
    )
    predictions = [
        predict_humidity(df, is_holdout_day()) for df in (original_df, perturbed_df)
    ]
    assert_same_frames(*(df.drop("actual_humidity") for df in predictions))


@pytest.mark.parametrize("forecast", [forecast_rain, forecast_temperature])
def test_forecast_uses_only_data_before_target_day(spark, small_archive, forecast):
    cutoff = date(2024, 3, 1)
    original_df = load_valid_observations(spark, small_archive)
    perturbed_df = original_df.withColumns(
        {
            name: col(name) * when(original_df.obs_day >= cutoff, 0.95).otherwise(1)
            for name in MEASURES
        }
    )
    before, after = (
        index_by_city_day(forecast(df, FIRST_FORECAST)).iloc[:, -1]
        for df in (original_df, perturbed_df)
    )
    max_diff_by_day = (before - after).abs().groupby("target_day").max()
    assert (
        max_diff_by_day[:cutoff].max()
        < 1e-9
        < max_diff_by_day[cutoff + timedelta(days=1)]
    )


def test_models_handle_empty_training_set_and_invalid_inputs(spark):
    df = valid_observations(
        spark,
        [
            reading("2024-05-04", "New", 12, 1e300, NAN, -INF, 1e300),
            reading("2024-05-05", "New", 14, 0, 70, None, None),
        ],
    )
    predictions_df = predict_humidity(df, is_holdout_day())
    assert_rows(predictions_df.select("predicted_humidity"), (50,), (50,))
    assert_rows(
        forecast_rain(df, FIRST_FORECAST), ("New", date(2024, 5, 5), False, 0.5)
    )
    assert_rows(
        forecast_temperature(df, FIRST_FORECAST), ("New", date(2024, 5, 5), 14, 12, 12)
    )
