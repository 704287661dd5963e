"""Next-day rain and temperature forecasts.

Each example pairs a day's outcome with features from the previous day. To prevent data leakage,
every feature window ends on that previous day and training ends before the first forecast date,
so no forecast depends on readings from its target day or later.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    lead,
    log1p,
    month,
    sin,
    when,
)

from skyledger.functions.numbers import clamp, plausible_or_null
from skyledger.functions.seasons import is_wet_season, season_angle
from skyledger.models.regression import fit_linear, fit_logistic
from skyledger.models.temperatures import filter_plausible_temperatures
from skyledger.operators.daily import (
    WET_DAY_RAINFALL,
    city_day_window,
    valid_rainfall,
    aggregate_daily,
    with_day_number,
)
from skyledger.storage import materialize

# Smoothing prior for cities with little history: a pseudo-count of days and their wet fraction.
_PRIOR_DAYS = 5
_PRIOR_WET_SHARE = 0.3

# Pressure anomalies are clamped to this magnitude, in hPa, as larger ones add no signal for rain.
_MAX_PRESSURE_ANOMALY = 30.0


def forecast_rain(kept: DataFrame, first_forecast: date) -> DataFrame:
    """Return ``wet_probability`` and the actual outcome for each day from ``first_forecast`` on.

    Both the target day and the previous day must have a valid rainfall reading.
    """
    daily_df = aggregate_daily(
        kept,
        rain=F.max(valid_rainfall()),
        pressure=avg(plausible_or_null("pressure")),
        humidity=avg(plausible_or_null("humidity")),
    )
    is_wet = col("today")
    cumulative_window = city_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_anomaly(name: str) -> Column:
        return col(name) - avg(name).over(cumulative_window)

    def compute_wet_fraction(window: WindowSpec) -> Column:
        wet_days = count_if(is_wet).over(window) + _PRIOR_DAYS * _PRIOR_WET_SHARE
        return wet_days / (count(is_wet).over(window) + _PRIOR_DAYS)

    pressure_range = (-_MAX_PRESSURE_ANOMALY, _MAX_PRESSURE_ANOMALY)
    features = {
        "was_wet": is_wet,
        "had_rain": col("rain") > 0,
        "log_rain": log1p("rain"),
        "pressure_anomaly": clamp(compute_anomaly("pressure"), *pressure_range),
        "humidity_anomaly": compute_anomaly("humidity"),
        "recent_wet_share": compute_wet_fraction(
            city_day_window().rangeBetween(-29, 0)
        ),
        "usual_wet_share": compute_wet_fraction(cumulative_window),
    }
    examples_df = _build_examples(
        daily_df.withColumn("today", col("rain") >= WET_DAY_RAINFALL), features
    )
    probability = fit_logistic(
        examples_df.filter(col("target_day") < first_forecast),
        [
            *map(col, features),
            *_seasonal_features(),
            is_wet_season(month("target_day")),
        ],
        col("target"),
    )
    return examples_df.filter(col("target_day") >= first_forecast).select(
        "city",
        "target_day",
        col("target").alias("is_wet"),
        probability.alias("wet_probability"),
    )


def forecast_temperature(kept: DataFrame, first_forecast: date) -> DataFrame:
    """Return ``forecast_temperature`` for each day from ``first_forecast`` on.

    Both the target day and the previous day must have a mean temperature. The model predicts the
    day-over-day change from mean-reversion and seasonal features.
    """
    current_temp = col("today")
    features = {
        f"below_{span}_day_mean": avg(current_temp).over(
            city_day_window().rangeBetween(1 - span, 0)
        )
        - current_temp
        for span in (7, 30)
    }
    daily_df = aggregate_daily(
        filter_plausible_temperatures(kept), today=avg("temperature")
    )
    examples_df = _build_examples(daily_df, features)
    predicted_change = fit_linear(
        examples_df.filter(col("target_day") < first_forecast),
        [*map(col, features), *_seasonal_features()],
        col("target") - current_temp,
    )
    return examples_df.filter(col("target_day") >= first_forecast).select(
        "city",
        "target_day",
        col("target").alias("actual_temperature"),
        current_temp.alias("previous_temperature"),
        (current_temp + predicted_change).alias("forecast_temperature"),
    )


def _build_examples(daily_df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Pair ``today`` with the next calendar day's value as ``target``, dropping incomplete pairs.

    The result is materialized so that training and forecasting do not repeat its shuffles.
    """
    has_next_day = lead("day_number").over(city_day_window()) == col("day_number") + 1
    examples_df = with_day_number(daily_df).select(
        "city",
        lead("obs_day").over(city_day_window()).alias("target_day"),
        when(has_next_day, lead("today").over(city_day_window())).alias("target"),
        "today",
        *(feature.alias(name) for name, feature in features.items()),
    )
    return materialize(examples_df.dropna(subset=["today", "target"]), "examples")


def _seasonal_features() -> list[Column]:
    return [sin(season_angle("target_day")), cos(season_angle("target_day"))]
