"""Queries for city temperature models and weather forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.level_shifts import homogenize
from skyledger.models.neighbours import nearest_cities
from skyledger.models.network import network_series
from skyledger.models.next_day import forecast_rain, forecast_temperature
from skyledger.models.seasonal_curve import fit_seasonal_curves
from skyledger.models.temperatures import monthly_cells, yearly_profiles
from skyledger.models.zones import assign_zones
from skyledger.queries.inputs import load_valid_observations

# Train/test cutoff: models train on earlier dates and forecast from this date onwards.
FIRST_FORECAST = date(2024, 1, 1)


def seasonal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal temperature curve and estimate the noise level for each city.

    The curve is an annual sinusoid fitted to plausible temperatures. A city needs such readings in
    all twelve months to be fitted.
    """
    return fit_seasonal_curves(load_valid_observations(spark, data_dir))


def similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours by yearly temperature profile.

    A profile is the twelve calendar-month means. Neighbours can be used to cross-check readings.
    """
    return nearest_cities(yearly_profiles(load_valid_observations(spark, data_dir)))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate zones by yearly temperature profile.

    A city's ``distance`` to the cluster centroid indicates how typical it is of its zone.
    """
    return assign_zones(yearly_profiles(load_valid_observations(spark, data_dir)))


def network_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide monthly temperature, adjusted for cities joining or leaving."""
    return network_series(monthly_cells(load_valid_observations(spark, data_dir)))


def homogenize_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and correct persistent level shifts in each city's monthly temperatures.

    Earlier months are adjusted to the latest level so a sensor move is not mistaken for a trend.
    """
    return homogenize(monthly_cells(load_valid_observations(spark, data_dir)))


def rain_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next-day probability of rain and return it with the observed outcome.

    The model trains on dates before ``FIRST_FORECAST``. A wet day has at least 1 mm of rainfall.
    """
    return forecast_rain(load_valid_observations(spark, data_dir), FIRST_FORECAST)


def temperature_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next-day mean temperature and return it with the observed value.

    The model trains on dates before ``FIRST_FORECAST``. The previous day's temperature is included
    as a persistence baseline.
    """
    return forecast_temperature(
        load_valid_observations(spark, data_dir), FIRST_FORECAST
    )
