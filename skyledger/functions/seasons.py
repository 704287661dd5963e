"""Seasonal baselines for temperature and rainfall."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, sin, when

# The seasonal temperature curve in degrees Celsius. Its period stays 365 days in leap years.
MEAN_TEMPERATURE = 20.0
SEASONAL_AMPLITUDE = 10.0
PERIOD_DAYS = 365

# Wet season months, and mean daily rainfall in mm for the wet and dry seasons.
WET_MONTHS = (6, 7, 8, 9)
WET_SEASON_RAINFALL = 5.0
DRY_SEASON_RAINFALL = 0.5


def season_angle(day: Column | str) -> Column:
    """Return a date's phase in the annual cycle, in radians."""
    return dayofyear(day) * math.tau / PERIOD_DAYS


def seasonal_temperature(day: Column | str) -> Column:
    """Return the expected temperature for a date, before applying the per-city offset."""
    return sin(season_angle(day)) * SEASONAL_AMPLITUDE + MEAN_TEMPERATURE


def city_baseline() -> Column:
    """Return the seasonal temperature for ``obs_day`` plus the city's ``temp_offset``."""
    return seasonal_temperature("obs_day") + col("temp_offset")


def is_wet_season(month: Column) -> Column:
    """Check whether a calendar month (1 to 12) is in ``WET_MONTHS``."""
    return month.between(WET_MONTHS[0], WET_MONTHS[-1])


def seasonal_rainfall(day: Column | str) -> Column:
    """Return the expected rainfall for a date."""
    is_wet = is_wet_season(F.month(day))
    return when(is_wet, WET_SEASON_RAINFALL).when(~is_wet, DRY_SEASON_RAINFALL)
