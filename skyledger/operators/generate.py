"""Reproducible sample readings for any list of cities and date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from skyledger.functions import draws
from skyledger.functions.dates import date_range, first_expected_day
from skyledger.functions.seasons import city_baseline, seasonal_rainfall
from skyledger.operators.cleaning import clamp_measures
from skyledger.schema import DEFAULT_SEED, FIRST_DAY, LAST_DAY, READING_COLUMNS
from skyledger.session import shuffle_partitions, create_small_df

# Default sample cities and their temperature offsets from the seasonal curve, in degrees.
SAMPLE_CITY_OFFSETS = {
    "Ahmedabad": 7,
    "Bangalore": -2,
    "Chennai": 10,
    "Delhi": 5,
    "Hyderabad": 6,
    "Jaipur": 6,
    "Kolkata": 3,
    "Lucknow": 4,
    "Mumbai": 8,
    "Pune": 4,
}

# Standard deviation of temperature around its seasonal curve, and (mean, standard deviation) of
# the other normally distributed measures.
TEMPERATURE_DEVIATION = 3.0
NORMAL_MEASURES = {
    "humidity": (60.0, 15.0),
    "wind_speed": (10.0, 5.0),
    "pressure": (1013.0, 20.0),
}

# Measures that get nulls injected in sample data, and the probability that a value is nulled.
BLANKED_MEASURES = ("temperature", "rainfall", "humidity")
NULL_RATE = 0.02


def sample_cities(spark: SparkSession) -> DataFrame:
    """Return the default sample cities as a city list DataFrame."""
    rows = [(city, offset, None) for city, offset in SAMPLE_CITY_OFFSETS.items()]
    return create_small_df(spark, rows, "city string, temp_offset int, opened_on date")


def city_calendar(
    cities: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Expand each city row to one row per ``obs_day`` on which the city is expected to report.

    The city list is small relative to the output, so it is repartitioned across the cluster first.
    Each city's date range is then exploded, which avoids a join with a calendar table.
    """
    num_partitions = shuffle_partitions(cities.sparkSession)
    days = date_range(first_expected_day(first_day), lit(last_day))
    return cities.repartition(num_partitions, "city").withColumn(
        "obs_day", explode(days)
    )


def inject_nulls(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = BLANKED_MEASURES,
    rate: float = NULL_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Null each measure independently with probability ``rate``. ``keys`` must be a unique key."""
    row_seed = draws.row_seed(seed, *keys)
    is_retained = {
        name: draws.uniform(row_seed, f"blank {name}") >= rate for name in measures
    }
    return readings.withColumns(
        {name: when(is_retained[name], col(name)) for name in measures}
    )


def generate_readings(
    cities: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate one raw reading per city and day, passing through the city columns in ``keep``.

    Each row is deterministic given the seed, its city and its day.
    """
    row_seed = draws.row_seed(seed, "city", "obs_day")
    columns = {
        "obs_date": col("obs_day").cast("string"),
        "rainfall": draws.exponential(
            row_seed, "rainfall", seasonal_rainfall("obs_day")
        ),
    }
    normal_measures = {
        "temperature": (city_baseline(), TEMPERATURE_DEVIATION),
        **NORMAL_MEASURES,
    }
    for name, (mean, stddev) in normal_measures.items():
        columns[name] = draws.normal(row_seed, name, mean, stddev)
    generated = city_calendar(cities, first_day, last_day).withColumns(columns)
    with_nulls = inject_nulls(clamp_measures(generated), ("city", "obs_day"), seed=seed)
    return with_nulls.select(*READING_COLUMNS, *keep)
