"""Queries for synthetic data, random sampling and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from skyledger.functions import draws
from skyledger.functions.seasons import city_baseline
from skyledger.operators import baseline, generate, sketches
from skyledger.operators.cleaning import parse_dates
from skyledger.plans.bootstrap import bootstrap_input
from skyledger.queries.common_sql import CURVE_SQL, valid_rows_sql
from skyledger.queries.inputs import load_valid_observations
from skyledger.schema import DEFAULT_SEED, FIRST_DAY, LAST_DAY, MEASURES
from skyledger.sinks.csv_export import read_export
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder


def key_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine with one row per city in ``cities`` and expected reporting date."""
    return generate.city_calendar(load_table(spark, data_dir, "cities")).select(
        "city", "obs_day"
    )


_GRID_SQL = f"""
grid AS (
    SELECT *, unnest(generate_series(
        greatest(opened_on, DATE '{FIRST_DAY}'), DATE '{LAST_DAY}', INTERVAL 1 DAY
    ))::DATE AS obs_day
    FROM cities
)"""

KEY_DATE_GRID_SQL = f"WITH {_GRID_SQL} SELECT city, obs_day FROM grid"


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline temperature for each city in ``cities`` on each reporting date."""
    calendar = generate.city_calendar(load_table(spark, data_dir, "cities"))
    return calendar.select("city", "obs_day", city_baseline().alias("baseline"))


SEASONAL_BASELINE_SQL = f"""
WITH {_GRID_SQL} SELECT city, obs_day, {CURVE_SQL} + temp_offset AS baseline FROM grid
"""


def lookup_key_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the temperature offset of each city in ``cities`` to make the cities comparable."""
    offsets = baseline.city_offsets(load_table(spark, data_dir, "cities"))
    adjusted = baseline.remove_city_offsets(
        load_table(spark, data_dir, "observations"), offsets
    )
    return adjusted.select("obs_id", "city", "temp_offset", "levelled_temperature")


LOOKUP_KEY_OFFSET_SQL = """
SELECT obs_id, city, temp_offset, temperature - temp_offset AS levelled_temperature
FROM observations JOIN cities USING (city)
"""


def seasonal_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean finite rainfall to expected rainfall per city, in and outside the wet season."""
    return baseline.rainfall_by_season(load_valid_observations(spark, data_dir))


SEASONAL_REGIME_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, month BETWEEN 6 AND 9 AS is_wet_season,
       if(month BETWEEN 6 AND 9, 5, 0.5)::DOUBLE AS expected_rainfall,
       avg(rainfall) FILTER (isfinite(rainfall)) AS mean_rainfall
FROM kept GROUP BY ALL
"""


def seeded_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic standard uniform, exponential and normal draws per observation."""
    seed = draws.row_seed(DEFAULT_SEED, "obs_id")
    return load_table(spark, data_dir, "observations").select(
        "obs_id",
        draws.uniform(seed, "uniform").alias("uniform"),
        draws.exponential(seed, "exponential").alias("exponential"),
        draws.normal(seed, "normal").alias("normal"),
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a reproducible 2% of archived readings to null, to test quality checks and imputation."""
    observations = load_table(spark, data_dir, "observations")
    return generate.inject_nulls(observations, keys=["obs_id"]).select(
        "obs_id", *MEASURES
    )


def generate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic daily readings in the raw schema for every city in ``cities``."""
    return generate.generate_readings(load_table(spark, data_dir, "cities"))


def bootstrap_sample_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty input folder with synthetic readings and read them back.

    This lets a new installation run before any real data arrives. Each row depends only on the
    seed, city and date.
    """
    folder = InputFolder(spark, scratch_folder(spark, "input"))
    bootstrap_input(folder, load_table(spark, data_dir, "cities"))
    # CSV cannot distinguish an empty city name from null, so fall back to the partition key.
    city = coalesce("city", "file_key").alias("city")
    return parse_dates(read_export(spark, folder.path)).select(
        city, "obs_day", *MEASURES
    )


def review_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` rows per city and year for manual review.

    ``weight`` is the number of rows each sampled row represents, for extrapolating findings to the
    full archive.
    """
    keys = ("city", "year")
    sample = sketches.sample_per_group(
        load_valid_observations(spark, data_dir), keys, size, "obs_id"
    )
    return sample.select(*keys, "draw_number", "weight", "obs_id", "obs_day", *MEASURES)


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles per city and measure.

    Each result is one of the city's observed finite values, within 1% of the exact rank.
    """
    return sketches.estimate_percentiles(load_valid_observations(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cities and city-days per month, per year and overall."""
    return sketches.estimate_coverage(load_valid_observations(spark, data_dir))
