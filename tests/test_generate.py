import math
from datetime import date
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from skyledger.operators.generate import (
    BLANKED_MEASURES,
    SAMPLE_CITY_OFFSETS,
    generate_readings,
    inject_nulls,
    sample_cities,
)
from skyledger.plans.bootstrap import bootstrap_input
from skyledger.plans.summary_job import RowCounts, run_summary_job
from skyledger.queries import samples
from skyledger.schema import MEASURES
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import load_table
from tests.archives import EDGE_CASE_CITIES, write_archive, write_files
from tests.compare import assert_same_frames, assert_same_rows, run_sql

LEVELS = (np.arange(20_000) + 0.5) / 20_000
STANDARD_NORMAL = np.array([NormalDist().inv_cdf(level) for level in LEVELS])
STANDARD_EXPONENTIAL = -np.log1p(-LEVELS)


def assert_distributed_like(values: pd.Series, quantiles: np.ndarray) -> None:
    """Assert that the values pass a Kolmogorov-Smirnov test (false rejection rate below 0.1%)."""
    sample = np.sort(values.dropna())
    cdfs = [
        np.searchsorted(data, sample, "right") / len(data)
        for data in (sample, quantiles)
    ]
    assert np.abs(cdfs[0] - cdfs[1]).max() < 2 / math.sqrt(len(sample))


def assert_uncorrelated(pdf: pd.DataFrame) -> None:
    correlations = pdf.corr() - np.eye(pdf.shape[1])
    assert correlations.abs().max().max() < 5 / math.sqrt(len(pdf))


def test_default_sample_matches_expected_distributions(spark):
    pdf = generate_readings(sample_cities(spark)).toArrow().to_pandas()
    day = pd.to_datetime(pdf.obs_date).dt
    baseline = (
        20
        + 10 * np.sin(math.tau * day.dayofyear / 365)
        + pdf.city.map(SAMPLE_CITY_OFFSETS)
    )
    pdf["temperature"] -= baseline
    pdf["rainfall"] /= np.where(day.month.between(6, 9), 5, 0.5)

    assert_distributed_like(pdf.temperature, 3 * STANDARD_NORMAL)
    assert_distributed_like(pdf.rainfall, STANDARD_EXPONENTIAL)
    assert_distributed_like(pdf.humidity, np.clip(60 + 15 * STANDARD_NORMAL, 30, 95))
    assert_distributed_like(pdf.wind_speed, np.maximum(10 + 5 * STANDARD_NORMAL, 0))
    assert_distributed_like(pdf.pressure, 1013 + 20 * STANDARD_NORMAL)
    assert_uncorrelated(pdf[list(MEASURES)].assign(day_before=pdf.temperature.shift()))
    null_rates = pdf[list(MEASURES)].isna().mean()
    assert list(null_rates) == pytest.approx([0.02, 0.02, 0.02, 0, 0], rel=0.1)


def test_sample_depends_on_seed_but_not_partitioning(spark, configure):
    def generate_sample(seed: int):
        return generate_readings(
            sample_cities(spark), date(2024, 12, 1), seed=seed
        ).toArrow()

    first_sample = generate_sample(1)
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(generate_sample(1), first_sample)
    assert set(generate_sample(2)["pressure"]).isdisjoint(first_sample["pressure"])


def test_default_sample_summary_covers_26_years_and_ten_cities(spark, tmp_path):
    folder = InputFolder(spark, write_files(tmp_path / "in", {"notes.txt": "stays"}))
    assert bootstrap_input(folder, sample_cities(spark))
    assert not bootstrap_input(folder, sample_cities(spark))

    assert folder.count_files() == 10
    assert (tmp_path / "in" / "notes.txt").exists()
    counts = run_summary_job(
        spark, folder.path, str(tmp_path / "out"), date(2025, 1, 1)
    )
    assert counts == RowCounts(rows_read=94_970, rows_kept=94_970, summary_rows=3_120)


def test_bootstrap_is_skipped_even_if_existing_csv_is_empty(spark, tmp_path):
    folder = InputFolder(spark, write_files(tmp_path, {"zero.csv": ""}))
    assert not bootstrap_input(folder, sample_cities(spark))
    assert folder.count_files() == 1


def test_sample_input_round_trips_for_edge_case_cities(spark, tmp_path):
    opening_dates = {
        city: date(2024, 12, 20) for city in EDGE_CASE_CITIES if city is not None
    }
    opening_dates |= {
        "Always": None,
        "Early": date(1990, 1, 1),
        "Future": date(2025, 1, 1),
    }
    cities = [
        {"city": city, "temp_offset": -3, "opened_on": day}
        for city, day in opening_dates.items()
    ]
    archive = write_archive(tmp_path, cities=cities)

    round_trip_df = samples.bootstrap_sample_input(spark, archive)

    generated_df = samples.generate_observations(spark, archive)
    day = generated_df.obs_date.cast("date").alias("obs_day")
    assert_same_frames(round_trip_df, generated_df.select("city", day, *MEASURES))
    grid = run_sql(samples.KEY_DATE_GRID_SQL, archive)
    assert_same_rows(round_trip_df.select("city", "obs_day").toArrow(), grid)


def test_seeded_noise_matches_expected_distributions(spark, awkward_archive):
    noise_pdf = samples.seeded_noise(spark, awkward_archive).toArrow().to_pandas()
    assert_distributed_like(noise_pdf.uniform, LEVELS)
    assert_distributed_like(noise_pdf.exponential, STANDARD_EXPONENTIAL)
    assert_distributed_like(noise_pdf.normal, STANDARD_NORMAL)
    assert_uncorrelated(noise_pdf)


def test_null_injection_affects_two_percent_and_preserves_other_values(
    spark, awkward_archive
):
    original = run_sql("FROM observations ORDER BY obs_id", awkward_archive)
    result = samples.inject_nulls(spark, awkward_archive).toArrow().sort_by("obs_id")

    injected_nulls = {}
    for name in MEASURES:
        was_non_null, is_non_null = (
            np.array(table[name].is_valid()) for table in (original, result)
        )
        np.testing.assert_array_equal(
            *(table[name].filter(is_non_null) for table in (original, result))
        )
        injected_nulls[name] = was_non_null & ~is_non_null
        if name in BLANKED_MEASURES:
            non_null_count = was_non_null.sum()
            assert injected_nulls[name].sum() == pytest.approx(
                non_null_count / 50, abs=0.7 * math.sqrt(non_null_count)
            )
        else:
            assert not injected_nulls[name].any()
    for left, right in combinations(BLANKED_MEASURES, 2):
        assert (injected_nulls[left] & injected_nulls[right]).mean() < 0.002


def test_null_injection_is_independent_of_row_order(spark, awkward_archive):
    df = load_table(spark, awkward_archive, "observations")
    shuffled_df = df.repartition(5)
    assert_same_frames(
        inject_nulls(shuffled_df, ["obs_id"]), inject_nulls(df, ["obs_id"])
    )
