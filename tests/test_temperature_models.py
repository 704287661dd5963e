"""Test the temperature models against brute-force NumPy reference implementations."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.models import neighbours
from skyledger.models.level_shifts import find_shifts, homogenize
from skyledger.models.neighbours import GROUP_KEYS, nearest_cities, plan_search
from skyledger.models.network import network_series
from skyledger.models.robust_means import sigma_clipped_means
from skyledger.models.trend import median_slope
from skyledger.models.zones import assign_zones
from skyledger.queries import models
from skyledger.session import create_small_df
from tests.archives import valid_observations, reading
from tests.compare import assert_rows, kept_rows

CELLS_SCHEMA = "city string, month_number int, temperature double"


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def get_valid_temperatures(archive: str) -> pd.DataFrame:
    rows = kept_rows(archive)
    return rows[rows.temperature.between(-90, 60)]


def compute_city_profiles(archive: str) -> pd.DataFrame:
    return (
        get_valid_temperatures(archive)
        .pivot_table("temperature", "city", "month")
        .dropna()
    )


def compute_cell_means(archive: str) -> pd.DataFrame:
    cells = (
        get_valid_temperatures(archive).groupby(["city", "year", "month"]).temperature
    )
    return cells.mean()[cells.size() >= 10].reset_index()


def make_synthetic_profiles(cities: int, copies: int = 0) -> pd.DataFrame:
    """Generate seasonal profiles with one extreme outlier. The first ``copies`` are identical."""
    rng = np.random.default_rng(cities)
    cycle = np.sin(np.arange(12) * math.tau / 12)
    values = rng.normal(15, 6, (cities, 1)) + rng.normal(0, 8, (cities, 1)) * cycle
    values += rng.normal(0, 0.5, values.shape)
    values[-1] = -80
    values[:copies] = values[0]
    return pd.DataFrame(values, [f"city {i}" for i in range(cities)]).sort_index()


def to_frame(spark, profiles: pd.DataFrame) -> DataFrame:
    rows = zip(profiles.index, profiles.to_numpy().tolist())
    return create_small_df(spark, rows, "city string, profile array<double>")


def compute_expected_neighbours(profiles: pd.DataFrame) -> list[tuple]:
    rows = []
    for city, profile in profiles.iterrows():
        others = profiles.drop(city)
        nearest = sorted(zip(np.linalg.norm(others - profile, axis=1), others.index))[
            :5
        ]
        rows += [
            (city, rank, name, dist)
            for rank, (dist, name) in enumerate(nearest, start=1)
        ]
    return rows


def assert_clustering_quality(result_df: DataFrame, profiles: pd.DataFrame) -> None:
    actual = result_df.toArrow().to_pandas().set_index("city").sort_index()
    assert list(actual.index) == list(profiles.index)
    num_zones = min(5, len(profiles.drop_duplicates()))
    assert list(actual.zone.unique()) == list(range(1, num_zones + 1))

    centroids = profiles.groupby(actual.zone).mean()
    dists = np.linalg.norm(profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2)
    np.testing.assert_allclose(
        actual.distance, dists[range(len(dists)), actual.zone - 1], atol=1e-9
    )
    assert (actual.distance <= dists.min(axis=1) + 1e-9).mean() >= 0.99

    sorted_by_mean = profiles.to_numpy()[
        np.argsort(profiles.mean(axis=1).to_numpy(), kind="stable")
    ]
    bands = [band for band in np.array_split(sorted_by_mean, 5) if len(band)]
    baseline_sse = sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands)
    assert (actual.distance**2).sum() <= baseline_sse + 1e-6


def assert_least_squares_series(result_df: DataFrame, cells: pd.DataFrame) -> None:
    """Assert that the series matches the least-squares fit with minimum-norm month effects."""
    month_dummies = pd.get_dummies(cells.year * 12 + cells.month, dtype=float)
    variables = (month_dummies, cells.temperature)
    demeaned = [
        values - values.groupby(cells.city).transform("mean") for values in variables
    ]
    month_effects = np.linalg.lstsq(*demeaned, rcond=1e-9)[0]
    city_effects = (
        (cells.temperature - month_dummies @ month_effects).groupby(cells.city).mean()
    )

    series = result_df.toArrow().to_pandas().sort_values(["year", "month"])
    monthly_stats = (
        cells.groupby(["year", "month"]).temperature.agg(["size", "mean"]).reset_index()
    )
    np.testing.assert_allclose(
        series.drop(columns="network_temperature"), monthly_stats
    )
    np.testing.assert_allclose(
        series.network_temperature, month_effects + city_effects.mean(), atol=1e-6
    )


def test_seasonal_model_matches_least_squares_fit(spark, archive):
    expected = []
    for city, rows in get_valid_temperatures(archive).groupby("city"):
        if rows.month.nunique() == 12:
            angle = (
                np.array([day.timetuple().tm_yday for day in rows.obs_day])
                * math.tau
                / 365
            )
            design_matrix = np.column_stack(
                [np.ones(len(rows)), np.sin(angle), np.cos(angle)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(design_matrix, rows.temperature)
            expected.append(
                (city, len(rows), *coefficients, math.sqrt(sse / len(rows)))
            )
    assert_rows(models.seasonal_model_fit(spark, archive), *expected)


def test_similar_cities_match_brute_force_neighbours(spark, archive):
    assert_rows(
        models.similar_cities(spark, archive),
        *compute_expected_neighbours(compute_city_profiles(archive)),
    )


@pytest.mark.parametrize(("cities", "copies"), [(1, 0), (300, 0), (300, 100)])
def test_neighbour_search_is_exact_across_many_cells(spark, cities, copies):
    profiles = make_synthetic_profiles(cities, copies)
    neighbours_df = nearest_cities(to_frame(spark, profiles), cell_cities=12)
    assert_rows(neighbours_df, *compute_expected_neighbours(profiles))


@pytest.mark.parametrize("max_depth", [2, 16], ids=["crowded cells", "many cells"])
def test_neighbour_search_group_sizes_are_bounded(spark, monkeypatch, max_depth):
    def get_max_group_size(df: DataFrame, *keys: str) -> int:
        return df.groupBy(*keys).count().agg(F.max("count")).first()[0]

    # With noise in all twelve monthly dimensions, most cities must probe most cells.
    noise = np.random.default_rng(0).normal(size=(300, 12))
    profiles = pd.DataFrame(noise, [f"city {i:03}" for i in range(300)])
    profiles_df = to_frame(spark, profiles)
    monkeypatch.setattr(neighbours, "MAX_DEPTH", max_depth)

    search = plan_search(
        profiles_df.withColumn("copy", lit(1)), 6, cell_cities=12, shift_visitors=40
    )

    assert get_max_group_size(search.visitors, "cell") > 250
    assert get_max_group_size(search.visitors, *GROUP_KEYS) <= 60
    assert get_max_group_size(search.hosts, *GROUP_KEYS) <= 36
    neighbours_df = nearest_cities(profiles_df, cell_cities=12, shift_visitors=40)
    assert_rows(neighbours_df, *compute_expected_neighbours(profiles))


def test_climate_zones_are_no_worse_than_quantile_baseline(spark, archive):
    assert_clustering_quality(
        models.climate_zones(spark, archive), compute_city_profiles(archive)
    )


@pytest.mark.parametrize(("cities", "copies"), [(30, 28), (30, 25), (300, 100)])
def test_zones_are_non_empty_with_duplicate_profiles(spark, cities, copies):
    profiles = make_synthetic_profiles(cities, copies)
    assert_clustering_quality(assign_zones(to_frame(spark, profiles)), profiles)


def test_zones_are_independent_of_partitioning(spark):
    profiles_df = to_frame(spark, make_synthetic_profiles(40))
    assert_rows(
        assign_zones(profiles_df.repartition(3)), *assign_zones(profiles_df).collect()
    )


def test_network_series_matches_least_squares_fit(spark, archive):
    series_df = models.network_temperature_series(spark, archive)
    assert_least_squares_series(series_df, compute_cell_means(archive))


@pytest.mark.parametrize("gathered_months", [0, 100])
def test_network_series_handles_disconnected_components(spark, gathered_months):
    rows = [
        ("A", 0, 1.0),
        ("A", 1, 4.0),
        ("B", 1, 20.0),
        ("B", 2, 29.0),
        ("B", 0, 18.0),
    ]
    rows += [("C", 30, 5.0), ("C", 31, 8.0), ("D", -7, 40.0)]
    cells = pd.DataFrame(rows, columns=["city", "number", "temperature"])
    cells = cells.assign(year=cells.number // 12, month=cells.number % 12 + 1)
    series_df = network_series(
        create_small_df(spark, rows, CELLS_SCHEMA), gathered_months
    )
    assert_least_squares_series(series_df, cells)


def test_homogenize_corrects_local_shift_and_preserves_shared_warming(spark):
    rng = np.random.default_rng(0)
    months = np.arange(2010 * 12, 2020 * 12)
    climate = 10 * np.sin(months * math.tau / 12) + 2 * (months >= 2013 * 12)
    expected = {
        f"city {n}": n + climate + rng.normal(0, 0.3, len(months)) for n in range(9)
    }
    measured = {**expected, "city 0": expected["city 0"] - 3 * (months < 2016 * 12 + 4)}
    rows = [(city, *cell) for city in measured for cell in zip(months, measured[city])]

    result = (
        homogenize(create_small_df(spark, rows, CELLS_SCHEMA)).toArrow().to_pandas()
    )

    (shift,) = result.dropna(subset="shift").itertuples()
    assert (shift.city, shift.year, shift.month, shift.segment) == (
        "city 0",
        2016,
        5,
        2,
    )
    for city, city_rows in result.sort_values(["year", "month"]).groupby("city"):
        np.testing.assert_allclose(
            city_rows.adjusted_temperature, expected[city], atol=0.2
        )


def test_homogenize_preserves_all_months_and_latest_level(spark, archive):
    keys = ["city", "year", "month"]
    result_df = models.homogenize_temperature(spark, archive)
    assert_rows(
        result_df.select(*keys, "raw_temperature"),
        *compute_cell_means(archive).itertuples(index=False),
    )
    latest = result_df.toArrow().to_pandas().sort_values(keys).groupby("city").last()
    assert latest.adjustment.abs().max() < 1e-9


def test_find_shifts_detects_change_points_with_few_false_positives():
    rng = np.random.default_rng(0)
    months = np.arange(200)
    unshifted_series = rng.normal(0, 0.7, (100, len(months))) + 10 * np.cos(
        months * math.tau / 12
    )
    assert sum(find_shifts(months, series).any() for series in unshifted_series) <= 2

    shifts = find_shifts(
        months, unshifted_series[0] + 4 * (months >= 50) - 3 * (months >= 131)
    )
    assert list(np.flatnonzero(shifts)) == [50, 131]
    assert list(shifts[[50, 131]]) == pytest.approx([4, -3], abs=0.3)
    assert not find_shifts(months[:3], np.array([0.0, 9.0, 9.0])).any()
    assert not find_shifts(months * 12, np.ones(len(months))).any()


@pytest.mark.parametrize("block_slopes", [1, 7, 10_000])
def test_median_slope_is_exact_for_any_block_size(block_slopes):
    rng = np.random.default_rng(0)
    years = [rng.permutation(40)[:length] for length in (1, 2, 9, 11)]
    values = [rng.integers(0, 9, len(series)) + series / 3 for series in years]
    pairs = (
        pair for series in zip(years, values) for pair in combinations(zip(*series), 2)
    )
    slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in pairs]
    assert median_slope(years, values, block_slopes) == pytest.approx(np.median(slopes))


@pytest.mark.parametrize(
    ("rows", "marker"), [(200_000, 9.96921e36), (200_001, 9.96921e36), (200_001, 1e20)]
)
def test_large_sentinel_value_does_not_affect_sigma_clipped_mean(spark, rows, marker):
    values = np.r_[
        np.random.default_rng(0).normal(20, 3, rows - 51), [-999.0] * 50, marker
    ]
    inliers, iterations = values, 0
    while (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1

    readings_df = spark.createDataFrame(
        pa.table({"city": ["A"] * rows, "temperature": values})
    )
    means_df = sigma_clipped_means(readings_df, ["temperature"])
    assert_rows(
        means_df, ("A", "temperature", rows, len(inliers), inliers.mean(), iterations)
    )


def test_sigma_clipping_stops_after_ten_iterations(spark):
    outliers = [10.0**power for power in range(1, 13)]
    rows = [reading(date(2020, 1, 1), "A", value) for value in [0.0] * 98 + outliers]
    means_df = sigma_clipped_means(valid_observations(spark, rows))
    assert_rows(means_df, ("A", "temperature", 110, 100, 1.1, 10))
