"""Tests that compare approximate aggregates and samples with exact results."""

import math

import numpy as np
import pytest

from skyledger.operators.sketches import QUANTILES, sample_per_group
from skyledger.queries import samples
from skyledger.queries.common_sql import valid_rows_sql
from skyledger.queries.inputs import load_valid_observations
from skyledger.schema import MEASURES
from tests.compare import assert_same_frames, kept_rows, run_sql


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, archive
):
    values_by_group = {
        (city, measure): np.sort(city_pdf[measure][np.isfinite(city_pdf[measure])])
        for city, city_pdf in kept_rows(archive).groupby("city")
        for measure in MEASURES
        if np.isfinite(city_pdf[measure]).any()
    }
    estimates = samples.approx_measure_percentiles(spark, archive).collect()

    assert sorted((row.city, row.measure) for row in estimates) == sorted(
        values_by_group
    )
    for row in estimates:
        values = values_by_group[row.city, row.measure]
        assert row.value_count == len(values)
        assert row.p05 <= row.p50 <= row.p95
        for column, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= len(values) / 100 + 1


def test_approx_coverage_is_within_five_percent(spark, archive):
    exact_table = run_sql(
        f"""WITH {valid_rows_sql()}
        SELECT year, month, count(*), count(DISTINCT city), count(DISTINCT (city, obs_day))
        FROM kept GROUP BY ROLLUP (year, month)""",
        archive,
    )
    exact_counts = {row[:2]: row[2:] for row in zip(*exact_table.to_pydict().values())}
    estimates = samples.approx_network_coverage(spark, archive).collect()

    assert len(estimates) == len(exact_counts)
    for year, month, row_count, *distinct_counts in estimates:
        assert row_count == exact_counts[year, month][0]
        assert distinct_counts == pytest.approx(
            exact_counts[year, month][1:], rel=0.05, abs=2
        )


def test_stratified_sample_draws_twenty_input_rows_per_group_without_bias(
    spark, archive
):
    keys = ["city", "year"]
    valid_pdf = (
        kept_rows(archive).sort_values(["obs_day", "obs_id"]).set_index("obs_id")
    )
    valid_pdf["group_rows"] = valid_pdf.groupby(keys).city.transform("size")
    valid_pdf["is_early"] = (
        valid_pdf.groupby(keys).cumcount() < valid_pdf.group_rows / 2
    )

    sample_pdf = (
        samples.review_sample(spark, archive).toArrow().to_pandas().set_index("obs_id")
    )

    matched_pdf = valid_pdf.loc[sample_pdf.index]
    source_columns = [*keys, "obs_day", *MEASURES]
    assert sample_pdf.index.is_unique
    assert sample_pdf[source_columns].equals(matched_pdf[source_columns])
    sizes = valid_pdf.groupby(keys).size()
    groups = sample_pdf.groupby(keys)
    assert list(groups.draw_number.agg(sorted)) == [
        list(range(1, min(n, 20) + 1)) for n in sizes
    ]
    assert list(groups.weight.sum()) == pytest.approx(list(sizes))
    is_early = matched_pdf.is_early[matched_pdf.group_rows > 100]
    assert is_early.mean() == pytest.approx(0.5, abs=2.5 / math.sqrt(len(is_early)))


def test_sample_is_independent_of_row_order(spark, awkward_archive):
    valid_df = load_valid_observations(spark, awkward_archive)
    assert_same_frames(
        sample_per_group(valid_df.repartition(5), ["city"], 3, "obs_id"),
        sample_per_group(valid_df, ["city"], 3, "obs_id"),
    )
