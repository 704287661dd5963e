"""Edge-case tests for the summary queries, with hand-computed expected results."""

import math
from datetime import date, datetime

from skyledger.queries import summaries
from tests.archives import INF, NAN, reading
from tests.compare import assert_rows


def test_quarters_roll_up_to_years_and_nan_propagates_only_to_parent_levels(run_on):
    rollup_df = run_on(
        summaries.annual_rollup,
        reading("2020-03-31", "A", 10, 1, 50),
        reading("2020-04-01", "A", None, 2, 50),
        reading("2020-04-02", "A", 20, None, 50),
        reading("2021-01-01", "A", 30, 3, NAN),
    )
    assert_rows(
        rollup_df,
        ("A", "quarter", 2020, 1, 1, 10, 1, 50),
        ("A", "quarter", 2020, 2, 2, 20, 4, 50),
        ("A", "quarter", 2021, 1, 1, 30, 3, NAN),
        ("A", "year", 2020, None, 3, 50 / 3, 5, 50),
        ("A", "year", 2021, None, 1, 30, 3, NAN),
        ("A", "all", None, None, 4, 20, 8, NAN),
    )


def test_restatements_detect_new_imputed_mean_and_ignore_changes_within_tolerance(
    run_on,
):
    first_run, last_run, after_cutoff = (datetime(2025, 1, day) for day in (1, 2, 3))
    restatements_df = run_on(
        summaries.snapshot_restatements,
        *(reading("2020-01", city, 10, 1, 1, arrived_at=first_run) for city in "ABC"),
        reading("2020-02", "A", None, 1, 1, arrived_at=first_run),
        reading("2020-03", "A", 30, 1, 1, arrived_at=last_run),
        reading("2020-01", "B", 10, 0.000009, 1, arrived_at=last_run),
        reading("2020-01", "C", 10, 0.000011, 1, arrived_at=last_run),
        reading("2020-01", "D", NAN, INF, None, arrived_at=first_run),
        reading("2020-01", "E", 10, 1, 1, arrived_at=after_cutoff),
        daily_runs=[(1, first_run.date(), first_run), (2, last_run.date(), last_run)],
    )
    assert_rows(
        restatements_df,
        (2020, 2, "A", "restated", 10, 20, 1, 1, 1, 1),
        (2020, 3, "A", "added", None, 30, None, 1, None, 1),
        (2020, 1, "C", "restated", 10, 10, 1, 1.000011, 1, 1),
    )


def test_monthly_normals_weight_years_equally(run_on):
    normals_df = run_on(
        summaries.monthly_normals,
        *[reading("2019-01", "A", 10, 1, 40)] * 3,
        reading("2020-01", "A", 20, 5, 60),
        reading("2021-01", "A", NAN, INF, NAN),
        reading("2020-02", "A", 7, 1, 50),
    )
    assert_rows(
        normals_df, ("A", 1, 3, 15, 4, 50, math.sqrt(50)), ("A", 2, 1, 7, 1, 50, None)
    )


def test_year_over_year_change_is_null_when_previous_year_is_missing(run_on):
    anomalies_df = run_on(
        summaries.monthly_anomalies,
        reading("2018-01", "A", 10, 1),
        reading("2019-01", "A", 14, 2),
        reading("2021-01", "A", 18, 6),
        reading("2019-02", "A", NAN, 1),
    )
    assert_rows(
        anomalies_df,
        (2018, 1, "A", -4, -2, None),
        (2019, 1, "A", 0, -1, 4),
        (2021, 1, "A", 4, 3, None),
        (2019, 2, "A", None, 0, None),
    )


def test_rainfall_departure_requires_complete_wet_season(run_on):
    rainfall = {
        2020: {5: 1, 6: 2, 7: 2, 8: 2, 9: 2, 10: 3},
        2021: {6: 4, 7: 4, 8: 4, 9: 4},
        2022: {6: 1, 7: 1, 8: 1, 9: NAN},
    }
    rows = [
        reading(date(year, month, 1), "A", None, amount)
        for year, months in rainfall.items()
        for month, amount in months.items()
    ]
    assert_rows(
        run_on(summaries.wet_season_rainfall, *rows),
        ("A", 2020, 4, 2, 8, 4, -4),
        ("A", 2021, 4, 0, 16, None, 4),
        ("A", 2022, 3, 0, 3, None, None),
    )


def test_baseline_uses_365_day_period_in_leap_year(run_on):
    residuals_df = run_on(
        summaries.baseline_residuals,
        *(reading("2021-12-31", "A", value) for value in (28, 21, NAN)),
        reading("2020-12-31", "A", 25),
        reading("2020-12-31", "a", 25),
        cities=[("A", 5, None)],
    )
    leap_day_offset = 10 * math.sin(math.tau / 365)
    assert_rows(
        residuals_df,
        ("A", 2021, 2, 25, -0.5, math.sqrt(12.5)),
        ("A", 2020, 1, 25 + leap_day_offset, -leap_day_offset, leap_day_offset),
    )
