"""Tests for the imputation strategies, with hand-computed expected values."""

from datetime import date

from skyledger.queries import cleaning, filling, samples
from tests.archives import INF, NAN, days, reading
from tests.compare import assert_rows


def test_nan_from_another_month_propagates_only_to_imputed_values(run_on):
    audit_df = run_on(
        filling.imputation_audit,
        reading("2020-01", "A", None, 2),
        reading("2020-01", "A", None, None),
        reading("2020-02", "A", 5, NAN),
        reading("2020-01", "B", None, None),
        reading("2020-02", "B", None, 3),
    )
    assert_rows(
        audit_df,
        (2020, 1, "A", 2, 2, 1, 0, 2, NAN),
        (2020, 2, "A", 1, 0, 0, 0, NAN, 0),
        (2020, 1, "B", 1, 0, 1, 0, 0, 3),
        (2020, 2, "B", 1, 0, 0, 0, 3, 0),
    )


def test_month_without_valid_values_falls_back_to_city_mean(run_on):
    temperatures = [("2019-01", 2), ("2020-01", 4), ("2020-07", 30), ("2021-01", NAN)]
    temperatures += [("2020-03", INF)]
    imputed_df = run_on(
        filling.impute_seasonal_mean, *(reading(d, "A", t) for d, t in temperatures)
    )
    expected = [
        (obs_id, value, None) for obs_id, value in enumerate([2, 4, 30, 3, 12], start=1)
    ]
    assert_rows(imputed_df.select("obs_id", "temperature", "rainfall"), *expected)


def test_backtest_excludes_held_out_value_from_both_estimates(run_on):
    rows = [
        reading("2019-01", "A", 2),
        reading("2020-01", "A", 4),
        reading("2020-07", "A", 30),
    ]
    errors_df = run_on(filling.imputation_backtest, *rows, reading("2021-07", "A", NAN))
    assert_rows(errors_df, ("A", "temperature", 2, (15 + 12) / 2, 2))


def test_interpolates_gaps_of_at_most_seven_days(run_on):
    dates = days(date(2020, 2, 25), 19)
    series_df = run_on(
        filling.interpolate_daily_series,
        reading(dates[0], "A", -1),
        reading(dates[0], "A", 1),
        reading(dates[3], "A", NAN),
        reading(dates[8], "A", 16),
        reading(dates[17], "A", 5),
        reading(dates[18], "A", None),
    )
    interpolated_rows = [("A", dates[i], 2 * i, i not in (0, 8)) for i in range(9)]
    assert_rows(series_df, *interpolated_rows, ("A", dates[17], 5, False))


def test_gap_filled_summary_counts_each_day_of_leap_february_once(run_on):
    summary_df = run_on(
        filling.gap_filled_summary,
        reading("2020-02-01", "A", 8, 0),
        reading("2020-02-01", "A", 12, 2),
        reading("2020-02-02", "A", NAN, None),
        reading("2020-03-01", "A", 20, 3),
    )
    assert_rows(
        summary_df,
        (2020, 2, "A", 2, (10 + 28 * 15) / 29, 1 + 28 * 2, None),
        (2020, 3, "A", 1, (20 + 30 * 15) / 31, 3 + 30 * 2, None),
    )


def test_seasonal_curves_impute_only_nulls(run_on):
    imputed_df = run_on(
        cleaning.fill_nulls,
        reading("2021-12-31", "A", None, NAN),
        *(
            reading(day, "Unlisted")
            for day in ("2021-05-31", "2021-06", "2021-09-30", "2021-10")
        ),
        cities=[("A", 5, None)],
    )
    assert_rows(
        imputed_df,
        (1, 25, NAN),
        (2, None, 0.5),
        (3, None, 5),
        (4, None, 5),
        (5, None, 0.5),
    )


def test_offset_lookup_requires_exact_city_match(run_on):
    rows = [
        reading("junk", "A", 10),
        reading("2020", "A", None),
        reading("2020", "a", 10),
    ]
    adjusted_df = run_on(samples.lookup_key_offset, *rows, cities=[("A", -2, None)])
    assert_rows(adjusted_df, (1, "A", -2, 12), (2, "A", -2, None))


def test_wet_season_runs_from_june_to_september(run_on):
    rainfall = {
        "2020-05-31": 1,
        "2020-06": 4,
        "2020-07": INF,
        "2020-09-30": 8,
        "2020-10": 2,
    }
    rows = [reading(day, "A", None, amount) for day, amount in rainfall.items()]
    assert_rows(
        run_on(samples.seasonal_regime, *rows),
        ("A", True, 5, 6),
        ("A", False, 0.5, 1.5),
    )
