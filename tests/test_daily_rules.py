"""Tests for the daily time series reports, with hand-computed expected values."""

import math
from datetime import date

from skyledger.queries import daily
from tests.archives import INF, NAN, days, reading
from tests.compare import assert_rows


def test_rolling_windows_cover_seven_and_thirty_calendar_days(run_on):
    dates = days(date(2020, 2, 1), 31)
    values = [
        (0, 8, 1),
        (0, 12, 3),
        (6, 20, None),
        (7, 40, NAN),
        (29, INF, 4),
        (30, None, 8),
    ]
    assert_rows(
        run_on(
            daily.rolling_conditions,
            *(reading(dates[i], "A", *rest) for i, *rest in values),
        ),
        ("A", dates[0], 10, 2, 1, 1),
        ("A", dates[6], 15, 2, 2, 1),
        ("A", dates[7], 30, 2, 2, 1),
        ("A", dates[29], None, 6, 0, 2),
        ("A", dates[30], None, 12, 0, 2),
    )


def test_extreme_days_break_ties_by_earliest_date(run_on):
    dates = days(date(2020, 1, 1), 7)
    rows = [
        reading(day, "A", value) for day, value in zip(dates, [3, 9, 9, 1, 5, 1, INF])
    ]
    hottest = [(0, 20), (1, 9), (2, 9), (4, 5), (3, 1)]
    coldest = [(3, 1), (5, 1), (0, 3), (4, 5), (1, 9)]
    assert_rows(
        run_on(daily.extreme_days, *rows, reading(dates[0], "A", 20)),
        *(
            ("A", kind, rank, dates[day], value)
            for kind, ranked in (("hottest", hottest), ("coldest", coldest))
            for rank, (day, value) in enumerate(ranked, start=1)
        ),
    )


def test_dry_spell_ends_at_year_boundary_wet_day_or_unmeasured_day(run_on):
    dates = days(date(2020, 12, 30), 10)
    rainfall = [0, 0.99, 0, 0, 1, 0, 0, -1, 0, 0]
    rows = [reading(day, "A", None, amount) for day, amount in zip(dates, rainfall)]
    wet_rows = [reading("2020", "Wet", None, amount) for amount in (0, 5)]
    assert_rows(
        run_on(daily.dry_spells, *rows, *wet_rows),
        ("A", 2020, 2, 2, 2, dates[0]),
        ("A", 2021, 7, 6, 2, dates[2]),
        ("Wet", 2020, 1, 0, 0, None),
    )


def test_heat_wave_requires_three_days_strictly_above_threshold_and_can_span_years(
    run_on,
):
    dates = days(date(2020, 12, 30), 50)
    highs = [31, 33, 32, 25, 40, 40, *[10] * 44]
    waves_df = run_on(
        daily.heat_waves, *(reading(day, "A", high) for day, high in zip(dates, highs))
    )
    assert_rows(waves_df, ("A", dates[0], dates[2], 3, 25, 33))


def test_return_levels_require_five_years_with_300_measured_days(run_on):
    def make_year_readings(
        city: str, year: int, measured_days: int, peak: float
    ) -> list[dict]:
        amounts = [peak, *[0] * (measured_days - 1), -1, INF]
        return [
            reading(d, city, None, a)
            for d, a in zip(days(date(year, 1, 1), 365), amounts)
        ]

    rows = [
        row
        for i in range(5)
        for row in make_year_readings("A", 2000 + i, 300, 10 * i + 10)
    ]
    rows += [
        row for i in range(4) for row in make_year_readings("Four", 2000 + i, 300, 10)
    ]
    rows += 2 * make_year_readings("A", 2010, 299, 999)
    scale = math.sqrt(250) * math.sqrt(6) / math.pi
    reduced_variates = {2: 0.3665129205817, 10: 2.2503673273124, 50: 3.9019386579358}
    assert_rows(
        run_on(daily.rainfall_return_levels, *rows),
        *(
            ("A", return_period, 5, 50, 30 + scale * (variate - 0.5772156649))
            for return_period, variate in reduced_variates.items()
        ),
    )
