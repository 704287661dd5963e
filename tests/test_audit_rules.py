"""Boundary tests for the audit queries, with hand-computed expected values."""

import math
from datetime import date

import pytest

from skyledger.operators.coverage import count_rows_per_day
from skyledger.queries import audits, files
from skyledger.schema import FIRST_DAY, LAST_DAY
from tests.archives import ARRIVAL, INF, NAN, csv, days, valid_observations, reading
from tests.compare import assert_rows


def test_distinguishes_exact_duplicates_from_conflicts(run_on):
    duplicates_df = run_on(
        audits.duplicate_readings,
        reading("2020-02-29", "A", 0.0, NAN),
        reading("2020-2-29", "A", -0.0, NAN, source_file="again.csv"),
        *(reading("2020-03-01", "A", value) for value in (3, 7, INF, None)),
        reading("2020-03-01", "a", 3),
    )
    assert_rows(
        duplicates_df,
        ("A", date(2020, 2, 29), 2, 1, 2, 0),
        ("A", date(2020, 3, 1), 4, 4, 1, 4),
    )


def test_city_variants_differ_only_in_case_and_surrounding_spaces(run_on):
    names = ["Åre", "Åre", " åre ", "Are", "Åre\t", None]
    spellings_df = run_on(
        audits.city_spelling_audit,
        *(reading("junk", name) for name in names),
        cities=[("Åre", 0, None), ("ÅRE", 0, None)],
    )
    assert_rows(
        spellings_df,
        ("Åre", 2, "listed", "Åre"),
        ("ÅRE", 0, "silent", "ÅRE"),
        (" åre ", 1, "variant", "ÅRE"),
        ("Are", 1, "unknown", None),
        ("Åre\t", 1, "unknown", None),
    )


def test_complete_day_requires_at_least_one_complete_row(run_on):
    coverage_df = run_on(
        audits.monthly_coverage,
        reading("2024-02-26", "A", 1, 1, 1),
        reading("2024-02-27", "A", 1, 1, None),
        reading("2024-02-27", "A", NAN, 1, 1),
        *[reading("2024-02-29", "A", 1, 1, 1)] * 2,
        cities=[("A", 0, date(2024, 2, 27))],
    )
    month_lengths = enumerate([31, 30, 31, 30, 31, 31, 30, 31, 30, 31], start=3)
    empty_months = [("A", 2024, month, length, 0, 0) for month, length in month_lengths]
    assert_rows(coverage_df, ("A", 2024, 2, 3, 2, 1), *empty_months)


def test_detects_leading_trailing_and_leap_day_gaps(run_on):
    gaps_df = run_on(
        audits.reporting_gaps,
        *(
            reading(day, "A")
            for day in ("2024-02-28", "2024-03-01", "2024-12-30", "2025-01-01")
        ),
        cities=[("A", 0, date(2024, 2, 26)), ("Silent", 0, None)],
    )
    assert_rows(
        gaps_df,
        ("A", date(2024, 2, 26), date(2024, 2, 27), 2, False),
        ("A", date(2024, 2, 29), date(2024, 2, 29), 1, False),
        ("A", date(2024, 3, 2), date(2024, 12, 29), 303, False),
        ("A", LAST_DAY, LAST_DAY, 1, True),
        ("Silent", FIRST_DAY, LAST_DAY, 9497, True),
    )


def test_date_spine_includes_leading_and_trailing_days_without_rows(spark):
    expected_days = days(date(2020, 2, 27), 5)
    rows = [
        reading(day, "A") for day in ("2020-02-28", "2020-03-01", "2020-03-01", "2044")
    ]
    spine_df = count_rows_per_day(
        valid_observations(spark, rows), expected_days[0], expected_days[-1]
    )
    assert_rows(spine_df, *zip(expected_days, [0, 1, 0, 2, 0]), (date(2044, 1, 1), 1))


@pytest.mark.parametrize("archive", ["small_archive", "empty_archive"])
def test_date_spine_covers_full_date_range(spark, request, archive):
    spine_df = audits.date_spine(spark, request.getfixturevalue(archive))
    assert (
        spine_df.filter(spine_df.obs_day.between(FIRST_DAY, LAST_DAY)).count() == 9497
    )


def test_row_is_late_from_second_month_after_observation(run_on):
    obs_dates = (
        "2025-01-02",
        "2025-01-01",
        "2024-12-01",
        "2024-11-30",
        "2024-11-29",
        "2024-10-31",
    )
    report_df = run_on(
        audits.late_arrival_report, *(reading(day, "A") for day in obs_dates)
    )
    assert_rows(report_df, (ARRIVAL.date(), 6, 3, 1, 31, 62, 2))


def test_outliers_require_thirty_values_and_abs_z_score_above_four(run_on):
    groups = {
        "29 values": (28, 1),
        "30 values": (29, 1),
        "z 3.94": (32, 2),
        "z 4.004": (33, 2),
    }
    rows = [
        reading("2020", city, value)
        for city, (normal_count, extreme_count) in groups.items()
        for value in [0] * normal_count + [-100] * extreme_count + [NAN, INF]
    ]
    assert_rows(
        run_on(audits.outlier_readings, *rows).select("city", "reading", "z_score"),
        ("30 values", -100, -29 / math.sqrt(30)),
        *[("z 4.004", -100, -math.sqrt(33 * 34 / 70))] * 2,
    )


def test_stuck_sensor_requires_five_days_and_uses_latest_row_per_day(run_on):
    dates = days(date(2020, 12, 29), 5)
    runs_df = run_on(
        audits.stuck_sensor_runs,
        *(reading(day, city, 7, 0) for city in ("Five", "Corrected") for day in dates),
        *(reading(day, "Four", 7) for day in dates[:4]),
        *(reading(day, "Infinite", INF) for day in dates),
        reading(dates[2], "Corrected", None),
    )
    assert_rows(runs_df, ("Five", "temperature", dates[0], dates[-1], 5, 7))


def test_feed_disagreement_weights_other_feeds_equally(run_on):
    feed_values = [
        ("a", 1, 10),
        ("b", 1, 11),
        ("b", 1, 13),
        ("c", 1, 20),
        ("d", 1, -999),
    ]
    feed_values += [("a", 2, 12), ("b", 2, 10), ("a", 3, 50)]
    rows = [
        reading(f"2020-1-{day}", "A", value, source_file=file)
        for file, day, value in feed_values
    ]
    assert_rows(
        run_on(audits.feed_disagreement, *rows),
        ("a", "A", 2, -2, 4),
        ("b", "A", 2, -2.5, 2.5),
        ("c", "A", 1, 9, 9),
    )


def test_header_audit_distinguishes_missing_from_reordered_columns(run_on):
    contents = {
        "wide.csv": csv(
            "x", "x", header='"Date",City,Temperature,Rainfall,Humidity,Note'
        ),
        "swapped.csv": csv(header="City,Date,Temperature,Rainfall,Humidity"),
        "spaced.csv": csv(" \t", "x", header="date, City,Temperature"),
        "blank.csv": " \n",
    }
    assert_rows(
        run_on(
            files.header_audit,
            raw_files=[(name, ARRIVAL, contents[name]) for name in contents],
        ),
        ("wide.csv", 2, 6, "", False),
        ("swapped.csv", 0, 5, "", True),
        ("spaced.csv", 1, 3, "City,Date,Humidity,Rainfall", False),
        ("blank.csv", 0, 0, "City,Date,Humidity,Rainfall,Temperature", False),
    )
