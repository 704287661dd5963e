"""Tests for feed calibration and batch preview, with hand-computed expected values."""

from datetime import date, timedelta

from skyledger.queries.feeds import (
    batch_preview,
    feed_calibration,
    merged_daily_temperature,
)
from tests.archives import ARRIVAL, NAN, csv, days, reading
from tests.compare import assert_rows

START_DATE = date(2020, 2, 1)
FEED_REGISTRY = [(f"{feed}.csv", feed) for feed in range(1, 10)]


def make_feed_readings(
    feed_id: int, city: str, temperature: float, num_days: int = 30
) -> list[dict]:
    file = f"{feed_id}.csv"
    return [
        reading(day, city, temperature, source_file=file)
        for day in days(START_DATE, num_days)
    ]


def test_calibration_flags_only_feed_one_degree_from_consensus(run_on):
    readings = [
        *make_feed_readings(1, "A", 19.1),
        *make_feed_readings(2, "A", 20.0),
        *make_feed_readings(3, "A", 21.0) * 5,
    ]
    ignored_rows = [
        *make_feed_readings(1, "A", -999.0),
        *make_feed_readings(2, "A", NAN),
        *make_feed_readings(99, "A", 50.0),
    ]
    assert_rows(
        run_on(feed_calibration, *readings, *ignored_rows, feed_files=FEED_REGISTRY),
        (1, 30, 30, -0.9, 0, None, "sound"),
        (2, 30, 30, 0.0, 0, None, "sound"),
        (3, 30, 30, 1.0, 0, None, "miscalibrated"),
    )


def test_two_feed_mismatch_is_disputed_and_29_day_overlap_is_unchecked(run_on):
    overlapping_rows = [
        *make_feed_readings(1, "A", 20.0, 59),
        *make_feed_readings(2, "A", 21.0, 59),
        *make_feed_readings(3, "A", 20.0, 29),
    ]
    assert_rows(
        run_on(
            feed_calibration,
            *overlapping_rows,
            *make_feed_readings(4, "B", 5.0),
            feed_files=FEED_REGISTRY,
        ),
        (1, 59, 29, 0.0, 30, -1.0, "disputed"),
        (2, 59, 29, 1.0, 30, 1.0, "disputed"),
        (3, 29, 29, 0.0, 0, None, "unchecked"),
        (4, 30, 0, None, 0, None, "unchecked"),
    )


def test_bias_correction_also_applies_on_single_feed_days(run_on):
    consensus_rows = [
        *make_feed_readings(1, "A", 20.0),
        *make_feed_readings(2, "A", 20.0),
        *make_feed_readings(3, "A", 24.0, 31) * 3,
    ]
    disputed_rows = [
        *make_feed_readings(4, "B", 10.0),
        *make_feed_readings(5, "B", 12.0),
        *make_feed_readings(99, "B", 17.0, 31),
    ]
    merged_df = run_on(
        merged_daily_temperature,
        *consensus_rows,
        *disputed_rows,
        feed_files=FEED_REGISTRY,
    )
    assert_rows(
        merged_df.filter("obs_day >= '2020-03-01'"),
        ("A", date(2020, 3, 1), 20.0, 3, 1, False),
        ("A", date(2020, 3, 2), 20.0, 1, 1, False),
        ("B", date(2020, 3, 1), 13.0, 3, 0, True),
        ("B", date(2020, 3, 2), 17.0, 1, 0, False),
    )


def test_file_to_feed_mapping_applies_across_cities_and_months(run_on):
    multi_city_rows = [
        *make_feed_readings(1, "A", 20.0, 70),
        *make_feed_readings(1, "B", 5.0, 40),
    ]
    readings = [
        *multi_city_rows,
        *make_feed_readings(2, "B", 7.0, 35),
        *make_feed_readings(99, "A", 50.0, 70),
    ]
    registry = [("1.csv", 1), ("2.csv", 2), ("2.csv", 3), ("no rows.csv", 4)]
    assert_rows(
        run_on(feed_calibration, *readings, feed_files=registry),
        (1, 110, 35, -2.0, 0, None, "miscalibrated"),
        (2, 35, 35, 0.0, 0, None, "sound"),
        (3, 35, 35, 0.0, 0, None, "sound"),
    )


def test_preview_detects_duplicates_ignoring_file_name_header_order_and_line_endings(
    run_on,
):
    existing_files = {
        "a.csv": csv("1,A", "2,A"),
        "b.csv": csv("1,B", "1,B", "2,B"),
        "c.txt": csv("1,C"),
    }
    batch_files = {
        "c.csv.tmp": csv("1,C", "2,"),
        "again.csv": "\ufeff" + csv("2,A", " ", "1,A", header="other", end="\r\n"),
        "b.csv": csv("3,B", "1,B", "3,B"),
        "c.csv": csv("1,C", "2,C"),
        "c (1).csv": csv("1,C", "2,C"),
        "zero.csv": "",
    }

    def make_file_rows(files: dict[str, str]) -> list[tuple]:
        return [
            (name, ARRIVAL + timedelta(i), files[name]) for i, name in enumerate(files)
        ]

    assert_rows(
        run_on(
            batch_preview,
            raw_files=make_file_rows(existing_files),
            later_files=make_file_rows(batch_files),
        ),
        ("c.csv.tmp", False, False, 2, 0, 1, 1, 0),
        ("again.csv", True, False, 2, 0, 0, 2, 0),
        ("b.csv", True, True, 3, 1, 1, 1, 2),
        ("c.csv", True, False, 2, 0, 2, 0, 0),
        ("c (1).csv", True, False, 2, 0, 0, 2, 0),
        ("zero.csv", True, False, 0, 0, 0, 0, 0),
    )
