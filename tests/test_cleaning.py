from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from skyledger.operators import cleaning
from skyledger.operators.summary import MONTH_KEYS, summarize_months
from skyledger.schema import MEASURES
from tests.archives import INF, NAN, valid_observations, observations, reading
from tests.compare import assert_rows, assert_same_frames

# City A has nulls to impute, B has all-null rainfall and a duplicate row, and C has a NaN.
# The rows with 999 values are invalid and get dropped.
WORKED_EXAMPLE = (
    reading("2020-01-01", "A", 10, 1, 50, 5, 1000),
    reading("2020-01-02", "A", None, None, 70, None, 1010),
    reading("2020-02-01", "A", 30, 5, None, 7, None),
    reading("2021-02-29", "A", 999, 999, 999, 999, 999),
    reading(None, "A", 999, 999, 999, 999, 999),
    reading("2020-01-03", None, 999, 999, 999, 999, 999),
    reading("2020-01-01", "B", 20, None, 40, 1, 990),
    reading("2020-01-01", "B", 20, None, 40, 1, 990),
    reading("2020-01-02", "B", 50, None, 70, 1, 990),
    reading("2020-01-01", "C", NAN, 0, 60, 2, 1005),
    reading("2020-02-01", "C", None, 2, 60, 2, 1005),
    reading("2020-03-01", "C", 8, 4, 60, 2, 1005),
)

VALUES = st.sampled_from([None, None, NAN, INF, -INF]) | st.integers(-50, 50).map(float)
READINGS = st.lists(
    st.builds(
        reading,
        st.sampled_from([None, "junk", "2020-01-01", "2020-1-31", "2020-02", "2021"]),
        st.sampled_from([None, "A", "A", "a", ""]),
        VALUES,
        VALUES,
        VALUES,
    ),
    min_size=8,
    max_size=30,
)


def test_parses_only_supported_date_formats(spark):
    march_5 = date(2020, 3, 5)
    expected = {
        "2020-3-5": march_5,
        " 2020-03-05 ": march_5,
        "2020-03-05 junk": march_5,
        "2020-03-05T23:59:00-11:00": march_5,
        "2020-03": date(2020, 3, 1),
        "2020": date(2020, 1, 1),
        **dict.fromkeys(
            ["2021-02-29", "20200305", "2020/03/05", "05-03-2020", "", None]
        ),
    }
    parsed_df = cleaning.parse_dates(
        observations(spark, [reading(text, "A") for text in expected])
    )
    assert dict(parsed_df.select("obs_date", "obs_day").collect()) == expected


def test_dropped_rows_do_not_affect_imputation(spark):
    cleaned_df = cleaning.clean_readings(observations(spark, WORKED_EXAMPLE))
    assert_rows(
        cleaned_df.filter(col("city") == "A").select(*MEASURES),
        (10, 1, 50, 5, 1000),
        (20, 3, 70, 6, 1010),
        (30, 5, 60, 7, 1005),
    )


def test_monthly_summary_matches_worked_example(spark):
    assert_rows(
        summarize_months(valid_observations(spark, WORKED_EXAMPLE)),
        (2020, 1, "A", 15, 4, 60),
        (2020, 1, "B", 30, None, 50),
        (2020, 1, "C", NAN, 0, 60),
        (2020, 2, "A", 30, 5, 60),
        (2020, 2, "C", NAN, 2, 60),
        (2020, 3, "C", 8, 4, 60),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(READINGS)
def test_summary_from_partial_aggregates_matches_row_level_imputation(spark, rows):
    cleaned_df = cleaning.clean_readings(observations(spark, rows))
    expected_df = cleaned_df.groupBy(*MONTH_KEYS).agg(
        avg("temperature").alias("avg_temperature"),
        F.sum("rainfall").alias("total_rainfall"),
        avg("humidity").alias("avg_humidity"),
    )
    assert_same_frames(summarize_months(valid_observations(spark, rows)), expected_df)


@pytest.mark.parametrize("columns", [("city", "rainfall"), ("city",)])
def test_imputation_skips_missing_measure_columns(spark, columns):
    subset_df = valid_observations(spark, WORKED_EXAMPLE[:3]).select(*columns)
    expected = [("A", rainfall)[: len(columns)] for rainfall in (1, 3, 5)]
    assert_rows(cleaning.impute_group_mean(subset_df), *expected)


def test_dropped_rows_report_first_matching_reason(spark):
    rows = [
        reading(None, None),
        reading("", None),
        reading("2020", None),
        reading("2020", " "),
    ]
    assert_rows(
        cleaning.dropped_rows(observations(spark, rows)).select("obs_id", "reason"),
        (1, "null_date"),
        (2, "invalid_date"),
        (3, "null_city"),
    )


def test_clamping_preserves_missing_values_and_is_idempotent(spark):
    rows = [
        reading("2020", "A", 0, value, value, value)
        for value in (None, NAN, INF, -INF, 30)
    ]
    clamped_df = cleaning.clamp_measures(observations(spark, rows))
    columns = ("rainfall", "humidity", "wind_speed", "clamped_values")
    assert_rows(
        clamped_df.select(*columns),
        (None, None, None, 0),
        (NAN, NAN, NAN, 0),
        (INF, 95, INF, 1),
        (0, 30, 0, 3),
        (30, 30, 30, 0),
    )
    assert (
        cleaning.clamp_measures(clamped_df).filter(col("clamped_values") > 0).isEmpty()
    )
