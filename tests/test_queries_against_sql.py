"""Verify that each query with reference DuckDB SQL returns the same rows as that SQL."""

import inspect
import re
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from skyledger.queries.catalog import all_queries
from skyledger.session import default_settings
from tests.compare import assert_same_rows, explain_plan, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


class Scenario(NamedTuple):
    archive: str
    queries: Collection[str]
    settings: Mapping[str, str]


SCENARIOS = {
    "sample": Scenario("small_archive", STATEMENTS, {}),
    "awkward": Scenario("awkward_archive", STATEMENTS, {}),
    "empty": Scenario("empty_archive", STATEMENTS.keys() - {"validated_daily_run"}, {}),
    "no_broadcast": Scenario(
        "awkward_archive",
        (
            "batch_preview",
            "clean_observations",
            "copied_files",
            "feed_calibration",
            "feed_disagreement",
            "fill_nulls",
            "imputation_backtest",
            "impute_seasonal_mean",
            "lookup_key_offset",
            "merged_daily_temperature",
            "outlier_readings",
            "quality_gated_summary",
            "robust_city_means",
            "stream_baseline_alerts",
            "stream_drop_repeats",
            "summary_after_file_changes",
        ),
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ),
    "split_files": Scenario(
        "awkward_archive",
        (
            "csv_damage_report",
            "csv_scan_by_name",
            "csv_scan_typed",
            "missing_rate_profile",
        ),
        {"spark.sql.files.maxPartitionBytes": "300"},
    ),
    "other_dialect": Scenario(
        "awkward_archive",
        ("late_arrival_report", "monthly_coverage", "parse_dates", "snapshot_history"),
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    ),
}
CASES = [
    (label, name) for label in SCENARIOS for name in sorted(SCENARIOS[label].queries)
]


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(STATEMENTS[name], data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(result_df)
    )


@pytest.fixture(scope="module")
def checks(spark, request) -> Callable[[str, str], dict[str, Future]]:
    """Run a scenario's selected checks concurrently, as a single check leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "checks" in test.fixturenames
    ]
    cases = [test.callspec.params for test in selected_tests]

    @cache
    def run_scenario(label: str, data_dir: str) -> dict[str, Future]:
        query_names = [case["name"] for case in cases if case["label"] == label]
        settings = SCENARIOS[label].settings
        with default_settings(spark, settings), ThreadPoolExecutor(4) as pool:
            assert {key: spark.conf.get(key) for key in settings} == settings
            return {
                name: pool.submit(check, spark, name, data_dir) for name in query_names
            }

    return run_scenario


@pytest.mark.parametrize(("label", "name"), CASES)
def test_query_matches_reference_sql(checks, request, label, name):
    checks(label, request.getfixturevalue(SCENARIOS[label].archive))[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_archive, name):
    expected_rows = [(None, None, 0, 0, 0)] if name == "approx_network_coverage" else []
    assert QUERIES[name](spark, empty_archive).collect() == expected_rows


def test_daily_run_raises_on_empty_archive(spark, empty_archive):
    with pytest.raises(FileNotFoundError):
        QUERIES["validated_daily_run"](spark, empty_archive)
