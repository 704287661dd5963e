"""Tests for the summary job, the daily run, and the snapshots they write."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from skyledger.plans import daily_run, gated_summary
from skyledger.plans.daily_run import RunAudit, run_daily
from skyledger.plans.gated_summary import held_files_path, run_gated_summary
from skyledger.plans.history import Run, replay_runs
from skyledger.plans.input_checks import check_quality
from skyledger.plans.summary_job import RowCounts, publish_readings, run_summary_job
from skyledger.sinks import snapshots
from skyledger.sinks.snapshots import SnapshotError, read_history, read_snapshot
from tests.archives import csv, observations, reading, table, write_files
from tests.compare import assert_rows

DAY, NEXT_DAY = date(2025, 1, 5), date(2025, 1, 6)
UNSORTED = csv(
    "2021-01-01,A,1,1,1",
    "2020-10-01,b,1,1,1",
    "2020-10-01,B,1,1,1",
    "2020-02-01,É,1,1,1",
    "2020-02-01,Z,1,1,1",
    "junk,A,1,1,1",
)
SORTED_KEYS = [
    (2020, 2, "Z"),
    (2020, 2, "É"),
    (2020, 10, "B"),
    (2020, 10, "b"),
    (2021, 1, "A"),
]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out [1]")


def data_files(output: str, day: date = DAY) -> list[Path]:
    return sorted(Path(snapshots.snapshot_path(output, day)).glob("*.parquet"))


def stored_keys(files: list[Path]) -> list[tuple]:
    rows = pa.concat_tables(map(pq.read_table, files)).to_pylist()
    return [(row["Year"], row["Month"], row["City"]) for row in rows]


def test_snapshot_is_single_sorted_file_in_dated_directory(spark, tmp_path, output):
    counts = run_summary_job(
        spark, write_files(tmp_path, {"a.csv": UNSORTED}), output, DAY
    )

    assert counts == RowCounts(rows_read=6, rows_kept=5, summary_rows=5)
    (file,) = data_files(output)
    assert file.parent.name == "weather_summary_2025-01-05"
    expected_columns = [
        "Year",
        "Month",
        "City",
        "AvgTemperature",
        "TotalRainfall",
        "AvgHumidity",
    ]
    assert pq.read_schema(file).names == expected_columns
    assert stored_keys([file]) == SORTED_KEYS


def test_large_snapshot_is_sorted_across_files(spark, tmp_path, output, caplog):
    run_summary_job(
        spark, write_files(tmp_path, {"a.csv": UNSORTED}), output, DAY, rows_per_file=2
    )
    assert "5 rows into 3 sorted files" in caplog.text
    assert len(data_files(output)) == 3
    assert stored_keys(data_files(output)) == SORTED_KEYS


def test_rerun_overwrites_only_its_execution_date(spark, output):
    for day, city in ((DAY, "A"), (NEXT_DAY, "B"), (DAY, "C")):
        publish_readings(observations(spark, [reading("2020", city)]), output, day)
    history_df = read_history(spark, output).select("execution_date", "city")
    assert_rows(history_df, (DAY, "C"), (NEXT_DAY, "B"))


def test_read_failure_preserves_existing_snapshot(spark, output):
    readings_df = observations(spark, [reading("2020", "A", 1, 2, 3)]).repartition(2)
    publish_readings(readings_df, output, DAY)
    failing_df = readings_df.withColumn(
        "rainfall", raise_error("disk gone").cast("double")
    )
    with pytest.raises(Exception, match="disk gone"):
        publish_readings(failing_df, output, DAY)
    assert_rows(read_snapshot(spark, output, DAY), (2020, 1, "A", 1, 2, 3))


def test_daily_run_includes_files_with_quality_issues_and_is_retryable(
    spark, tmp_path, output
):
    files = {"a.csv": UNSORTED, "gaps.csv": csv("2020-02-02,Z,,1,1"), "zero.csv": ""}
    input_dir = write_files(tmp_path / "in", files)
    expected = RunAudit(DAY, 3, 7, 2, 6, 5, 5)
    assert run_daily(spark, input_dir, output, DAY) == expected

    # Simulate a truncated file left by an interrupted write.
    data_files(output)[0].write_bytes(b"cut short")
    assert run_daily(spark, input_dir, output, DAY) == expected
    assert stored_keys(data_files(output)) == SORTED_KEYS


def test_daily_run_raises_without_input_files(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        run_daily(
            spark, write_files(tmp_path / "in", {"a.csv.tmp": UNSORTED}), output, DAY
        )
    assert not Path(output).exists()


def test_daily_run_seeds_empty_input_directory_when_given_cities(
    spark, tmp_path, output
):
    cities_df = table(
        spark, "cities", ("A", 0, date(2024, 11, 1)), ("b/c", 3, date(2024, 12, 1))
    )
    audit = run_daily(spark, write_files(tmp_path / "in", {}), output, DAY, cities_df)
    assert (audit.input_files, audit.kept_rows, audit.summary_rows) == (2, 92, 3)


def test_empty_snapshot_raises_even_if_another_date_has_data(spark, tmp_path, output):
    publish_readings(observations(spark, [reading("2020", "A")]), output, DAY)
    with pytest.raises(SnapshotError, match="empty"):
        run_daily(
            spark,
            write_files(tmp_path / "in", {"a.csv": csv("junk,A")}),
            output,
            NEXT_DAY,
        )


def test_corrupt_and_schema_mismatched_snapshots_are_reported_missing(spark, output):
    valid, corrupt, bad_schema, empty, absent = days = [
        date(2025, 1, day) for day in range(1, 6)
    ]
    publish_readings(
        observations(spark, [reading("2020", "A"), reading("2021", "A")]), output, valid
    )
    for day in (corrupt, bad_schema, empty):
        Path(snapshots.snapshot_path(output, day)).mkdir()
    # Simulate a corrupt Parquet file.
    Path(snapshots.snapshot_path(output, corrupt), "a.parquet").write_bytes(
        b"not Parquet at all"
    )
    pq.write_table(
        pa.table({"Year": [1]}),
        f"{snapshots.snapshot_path(output, bad_schema)}/a.parquet",
    )

    checks_df = snapshots.check_snapshots(spark, output, valid, absent)
    assert_rows(
        checks_df,
        (valid, "ok", 2, 1),
        *((day, "missing", None, None) for day in days[1:]),
    )


def test_check_snapshots_raises_when_no_snapshots_exist(spark, output):
    with pytest.raises(SnapshotError):
        snapshots.check_snapshots(spark, output, DAY, NEXT_DAY)


def test_quarantined_files_are_reported_and_excluded_from_means(
    spark, tmp_path, output
):
    reordered_header = "City,Date,Temperature,Rainfall,Humidity"
    files = {
        "passes.csv": csv(
            *["A,2020,10,1,1"] * 9, "A,2020,NaN,1,1", header=reordered_header
        ),
        "held.csv": csv("2020,A,999,,1"),
    }
    counts = run_gated_summary(spark, write_files(tmp_path / "in", files), output, DAY)

    assert counts == RowCounts(rows_read=10, rows_kept=10, summary_rows=1)
    assert_rows(read_snapshot(spark, output, DAY), (2020, 1, "A", 10, 10, 1))
    assert pq.read_table(held_files_path(output, DAY)).to_pylist() == [
        {
            "file_name": "held.csv",
            "issue": "held.csv: Rainfall has 100.0% missing values",
        }
    ]


@pytest.mark.parametrize(
    ("module", "job", "outcome"),
    [
        (gated_summary, run_gated_summary, RowCounts(1, 1, 1)),
        (daily_run, run_daily, RunAudit(DAY, 1, 1, 0, 1, 1, 1)),
    ],
    ids=["gated summary", "daily run"],
)
def test_file_arriving_after_quality_check_is_not_loaded(
    spark, tmp_path, output, monkeypatch, module, job, outcome
):
    def check_then_add_file(folder):
        report = check_quality(folder)
        write_files(tmp_path / "in", {"unchecked.csv": csv("2020,B,,,")})
        return report

    monkeypatch.setattr(module, "check_quality", check_then_add_file)
    input_dir = write_files(tmp_path / "in", {"a.csv": csv("2020,A,1,2,3")})
    assert job(spark, input_dir, output, DAY) == outcome
    assert_rows(read_snapshot(spark, output, DAY), (2020, 1, "A", 1, 2, 3))


def test_replayed_runs_impute_with_point_in_time_means(spark, output):
    early, middle, late = (datetime(2025, 1, day) for day in (1, 2, 3))
    rows = [
        reading("2020-01-01", "A", 10, arrived_at=early),
        reading("2020-01-02", "A", None, arrived_at=early),
        reading("2020-02-01", "A", 30, arrived_at=late),
    ]
    runs = [Run(DAY, early), Run(NEXT_DAY, middle), Run(DAY, late)]
    replay_runs(observations(spark, rows), runs, output)
    assert_rows(
        read_history(spark, output).select(
            "execution_date", "month", "avg_temperature"
        ),
        (DAY, 1, 15),
        (DAY, 2, 30),
        (NEXT_DAY, 1, 10),
    )
