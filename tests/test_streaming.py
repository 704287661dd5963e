"""Streaming tests. Jobs are recreated for each batch, so all state must be restored from disk."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger import partitioning
from skyledger.operators.lookup import Lookup
from skyledger.session import default_settings
from skyledger.sinks.batch_log import BatchLog
from skyledger.sinks.snapshots import read_history
from skyledger.sources.file_stream import observation_stream
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import TABLE_SCHEMAS
from skyledger.storage import CHECKPOINT_DIR
from skyledger.streaming.csv_jobs import CleanIngest, IncrementalSummary
from skyledger.streaming.monitors import BaselineAlerts, QualityAlerts
from skyledger.streaming.replay import JobFactory, land_files, split_by_arrival
from skyledger.streaming.views import DistinctReadings, LatestConditions, WeeklySummary
from tests import archives
from tests.archives import ARRIVAL, INF, NAN, csv, reading, table, write_files
from tests.compare import assert_rows
from tests.faults import stopped_at


class StreamFeeder:
    """Test harness that feeds batches of observations to a streaming job."""

    def __init__(
        self, spark: SparkSession, folder: Path, job_factory: JobFactory
    ) -> None:
        self._inbox = folder / "inbox"
        self._state = folder / "state"
        self._inbox.mkdir()
        self.new_job = partial(
            job_factory, observation_stream(spark, str(self._inbox)), str(self._state)
        )

    def deliver(self, *rows: dict) -> DataFrame:
        file = self._inbox / f"{len(os.listdir(self._inbox))}.parquet"
        pq.write_table(
            archives.to_table("observations", archives.with_obs_ids(rows)), file
        )
        return self._run()

    def repeat_last_batch(self) -> DataFrame:
        """Replay the last batch, simulating a crash between sink write and checkpoint commit."""
        commits_dir = self._state / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()
        return self._run()

    def _run(self) -> DataFrame:
        job = self.new_job()
        job.catch_up()
        return job.read()


def test_new_files_restate_past_months_and_preserve_earlier_snapshots(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    day1, day2, day3, day4 = archives.days(date(2020, 3, 1), 4)

    def publish(day: date, files: dict[str, str]) -> None:
        write_files(input_dir, files)
        for name in files:
            backdated_mtime = datetime(2020 - day.day, 1, 1).timestamp()
            os.utime(input_dir / name, (backdated_mtime, backdated_mtime))
        job = IncrementalSummary(
            InputFolder(spark, str(input_dir)), str(tmp_path / "state")
        )
        job.publish(output_dir, day)

    publish(day1, {"a.csv": csv("2020-01-01,A,10", "2020-01-02,A,")})
    publish(
        day2, {"b.csv": csv("2020-02-01,A,30"), "a.csv": csv("2020-01-01,Read again,1")}
    )
    with stopped_at(IncrementalSummary, "store"):
        publish(day3, {"c.csv": csv("2019-12-01,A,50")})
    publish(day3, {})
    publish(day4, {})

    assert_rows(
        read_history(spark, output_dir).select(
            "execution_date", "month", "avg_temperature"
        ),
        (day1, 1, 10),
        *((day2, *month_avg) for month_avg in ((1, 15), (2, 30))),
        *(
            (day, *month_avg)
            for day in (day3, day4)
            for month_avg in ((12, 50), (1, 20), (2, 30))
        ),
    )


def test_ingest_is_exactly_once_after_failure_between_table_writes(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": csv("2020,A,1", "2020,A,1", "junk,A,2")}
    )

    def ingest() -> CleanIngest:
        job = CleanIngest(InputFolder(spark, input_dir), str(tmp_path / "state"))
        job.catch_up()
        return job

    with stopped_at(BatchLog, "append", call=2):
        ingest()
    write_files(tmp_path / "in", {"b.csv": csv("2021,B,3", "2021,,4")})
    job = ingest()

    stored_df = job.read().select("file_name", "temperature")
    assert_rows(stored_df, ("a.csv", 1), ("a.csv", 1), ("b.csv", 3))
    quarantined_df = job.quarantine.read().select("file_name", "reason")
    assert_rows(quarantined_df, ("a.csv", "invalid_date"), ("b.csv", "null_city"))


def test_long_running_job_ingests_completed_uploads(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_files(input_dir, {"a.tmp": csv("2020,A"), "b.tmp": csv("2020,B")})
    job = CleanIngest(InputFolder(spark, str(input_dir)), str(tmp_path / "state"))
    query = job.start(processingTime="1 second")
    try:
        for expected_count, name in enumerate("ab", start=1):
            (input_dir / f"{name}.tmp").rename(input_dir / f"{name}.csv")
            # The first call may return after a directory listing that began before the rename.
            for _ in range(2):
                query.processAllAvailable()
            assert job.read().count() == expected_count
    finally:
        query.stop()


def test_quality_alert_clears_when_missing_rate_drops(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, QualityAlerts)
    valid_row = reading("2020", "A", 1, 1, 1)
    alerts_df = feeder.deliver(
        reading("2020", "NA", NAN, 1, 1), reading("junk", "A", None, 1, 1)
    )
    assert_rows(
        alerts_df,
        ("file.csv", "city", 2, 1, 50),
        ("file.csv", "temperature", 2, 2, 100),
    )
    feeder.deliver(*[valid_row] * 8)
    assert_rows(feeder.repeat_last_batch(), ("file.csv", "temperature", 10, 2, 20))


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, DistinctReadings)
    feeder.deliver(reading("2020-01-01", "A", 0.0, NAN), reading("2044", "A", 1, 1))
    feeder.deliver(
        reading("2020-1-1", "A", -0.0, NAN), *[reading("2020", "A", 0.0, None)] * 2
    )
    stored_df = feeder.repeat_last_batch().select("temperature", "rainfall")
    assert_rows(stored_df, (0, NAN), (0, None), (1, 1))


def test_deduplication_lookup_size_is_constant_when_table_grows_tenfold(
    spark, tmp_path
):
    def make_quarter_readings(cities: str) -> list[dict]:
        quarter_days = archives.days(date(2020, 1, 1), 91)
        return [reading(day, city) for city in cities for day in quarter_days]

    feeder = StreamFeeder(spark, tmp_path, DistinctReadings)
    batch_df = archives.valid_observations(
        spark, [reading("2020-02-03", "A", 1), reading("2020-02-04", "A", 2)]
    )
    for cities, expected_count in (("A", 91), ("BCDEFGHIJ", 910)):
        assert feeder.deliver(*make_quarter_readings(cities)).count() == expected_count
        matched_df = feeder.new_job().stored_for(batch_df)
        assert matched_df.count() == 2
        assert (
            len(
                {
                    Path(file).parent
                    for file in matched_df.inputFiles()
                    if "/readings/" in file
                }
            )
            == 1
        )


def test_batch_is_scanned_twice_plus_once_for_deduplication_lookup(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = DistinctReadings(
        observation_stream(spark, str(input_dir)), str(tmp_path / "state")
    )
    rows = archives.with_obs_ids(
        reading(day, "A") for day in archives.days(date(2020, 1, 1), 10)
    )

    rows_read = []
    for name in ("first", "again"):
        pq.write_table(
            archives.to_table("observations", rows), input_dir / f"{name}.parquet"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        rows_read.append(query.lastProgress.numInputRows)

    assert rows_read == [20, 30]
    assert job.read().count() == 10


def test_deduplication_looks_up_only_days_in_stored_months(
    spark, tmp_path, monkeypatch
):
    lookup_days, original_attach = [], Lookup.attach

    def spy_attach(lookup: Lookup, *args) -> DataFrame:
        lookup_days.append([row.obs_day for row in lookup.table.collect()])
        return original_attach(lookup, *args)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    feeder = StreamFeeder(spark, tmp_path, DistinctReadings)
    feeder.deliver(reading("2020-01-31", "A"))
    stored_df = feeder.deliver(
        *(reading(day, "A") for day in archives.days(date(2020, 1, 31), 40))
    )

    assert lookup_days == [[date(2020, 1, 31)]]
    assert stored_df.count() == 40


@pytest.mark.parametrize(("broadcast_limit", "task_rows"), [("10m", 1000), ("-1", 4)])
def test_edge_case_rows_are_deduplicated_in_new_and_existing_months(
    spark, tmp_path, configure, monkeypatch, broadcast_limit, task_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", task_rows)
    # Synthetic rows with null or malformed keys.
    invalid_rows = [
        reading(None, "A", 1),
        reading("junk", "A", 1),
        reading("2020", None, 1),
    ]
    january_rows = [
        *[reading("2020", "A", NAN, obs_id=1)] * 6,
        reading("2020", "", None, obs_id=1),
    ]
    # 4,096 months later, so it maps to the same partition.
    future_row = reading("2361-05", "A", NAN)
    feeder = StreamFeeder(spark, tmp_path, DistinctReadings)

    assert_rows(feeder.deliver(*invalid_rows))
    feeder.deliver(*january_rows, *invalid_rows)
    feeder.deliver()
    feeder.deliver(*[reading("2020-02", "A", 1)] * 2)
    stored_df = feeder.deliver(
        *january_rows, *invalid_rows, future_row, reading("2020", "A", 2, obs_id=1)
    )

    assert_rows(
        stored_df.select("city", "obs_day", "temperature"),
        ("A", date(2020, 1, 1), NAN),
        ("A", date(2020, 1, 1), 2),
        ("", date(2020, 1, 1), None),
        ("A", date(2020, 2, 1), 1),
        ("A", date(2361, 5, 1), NAN),
    )


@pytest.mark.parametrize(
    "job", [WeeklySummary, LatestConditions, DistinctReadings, BaselineAlerts]
)
def test_directory_count_is_bounded_after_twenty_batches(
    spark, tmp_path, configure, job
):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    scratch_dirs_before = set(shared_dir.iterdir())
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "1")
    input_dir.mkdir()
    for row in archives.with_obs_ids([reading("2020-01-01", "A", 50)] * 20):
        pq.write_table(
            archives.to_table("observations", [row]),
            input_dir / f"{row['obs_id']}.parquet",
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS["observations"]).option(
        "maxFilesPerTrigger", 1
    )
    lookup_dfs = (
        [table(spark, "cities", ("A", 0, None))] if job is BaselineAlerts else []
    )

    job(reader.parquet(str(input_dir)), str(state_dir), *lookup_dfs).catch_up()

    assert (state_dir / "checkpoint" / "commits" / "19").exists()
    assert len(set(shared_dir.iterdir()) - scratch_dirs_before) == len(lookup_dfs)
    assert len(list(state_dir.glob("*/v*-*"))) <= 5


def test_late_row_updates_weekly_summary_despite_far_future_date(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, WeeklySummary)
    feeder.deliver(
        reading("2021-01-03", "A", 10, 1), reading("2044-01-04", "A", NAN, INF)
    )
    feeder.deliver(reading("2020-12-28", "A", 20, 2))
    assert_rows(
        feeder.repeat_last_batch(),
        ("A", date(2020, 12, 28), 2, 10, 20, 15, 3),
        ("A", date(2044, 1, 4), 1, None, None, None, None),
    )


def test_batch_reads_state_store_once_per_week_key(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = archives.with_obs_ids(
        reading(day, "A") for day in archives.days(date(2021, 1, 4), 70)
    )
    pq.write_table(
        archives.to_table("observations", rows), input_dir / "ten-weeks.parquet"
    )
    job = WeeklySummary(
        observation_stream(spark, str(input_dir)), str(tmp_path / "state")
    )

    query = job.start(availableNow=True)
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert query.lastProgress.numInputRows == 70
    assert (
        state_operator.customMetrics["rocksdbGetCount"]
        == state_operator.numRowsUpdated
        == 10
    )


def test_weekly_state_is_preserved_when_row_count_tracking_is_toggled(spark, tmp_path):
    tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    # Synthetic rows with null or malformed keys.
    invalid_rows = [
        reading(None, "A", 9),
        reading("junk", "A", 9),
        reading("2021-01-04", None, 9),
    ]
    rows = [
        *[reading("2021-01-05", "A", 3, 1, obs_id=1)] * 2,
        reading("2021-01-06", "", NAN),
    ]
    feeder = StreamFeeder(spark, tmp_path, WeeklySummary)

    with default_settings(spark, tracking_conf):
        feeder.deliver(*rows)
    feeder.deliver(*rows, *invalid_rows)
    feeder.deliver()
    with default_settings(spark, tracking_conf):
        weekly_df = feeder.deliver(*rows)

    assert_rows(
        weekly_df,
        ("A", date(2021, 1, 4), 6, 3, 3, 3, 6),
        ("", date(2021, 1, 4), 3, None, None, None, None),
    )


def test_latest_conditions_update_only_on_newer_finite_values(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LatestConditions)
    feeder.deliver(reading("2020-06", "A", 1, 1))
    feeder.deliver(
        reading("2020", "A", 2, 2),
        reading("2021", "A", NAN, 3),
        reading("2044", "A", 4),
    )
    latest_df = feeder.repeat_last_batch().select("measure", "reading")
    assert_rows(latest_df, ("temperature", 1), ("rainfall", 3))


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path):
    cities_df = table(spark, "cities", ("A", 5, None))
    feeder = StreamFeeder(spark, tmp_path, partial(BaselineAlerts, cities=cities_df))
    feeder.deliver(reading("2021-12-31", "A", 34), reading("2021-12-31", "A", 34.5))
    feeder.deliver(reading("2021-12-31", "A", 15), reading("2021-12-31", "a", 99))
    assert_rows(
        feeder.repeat_last_batch().select("baseline", "residual"), (25, 9.5), (25, -10)
    )


@pytest.mark.parametrize("count", [3, 4, 20])
def test_archived_files_land_in_three_batches_in_arrival_order(spark, tmp_path, count):
    landed_at = {f"{i}.csv": ARRIVAL - timedelta(i // 5) for i in range(count)}
    files_df = table(
        spark, "raw_files", *((name, ts, "") for name, ts in landed_at.items())
    )
    expected_order = sorted(landed_at, key=lambda name: (landed_at[name], name))

    listings = [set(os.listdir(tmp_path)) for _ in land_files(files_df, str(tmp_path))]

    assert set() < listings[0] < listings[1] < listings[2] == set(landed_at)
    assert all(names == set(expected_order[: len(names)]) for names in listings)


def test_rows_with_same_arrival_time_split_into_three_batches(spark):
    observations_df = archives.observations(spark, [reading("2020", "A")] * 30)
    batch_sizes = [batch_df.count() for batch_df in split_by_arrival(observations_df)]
    assert sum(batch_sizes) == 30
    assert len(batch_sizes) == 3 and min(batch_sizes) > 0
