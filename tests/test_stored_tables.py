"""Tests for table upserts and deletes, including recovery from mid-job failures."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.plans.latest_readings import LatestReadings
from skyledger.plans.stored_summary import StoredSummary
from skyledger.session import create_small_df
from skyledger.sinks.merge_table import MergeTable
from tests.archives import ARRIVAL, NAN, days, observations, reading, table
from tests.compare import assert_rows
from tests.faults import stopped_at

SCHEMA = "year int, key string, value int"


@pytest.fixture
def merge_table(spark, tmp_path) -> MergeTable:
    target = MergeTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), col("year"))
    upsert(target, (2020, "a", 1), (2020, "b", 1), (2021, "a", 1))
    return target


def upsert(target: MergeTable, *rows: tuple) -> None:
    """Upsert rows into the target table, treating a null value as a delete for that key."""
    changes_df = create_small_df(target.spark, rows, SCHEMA)
    target.upsert(changes_df, ["year", "key"], keep=col("value").isNotNull())


def test_upsert_inserts_updates_and_deletes(merge_table):
    upsert(merge_table, (2020, "a", 2), (2021, "a", None), (-5, "c", 2))
    assert_rows(merge_table.read(), (2020, "a", 2), (2020, "b", 1), (-5, "c", 2))


def test_upsert_rewrites_only_affected_partitions(merge_table):
    files_before = set(merge_table.read().inputFiles())
    upsert(merge_table, (2021, "b", 2))
    (unchanged_file,) = files_before & set(merge_table.read().inputFiles())
    (superseded_dir,) = merge_table.superseded_folders()
    assert "part=2020" in unchanged_file
    assert superseded_dir.endswith("part=2021")


def test_interrupted_merge_leaves_table_unchanged(merge_table):
    with stopped_at(storage, "rename"):
        upsert(merge_table, (2020, "a", 2))
    assert_rows(merge_table.read(), (2020, "a", 1), (2020, "b", 1), (2021, "a", 1))
    upsert(merge_table, (2020, "a", 2))
    assert_rows(merge_table.read(), (2020, "a", 2), (2020, "b", 1), (2021, "a", 1))


def test_merge_cannot_overwrite_unread_partition(spark, merge_table):
    changes_df = create_small_df(spark, [(2020, "a", 2)], SCHEMA)
    with pytest.raises(ValueError, match="do not touch"):
        merge_table.merge(
            changes_df, lambda _, source_df: source_df.withColumn("year", lit(2021))
        )
    assert merge_table.version == 1


def test_concurrent_merge_fails_when_it_commits_second(spark, merge_table):
    def merge_with_concurrent_commit(target_df, source_df):
        upsert(merge_table, (2021, "a", 3))
        return source_df

    with pytest.raises(FileExistsError):
        merge_table.merge(
            create_small_df(spark, [(2020, "a", 2)], SCHEMA),
            merge_with_concurrent_commit,
        )
    assert_rows(merge_table.read(), (2020, "a", 1), (2020, "b", 1), (2021, "a", 3))


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_merge_keeps_entire_latest_row_regardless_of_batch_order(
    spark, tmp_path, order
):
    batches = [
        [
            reading("2020-01-01", "A", 1, 1, obs_id=9),
            reading("2020-01-02", "A", 1, 1, obs_id=4),
        ],
        [
            reading(
                "2020-1-1", "A", None, NAN, obs_id=2, arrived_at=datetime(2025, 2, 1)
            ),
            reading("2020-1-2", "A", 2, 2, obs_id=3),
        ],
    ]
    for batch_index in order:
        LatestReadings(spark, str(tmp_path)).merge(
            observations(spark, batches[batch_index])
        )
    latest_df = LatestReadings(spark, str(tmp_path)).read()
    assert_rows(
        latest_df.select("obs_id", "temperature", "rainfall"), (2, None, NAN), (4, 1, 1)
    )


def test_single_row_batch_rewrites_at_most_its_own_month(spark, tmp_path):
    target = LatestReadings(spark, str(tmp_path))
    target.merge(
        observations(
            spark, [reading(day, "A", 0) for day in days(date(2020, 1, 1), 366)]
        )
    )

    rows_written = []
    for obs_id, day in enumerate(days(date(2020, 2, 1), 8), start=1000):
        files_before = set(tmp_path.rglob("*.parquet"))
        target.merge(observations(spark, [reading(day, "A", 1, obs_id=obs_id)]))
        (new_file,) = set(tmp_path.rglob("*.parquet")) - files_before
        rows_written.append(pq.read_metadata(new_file).num_rows)

    assert rows_written == [1, 2, 3, 1, 5, 1, 2, 8]
    assert_rows(target.read().groupBy("temperature").count(), (0, 358), (1, 8))


def test_writer_removes_only_its_own_superseded_directories(
    spark, merge_table, tmp_path
):
    (preexisting_dir,) = tmp_path.glob("v1-*/part=2021")
    second_writer = MergeTable(spark, str(tmp_path), merge_table.schema, col("year"))
    for value in range(6):
        upsert(second_writer, (2021, "a", value))
    versions = sorted(path.parent.name[:2] for path in tmp_path.glob("*/part=2021"))
    assert versions == ["v1", "v5", "v6", "v7"]
    assert str(preexisting_dir) in second_writer.superseded_folders()


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_interrupted_refresh_can_be_retried_idempotently(
    spark, tmp_path, failing_commit
):
    initial_rows = [
        reading("2020-01", "A", 10, source_file="stays.csv"),
        reading("2020-01", "A", None, source_file="stays.csv"),
        reading("2020-02", "A", NAN, source_file="overwritten.csv"),
        reading("2019-01", "B", 5, source_file="deleted.csv"),
        reading("2019-01", "C", 7, source_file="stays.csv"),
    ]
    change_events = [
        (1, "overwritten.csv", ARRIVAL, False),
        (2, "deleted.csv", ARRIVAL, True),
    ]
    change_dfs = (
        table(spark, "file_changes", *change_events),
        table(spark, "reissued_rows", (1, "2021-03", "A", 30.0)),
    )
    summary = StoredSummary(spark, str(tmp_path))
    summary.build(observations(spark, initial_rows))

    with stopped_at(storage, "publish_text", failing_commit):
        summary.apply_changes(*change_dfs)
    for _ in range(2):
        summary.apply_changes(*change_dfs)
        assert_rows(
            summary.read().select("year", "month", "city", "avg_temperature"),
            (2019, 1, "C", 7),
            (2020, 1, "A", 15),
            (2021, 3, "A", 30),
        )
