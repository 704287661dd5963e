from collections import Counter
from pathlib import Path

import pytest

from skyledger import storage
from skyledger.plans.yearly_archive import YearlyArchive
from tests.archives import NAN, observations, reading
from tests.compare import assert_same_rows
from tests.faults import stopped_at


@pytest.fixture
def archive(spark, tmp_path) -> YearlyArchive:
    yearly_archive = YearlyArchive(spark, str(tmp_path))
    late_rows = [reading("2020-1-1", " A", NAN), reading("junk", None)]
    for batch in (late_rows, late_rows, [*late_rows, reading("2021", "A")]):
        yearly_archive.append(observations(spark, batch))
    return yearly_archive


def count_files_per_year(directory: Path) -> Counter:
    return Counter(file.parent.name for file in directory.rglob("*.parquet"))


def test_compaction_merges_small_files_and_preserves_rows(archive, tmp_path):
    before, (file_2021,) = archive.read().toArrow(), tmp_path.glob(
        "*/part=2021/*.parquet"
    )
    assert count_files_per_year(tmp_path) == {
        "part=2020": 3,
        "part=undated": 3,
        "part=2021": 1,
    }

    assert archive.compact() == 2

    assert_same_rows(archive.read().toArrow(), before)
    assert set(count_files_per_year(tmp_path).values()) == {1}
    assert file_2021.exists()
    assert archive.compact() == 0


def test_interrupted_compaction_can_be_retried_by_another_job(spark, archive, tmp_path):
    before = archive.read().toArrow()
    with stopped_at(storage, "publish_text"):
        archive.compact()
    assert_same_rows(archive.read().toArrow(), before)

    reopened_archive = YearlyArchive(spark, str(tmp_path))
    assert reopened_archive.compact() == 2
    assert_same_rows(reopened_archive.read().toArrow(), before)
    assert len(reopened_archive.read().inputFiles()) == 3
    # A job deletes only its own directories, so the first job's are just listed as superseded.
    assert len(reopened_archive.superseded_folders()) == 6 + 2


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    yearly_archive = YearlyArchive(spark, str(tmp_path))
    for batch_index in range(6):
        rows = [reading("2020", "A", (batch_index + 6 * i) / 7) for i in range(500)]
        yearly_archive.append(observations(spark, rows))
    target_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) // 2

    assert [
        yearly_archive.compact(target_bytes),
        yearly_archive.compact(target_bytes),
    ] == [1, 0]
    assert count_files_per_year(tmp_path) == {"part=2020": 2}
    assert yearly_archive.read().count() == 3000
