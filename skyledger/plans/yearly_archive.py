"""Parquet archive of all raw observations, partitioned by year."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.functions.dates import parse_day
from skyledger.session import batched_listing, run_concurrently
from skyledger.sinks.indexed_table import (
    PARTITION_COLUMN,
    Index,
    IndexedTable,
    group_folders_by_partition,
    part_of,
)
from skyledger.sources.tables import TABLE_SCHEMAS

DEFAULT_FILE_BYTES = 256 << 20

_SCHEMA = TABLE_SCHEMAS["observations"].replace(", ", ", archive_year int, ", 1)
_UNDATED = "undated"
_APPENDED, _COMPACTED = 0, 1


class YearlyArchive(IndexedTable):
    """Observations partitioned by ``archive_year``, the observation year or null without a valid date.

    Late-arriving rows cause each batch to write small files to many partitions, which
    :meth:`compact` merges.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, StructType.fromDDL(_SCHEMA))

    def append(self, observations: DataFrame) -> None:
        """Append a batch atomically. Large partitions are written by multiple tasks."""
        version = self.version
        df = observations.withColumn("archive_year", year(parse_day(col("obs_date"))))
        partitioned_df = df.withColumn(PARTITION_COLUMN, _partition_key()).hint(
            "rebalance", PARTITION_COLUMN
        )
        new_entries = dict.fromkeys(self._write(partitioned_df, version + 1), _APPENDED)
        self._publish(self._index(version) | new_entries, version + 1)

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> int:
        """Compact each year's small files into files of about ``target_file_bytes``.

        No shuffle is needed: each task reads only the small files that make up its output file.

        Returns the number of partitions rewritten, which is 0 on a repeated call. Row contents are
        unchanged, and an interrupted compaction leaves the archive intact.
        """
        version = self.version
        index = self._index(version)
        compaction_groups = [
            folder_sizes
            for folders in group_folders_by_partition(index).values()
            if (folder_sizes := self._worth_merging(folders, index, target_file_bytes))
        ]
        if not compaction_groups:
            return 0

        def compact_partition(folder_sizes: dict[str, int]) -> list[str]:
            num_files = max(1, round(sum(folder_sizes.values()) / target_file_bytes))
            df = self._read(folder_sizes).coalesce(num_files)
            return self._write_part(df, part_of(next(iter(folder_sizes))), version + 1)

        with batched_listing(self.spark):
            new_folders = chain.from_iterable(
                run_concurrently(self.spark, compact_partition, compaction_groups)
            )
        for folder in chain.from_iterable(compaction_groups):
            del index[folder]
        self._publish(
            index | dict.fromkeys(new_folders, _COMPACTED), version + 1, kept_versions=1
        )
        return len(compaction_groups)

    def _worth_merging(
        self, folders: list[str], index: Index, target_file_bytes: int
    ) -> dict[str, int]:
        """Return the byte size of each folder whose files average under half the target size.

        The result is empty if the partition would not benefit from compaction.
        """
        folder_sizes, small_file_count = {}, 0
        for folder in folders:
            num_files, size_bytes = storage.folder_size(
                self.spark, f"{self.path}/{folder}"
            )
            if size_bytes < num_files * target_file_bytes / 2:
                folder_sizes[folder] = size_bytes
                # Compacted files can come out undersized, which should not trigger another compaction.
                is_fully_compacted = (
                    index[folder] == _COMPACTED and size_bytes >= target_file_bytes / 2
                )
                small_file_count += 1 if is_fully_compacted else num_files
        return folder_sizes if small_file_count > 1 else {}


def _partition_key() -> Column:
    return coalesce(col("archive_year").cast("string"), lit(_UNDATED))
