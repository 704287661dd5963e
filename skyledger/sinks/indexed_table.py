"""Parquet tables with atomic commits through a versioned index.

Overwriting a directory in place would lose data if the job failed between the delete and the write.
Instead, each commit writes one new directory per partition and then publishes a small versioned
index of the active directories. Until then, readers and retries see the previous version.
"""

import json
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.session import batched_listing

PARTITION_COLUMN = "part"

# Caps the number of partitions regardless of the data's cardinality.
MAX_PARTITIONS = 4096

# A DataFrame read from the table stays valid until this many newer versions are committed.
RETAINED_VERSIONS = 3

# Maps a version's directories, oldest first, to an integer whose meaning the subclass defines.
Index = dict[str, int]


class IndexedTable:
    """Base class for an indexed table stored at ``path``. Supports one writer at a time.

    A job deletes the directories it wrote once no retained version references them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known_version = 0
        self._written: dict[storage.ManagedFolder, set[str]] = {}

    @property
    def version(self) -> int:
        """The latest version committed by any job."""
        while storage.exists(self.spark, self._index_file(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._read(self._index(self.version))

    def superseded_folders(self) -> list[str]:
        """List directories not in the latest version, for a retention job run between writes."""
        index = self._index(self.version)
        names = storage.list_names(self.spark, self.path)
        folders = (folder for name in names for folder in self._folders_in(name))
        return [f"{self.path}/{folder}" for folder in folders if folder not in index]

    def _index(self, version: int) -> Index:
        if version <= 0:
            return {}
        return json.loads(storage.read_text(self.spark, self._index_file(version)))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        with batched_listing(self.spark):
            return storage.read_parquet(self.spark, self.schema, *paths)

    def _write(self, df: DataFrame, version: int) -> list[str]:
        """Write rows partitioned by ``PARTITION_COLUMN`` and return the new directories."""
        version_dir = storage.ManagedFolder(self.spark, self.path, f"v{version}")
        df.select(*self.schema.names, PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(version_dir.path)
        return self._record(version_dir)

    def _write_part(self, df: DataFrame, partition: str, version: int) -> list[str]:
        """Write a single partition like :meth:`_write`, avoiding the sort by partition column."""
        version_dir = storage.ManagedFolder(self.spark, self.path, f"v{version}")
        writer = df.select(*self.schema.names).write
        # A _SUCCESS marker would be counted as one of the partition's files.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(f"{version_dir.path}/{partition}")
        return self._record(version_dir)

    def _record(self, version_dir: storage.ManagedFolder) -> list[str]:
        folders = self._folders_in(version_dir.name)
        self._written[version_dir] = set(folders)
        return folders

    def _publish(
        self, index: Index, version: int, kept_versions: int = RETAINED_VERSIONS
    ) -> None:
        storage.publish_text(self.spark, self._index_file(version), json.dumps(index))
        retained = set(index).union(
            *(self._index(version - age) for age in range(1, kept_versions))
        )
        for version_dir, folders in list(self._written.items()):
            if folders.isdisjoint(retained):
                version_dir.remove()
                del self._written[version_dir]
                continue
            for folder in folders - retained:
                version_dir.remove(part_of(folder))
            folders &= retained

    def _index_file(self, version: int) -> str:
        return f"{self.path}/_index/{version}.json"

    def _folders_in(self, name: str) -> list[str]:
        entries = storage.list_names(self.spark, f"{self.path}/{name}")
        return [
            f"{name}/{entry}"
            for entry in entries
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]


def bounded_partition_id(value: Column) -> Column:
    """Map an integer to a partition ID below ``MAX_PARTITIONS``. Distant values may collide."""
    return pmod(value, lit(MAX_PARTITIONS))


def part_of(folder: str) -> str:
    """Return a directory's partition name, such as ``part=2020``."""
    return folder.rpartition("/")[2]


def group_folders_by_partition(folders: Iterable[str]) -> defaultdict[str, list[str]]:
    """Group directories by partition name, preserving their order."""
    grouped = defaultdict(list)
    for folder in folders:
        grouped[part_of(folder)].append(folder)
    return grouped
