"""Parquet tables that support upserts, using either copy-on-write or merge-on-read."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, map_from_arrays, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.partitioning import task_count
from skyledger.sinks.indexed_table import (
    PARTITION_COLUMN,
    IndexedTable,
    bounded_partition_id,
    group_folders_by_partition,
    part_of,
)

# Minimum target rows per task, to avoid tiny tasks and small files.
MIN_TASK_ROWS = 20_000


class MergeTable(IndexedTable):
    """A copy-on-write table partitioned by the integer expression ``part``.

    Choose an expression that limits each batch to a few partitions, such as the year of a reading.
    It must never be null, and must map rows with the same key to the same partition. Without one,
    every merge rewrites the whole table. Partitions can be any size, since large ones are written
    by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._part = lit(0) if part is None else bounded_partition_id(part)
        self._balance_by = () if part is None else (PARTITION_COLUMN,)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(their current rows, changes_df)``.

        ``changes_df`` is evaluated twice, the first time only to find those partitions.
        """
        partition_ids = changes_df.agg(collect_set(self._part)).first()[0]
        if not partition_ids:
            return
        version = self.version
        index = self._index(version)
        affected_partitions = {
            f"{PARTITION_COLUMN}={partition_id}" for partition_id in partition_ids
        }
        unchanged_folders = [
            folder for folder in index if part_of(folder) not in affected_partitions
        ]
        new_folders = self._write_parts(
            merge_fn(self._read(index.keys() - unchanged_folders), changes_df),
            version + 1,
        )
        if not affected_partitions.issuperset(map(part_of, new_folders)):
            raise ValueError(
                "A merge gave rows for parts that its changes do not touch"
            )
        self._publish(dict.fromkeys(unchanged_folders + new_folders, 0), version + 1)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Insert or replace rows by key. A change for which ``keep`` is false deletes its key.

        ``changes_df`` must have one row per key. It is cached, so it is safe to pass a micro-batch
        from a stateful stream.
        """

        def apply_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            upserts_df = source_df if keep is None else source_df.filter(keep)
            unchanged_df = target_df.join(source_df, list(keys), "left_anti")
            return unchanged_df.unionByName(upserts_df.select(*self.schema.names))

        with storage.cached(changes_df):
            self.merge(changes_df, apply_changes)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self.version + 1
        self._publish(dict.fromkeys(self._write_parts(df, version), 0), version)

    def _write_parts(self, df: DataFrame, version: int) -> list[str]:
        output_df = df.select(*self.schema.names, self._part.alias(PARTITION_COLUMN))
        return self._write(output_df.hint("rebalance", *self._balance_by), version)


class LayeredTable(IndexedTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch adds a layer to every partition it has rows for. Older layers are compacted into it
    only while they are at most twice its size (Bentley and Saxe, 1980). Both the number of layers
    per partition and the number of rewrites per row are therefore logarithmic.

    ``deduplicate(df, keys)`` must select one row per key based only on row values, which makes
    upserts idempotent and order-independent. Rows with equal ``keys`` must share a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._part = bounded_partition_id(part)
        self._keys = keys
        self._winners = deduplicate

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch. It is evaluated twice, first only to count its rows per partition."""
        counts = batch_df.groupBy(self._part).count().collect()
        partition_sizes = {
            f"{PARTITION_COLUMN}={partition_id}": count
            for partition_id, count in counts
        }
        if not partition_sizes:
            return
        version = self.version
        index = self._index(version)
        layers_to_compact = []
        for partition, layers in group_folders_by_partition(index).items():
            while layers and index[layers[-1]] <= 2 * partition_sizes.get(partition, 0):
                layers_to_compact.append(layers.pop())
                partition_sizes[partition] += index.pop(layers_to_compact[-1])
        combined_df = self._read(layers_to_compact).unionByName(
            batch_df.select(*self.schema.names)
        )
        deduped_df = self._reduce(combined_df, partition_sizes)
        new_layers = {
            folder: partition_sizes[part_of(folder)]
            for folder in self._write(deduped_df, version + 1)
        }
        self._publish(index | new_layers, version + 1)

    def read(self) -> DataFrame:
        """Read the latest version, deduplicated by key. Single-layer partitions need no shuffle."""
        index = self._index(self.version)
        partitions = group_folders_by_partition(index)
        compacted_layers = [
            layers[0] for layers in partitions.values() if len(layers) == 1
        ]
        partition_sizes = {
            name: sum(map(index.get, partitions[name]))
            for name in partitions
            if len(partitions[name]) > 1
        }
        if not partition_sizes:
            return self._read(compacted_layers)
        deduped_df = self._reduce(
            self._read(index.keys() - compacted_layers), partition_sizes
        )
        return self._read(compacted_layers).unionByName(
            deduped_df.drop(PARTITION_COLUMN)
        )

    def _reduce(self, df: DataFrame, partition_sizes: Mapping[str, int]) -> DataFrame:
        """Deduplicate by key and add ``PARTITION_COLUMN``. The write reuses the same shuffle.

        Partitions get consecutive row ranges based on ``partition_sizes``, and the total range is
        split evenly across tasks. Small partitions share a task, while the keys of a large one are
        hashed across several.
        """
        *offsets, total_rows = accumulate(partition_sizes.values(), initial=0)
        rows_per_task = max(
            math.ceil(total_rows / task_count(self.spark, total_rows)), MIN_TASK_ROWS
        )
        partition_ids = lit(
            [int(name.removeprefix(f"{PARTITION_COLUMN}=")) for name in partition_sizes]
        )
        offset = map_from_arrays(partition_ids, lit(offsets))[col(PARTITION_COLUMN)]
        size = map_from_arrays(partition_ids, lit(list(partition_sizes.values())))[
            col(PARTITION_COLUMN)
        ]
        task_id = ((offset + pmod(xxhash64(*self._keys), size)) / rows_per_task).cast(
            "int"
        )
        repartitioned_df = (
            df.withColumn(PARTITION_COLUMN, self._part)
            .withColumn("_task", task_id)
            .repartitionById(math.ceil(total_rows / rows_per_task), "_task")
        )
        return self._winners(
            repartitioned_df, (PARTITION_COLUMN, "_task", *self._keys)
        ).drop("_task")
