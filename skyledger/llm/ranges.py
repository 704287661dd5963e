"""Global ordering of a table of any size, using range partitioning on sampled splitters."""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    from_json,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from skyledger.llm.expressions import complex_lit, count_at_most, let
from skyledger.session import shuffle_partitions

# Each task gets several ranges from across the key space to reduce skew from varying row widths.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Splitters:
    """Ascending range boundaries. Each key is the inclusive lower bound of its range.

    The keys are literals, so partitioning is deterministic across task retries.
    ``sizes`` holds the number of sampled rows in each range.
    """

    keys: Column
    count: int
    sizes: Sequence[int]

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> "Splitters":
        """Compute splitters from a sample proportional to the number of shuffle partitions.

        The key must be of bounded width. The sample affects only how balanced the ranges are.
        """
        target_size = (
            shuffle_partitions(df.sparkSession) * RANGES_PER_TASK * SAMPLES_PER_RANGE
        )
        fraction = min(1.0, target_size / max(df.count(), 1))
        sample_df = df.sample(fraction, seed=0).select(key.alias("key"))
        sorted_keys = F.col("ascending")
        indices = F.col("places")
        keys_json, starts, sample_size = (
            sample_df.agg(sort_array(collect_list("key")).alias("ascending"))
            .withColumn("places", _range_boundaries(sorted_keys))
            .select(
                to_json(transform(indices, lambda i: sorted_keys[i])),
                indices,
                F.size(sorted_keys),
            )
            .first()
        )
        keys = from_json(lit(keys_json), ArrayType(sample_df.schema["key"].dataType))
        sizes = [end - start for start, end in pairwise([0, *starts, sample_size])]
        return cls(keys, len(starts), sizes)

    def range_of(self, key: Column) -> Column:
        """Return the key's range id, from 0 to ``count``."""
        return let(key, lambda value: count_at_most(self.keys, self.count, value))

    def task_of(self, range_id: Column, num_tasks: int) -> Column:
        """Return the task for a range. Ranges are assigned largest first to the least loaded task.

        A hot key cannot be split, so round-robin could give one task several large ranges.
        """
        load_heap = [(0, task) for task in range(num_tasks)]
        assignments = [0] * len(self.sizes)
        for i, size in sorted(enumerate(self.sizes), key=lambda entry: -entry[1]):
            load, assignments[i] = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, assignments[i]))
        return complex_lit(assignments, "array<int>")[range_id]


def repartition_by_range_id(df: DataFrame, column: str) -> DataFrame:
    """Repartition by the range id in ``column``, assigning ranges to partitions round-robin."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), F.col(column))


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    restart: str | None = None,
) -> DataFrame:
    """Add a named exclusive prefix sum column for each integer expression in ``amounts``.

    Sums are computed within each range and offset by the totals of the preceding ranges. They reset
    for each value of the non-null column ``restart``, which may span any number of ranges. Tied
    rows get consecutive positions. ``df`` is scanned several times, so it should be materialized.
    """
    group = F.col(restart) if restart else lit(0)
    sort_cols = [
        group,
        *(F.col(col) if isinstance(col, str) else col for col in order_by),
    ]
    sort_key = struct(*(col.alias(f"part{i}") for i, col in enumerate(sort_cols)))
    splitters = Splitters.sample(df, sort_key)
    ranged_df = df.withColumns(
        {"_group": group, "_range": splitters.range_of(sort_key)}
    )

    # Only the first group in a range can have rows in earlier ranges.
    is_first_group = (
        F.col("_group") == get(splitters.keys, F.col("_range") - 1)["part0"]
    )
    offsets = complex_lit(
        _collect_range_offsets(ranged_df, amounts), "array<array<bigint>>"
    )[F.col("_range")]
    preceding_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: coalesce(F.sum(amount).over(preceding_window), lit(0))
        + when(is_first_group, offsets[i]).otherwise(0)
        for i, (name, amount) in enumerate(amounts.items())
    }
    return (
        repartition_by_range_id(ranged_df, "_range")
        .withColumns(sums)
        .drop("_range", "_group")
    )


def _range_boundaries(sorted_keys: Column) -> Column:
    """Return the index of every ``SAMPLES_PER_RANGE``-th key, skipping duplicate boundaries."""

    def is_boundary(i: Column) -> Column:
        previous = get(sorted_keys, i - SAMPLES_PER_RANGE)
        return ((i + 1) % SAMPLES_PER_RANGE == 0) & ~sorted_keys[i].eqNullSafe(previous)

    return F.filter(transform(sorted_keys, lambda _, i: i), is_boundary)


def _collect_range_offsets(
    ranged_df: DataFrame, amounts: Mapping[str, Column]
) -> list[list[int]]:
    """Return the prefix sum offsets of each range's first group. Collects one row per range."""
    totals = array(*map(F.sum, amounts.values())).alias("totals")
    range_stats = (
        ranged_df.groupBy("_range", "_group")
        .agg(totals)
        .groupBy("_range")
        .agg(F.min("_group"), F.max("_group"), max_by("totals", "_group"))
    )
    zeros = [0] * len(amounts)
    offsets = {}
    current_group = None
    running_totals = zeros
    for range_id, first_group, last_group, last_totals in sorted(range_stats.collect()):
        offsets[range_id] = running_totals if first_group == current_group else zeros
        last_offsets = offsets[range_id] if first_group == last_group else zeros
        current_group = last_group
        running_totals = list(map(add, last_offsets, last_totals))
    return [
        offsets.get(range_id, zeros) for range_id in range(max(offsets, default=0) + 1)
    ]
