"""Contiguous shards of roughly equal size, computed from global prefix sums of row byte sizes."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from skyledger.functions.numbers import total
from skyledger.llm.expressions import complex_lit, count_at_most, text_or_empty
from skyledger.llm.ranges import with_prefix_sums
from skyledger.storage import materialize

DEFAULT_SHARDS = 8
DEFAULT_SLACK = 0.02


def add_size_and_group(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus one for a separator) and ``group`` (its hash).

    Identical texts share a group, and null text is treated as empty. Hashing spreads every source
    evenly across shards, regardless of how ids were assigned. Existing columns with either name
    are overwritten.
    """
    size = octet_length(text_or_empty()).cast("bigint") + 1
    return docs.withColumns({"size": size, "group": xxhash64(text_or_empty())})


def assign_shards(
    df: DataFrame, num_shards: int = DEFAULT_SHARDS, slack: float = DEFAULT_SLACK
) -> DataFrame:
    """Add ``shard`` and ``slot`` (0-based index within the shard) to rows with a positive ``size``.

    Rows are ordered by ``group`` and ``doc_id`` and split into equal shares of the total size. Each
    split point snaps to the nearest group boundary if that is within ``slack`` times the shard
    size, and otherwise to the nearest row boundary. Groups are therefore split only when large
    enough to unbalance the shards. Using the id as the group yields contiguous id ranges.

    Null ids sort first within their group, and duplicate rows each get a slot. Rows are never
    split, so few or very large rows can leave a shard empty. Other columns pass through, except
    those named ``shard`` or ``slot``. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    packed_df = df.select("group", "doc_id", "size", struct("*").alias("row"))
    amounts = {"offset": col("size"), "position": lit(1)}
    offsets_df = materialize(
        with_prefix_sums(packed_df, ["group", "doc_id", "size"], amounts), "offsets"
    )
    starts = complex_lit(
        _shard_start_positions(offsets_df, num_shards, slack), "array<bigint>"
    )
    shard = count_at_most(starts, num_shards, col("position")) - 1
    slot = col("position") - starts[shard]
    row = col("row").withField("shard", shard).withField("slot", slot)
    return offsets_df.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, num_shards: int = DEFAULT_SHARDS) -> None:
    """Write documents to a new Parquet table partitioned by shard, with many tasks per shard."""
    sharded_df = assign_shards(add_size_and_group(docs), num_shards).drop("group")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_start_positions(
    offsets_df: DataFrame, num_shards: int, slack: float
) -> list[int]:
    """Return each shard's first row position. Only one row per split is broadcast or collected."""
    size = offsets_df.agg(total("size")).first()[0]
    targets = complex_lit(
        [size * i // num_shards for i in range(1, num_shards)], "array<bigint>"
    )
    start = col("offset")
    end = col("offset") + col("size")
    start_idx, end_idx = (
        count_at_most(targets, num_shards - 1, b - 1) for b in (start, end)
    )
    lower_bound = struct(start.alias("offset"), col("position"))
    upper_bound = struct(end.alias("offset"), (col("position") + 1).alias("position"))

    split_rows = offsets_df.select(
        col("group").alias("cut_group"),
        array(lower_bound, upper_bound).alias("row_ends"),
        explode(F.slice(targets, start_idx + 1, end_idx - start_idx)).alias("target"),
    )
    join_condition = col("group").eqNullSafe(col("cut_group"))
    splits_df = (
        offsets_df.join(broadcast(split_rows), join_condition, "left_semi")
        .groupBy("group")
        .agg(array(F.min(lower_bound), F.max(upper_bound)).alias("group_ends"))
        .join(broadcast(split_rows), join_condition)
        .select("target", "row_ends", "group_ends")
    )
    positions = []
    for target, row_bounds, group_bounds in sorted(splits_df.collect()):
        nearby = [
            b
            for b in group_bounds
            if abs(b.offset - target) <= slack * size / num_shards
        ]
        positions.append(
            min(nearby or row_bounds, key=lambda b: abs(b.offset - target)).position
        )
    return list(accumulate(positions, max, initial=0))
