"""Many-to-one joins that handle key skew and lookup tables of any size."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from skyledger.functions.numbers import total
from skyledger.partitioning import repartition_by_keys
from skyledger.session import shuffle_partitions
from skyledger.storage import materialize

# Broadcast threshold used when the session does not set one. Spark's own default is lower because
# it applies to estimates from compressed files, whereas this one applies to measured row sizes.
DEFAULT_BROADCAST_LIMIT = "64m"

_WORD_BYTES = 8


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins to large inputs.

    It is broadcast only if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled, and each hot key (one with more rows than the average
    partition) is salted across as many partitions as it needs.

    ``weight`` optionally names a column of the table holding each key's row count in the large
    input. This avoids an extra pass to detect hot keys.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        observation = Observation()
        observed = table.observe(observation, total(_row_bytes(table)).alias("bytes"))
        self.table = materialize(observed, "lookup")
        self.keys = list(keys)
        self.weight = weight
        self.is_empty = observation.get["bytes"] == 0
        self.is_small = observation.get["bytes"] <= _broadcast_limit(table.sparkSession)

    def attach(
        self, df: DataFrame, how: str = "left", needed: Column | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``.

        In a left join, rows where the non-null condition ``needed`` is false may be returned
        unmatched, which lets them bypass the shuffle.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        if needed is None:
            return self._salted_join(df, how)
        joined = self._salted_join(df.filter(needed), how)
        return joined.unionByName(df.filter(~needed), allowMissingColumns=True)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        key_counts = self._key_counts(df)
        row_count = key_counts.agg(total("count")).first()[0]
        hot_keys = broadcast(self._hot_keys(key_counts, row_count))
        num_salts = coalesce("_ways", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(hot_keys, self.keys, "left")
                .withColumn("_salt", salt)
                .drop("_ways")
            )

        # Salting by partition ID spreads even identical rows and is stable across task retries.
        salted = add_salt(df, spark_partition_id() % num_salts)
        replicated = add_salt(self.table, explode(sequence(lit(0), num_salts - 1)))
        join_keys = [*self.keys, "_salt"]
        # Weights exclude unmatched rows, so tasks can only be sized from an actual row count.
        if not self.weight:
            salted, replicated = (
                repartition_by_keys(side, join_keys, row_count)
                for side in (salted, replicated)
            )
        return salted.join(replicated.hint("merge"), join_keys, how).drop("_salt")

    def _key_counts(self, df: DataFrame) -> DataFrame:
        if self.weight:
            return self.table.select(*self.keys, col(self.weight).alias("count"))
        return materialize(df.groupBy(*self.keys).count(), "key-counts")

    def _hot_keys(self, key_counts: DataFrame, row_count: int) -> DataFrame:
        """Return the keys with more rows than the average partition, and their salt counts.

        There are always fewer such keys than shuffle partitions.
        """
        partition_size = max(
            row_count / shuffle_partitions(key_counts.sparkSession), 1.0
        )
        num_salts = ceil(col("count") / partition_size).cast("int")
        return key_counts.filter(col("count") > partition_size).select(
            *self.keys, num_salts.alias("_ways")
        )


def _row_bytes(table: DataFrame) -> Column:
    """Estimate in-memory row size: a word per column, a null bitmap word and variable-size data."""
    size = lit(_WORD_BYTES * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, (BooleanType, DateType, NumericType)):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
