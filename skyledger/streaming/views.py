"""Streaming jobs that maintain materialized views of the observations.

None of them sets a watermark: rows can arrive months late, and a single far-future date would
close every window at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    every,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from skyledger import storage
from skyledger.functions.dates import month_number, week_start
from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.daily import DAY_KEYS, aggregate_daily
from skyledger.operators.lookup import Lookup
from skyledger.operators.reshape import unpivot_measures
from skyledger.partitioning import CityWeekPartitioner
from skyledger.schema import MEASURES
from skyledger.session import batched_listing
from skyledger.sinks.indexed_table import (
    MAX_PARTITIONS,
    PARTITION_COLUMN,
    bounded_partition_id,
)
from skyledger.sinks.merge_table import LayeredTable, MergeTable
from skyledger.streaming.job import STATE_SETTINGS, StreamJob


class WeeklySummary(StreamJob):
    """Aggregate by city and week (Monday to Sunday). Late rows update their event-time week."""

    output_mode = "update"

    # Tracking the row count costs an extra RocksDB lookup before each write, and another for each
    # change replayed on restart. The count is only used in progress reports.
    state_settings = STATE_SETTINGS | {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def __init__(self, observations: DataFrame, folder: str) -> None:
        temperature = finite_or_null("temperature")
        weekly_df = (
            filter_valid_readings(observations)
            .groupBy("city", week_start("obs_day").alias("week_start"))
            .agg(
                count("*").alias("kept_rows"),
                F.min(temperature).alias("min_temperature"),
                F.max(temperature).alias("max_temperature"),
                avg(temperature).alias("avg_temperature"),
                F.sum(finite_or_null("rainfall")).alias("total_rainfall"),
            )
        )
        super().__init__(weekly_df, folder)
        month = month_number("week_start")
        keys = ("city", "week_start")
        self._weeks = LayeredTable(
            self.spark, f"{folder}/weeks", weekly_df.schema, month, keys, self._fullest
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            self._weeks.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._weeks.read()

    @staticmethod
    def _fullest(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the latest version per key. ``kept_rows`` only grows, so the highest is latest."""
        window = Window.partitionBy(*keys).orderBy(desc("kept_rows"))
        ranked_df = weekly_df.withColumn("place", row_number().over(window))
        return ranked_df.filter(col("place") == 1).drop("place")


class LatestConditions(StreamJob):
    """Track the latest finite value of each measure per city. The state is one row per city.

    Rows dated after their arrival are ignored; otherwise, one wrong year would mask later updates.
    """

    output_mode = "update"

    def __init__(self, observations: DataFrame, folder: str) -> None:
        sort_keys = ("obs_day", "arrived_at", "obs_id")
        latest_exprs = [
            F.max(
                when(is_finite(name), struct(*sort_keys, col(name).alias("reading")))
            ).alias(name)
            for name in MEASURES
        ]
        latest_df = (
            filter_valid_readings(observations)
            .filter(col("obs_day") <= to_date("arrived_at"))
            .groupBy("city")
            .agg(*latest_exprs)
        )
        unpivoted_df = unpivot_measures(
            latest_df, ["city"], {name: col(name) for name in MEASURES}, "newest"
        )
        super().__init__(
            unpivoted_df.select("city", "measure", "newest.*").drop("arrived_at"),
            folder,
        )
        self._values = MergeTable(self.spark, f"{folder}/values", self.stream.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._values.upsert(batch_df, ["city", "measure"])

    def read(self) -> DataFrame:
        return self._values.read()


class DistinctReadings(StreamJob):
    """Append each distinct reading exactly once, no matter how late its duplicates arrive.

    Stateful deduplication would keep a second copy of the table in the state store. Instead, the
    table is partitioned by month, and each batch is deduplicated against the stored readings with
    the same city and day. Retries are idempotent: they append only rows that are still missing.
    """

    def __init__(self, observations: DataFrame, folder: str) -> None:
        super().__init__(
            filter_valid_readings(observations).select(*DAY_KEYS, *MEASURES), folder
        )
        self._month = bounded_partition_id(month_number("obs_day"))
        self._path = f"{folder}/readings"
        storage.make_folder(self.spark, self._path)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partitioner = CityWeekPartitioner(batch_df)
        existing_df = self.stored_for(batch_df, partitioner).withColumn(
            "is_new", lit(False)
        )
        # The same groupBy also deduplicates within the batch, and matches null and NaN values.
        new_df = (
            partitioner.gather(
                existing_df.unionByName(batch_df.withColumn("is_new", lit(True)))
            )
            .groupBy("obs_week", *batch_df.columns)
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
            .select(*batch_df.columns, self._month.alias(PARTITION_COLUMN))
        )
        new_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(self._path, mode="append")

    def stored_for(
        self, batch_df: DataFrame, partitioner: CityWeekPartitioner | None = None
    ) -> DataFrame:
        """Return stored readings for the batch's (city, day) keys, pruning other month partitions.

        Keys whose month has no partition yet cannot match, so they are excluded from the lookup.
        Pass ``partitioner`` to reuse its size statistics instead of counting the batch again.
        """
        stored_months = self._stored_months()
        if not stored_months:
            return self._read()
        candidates_df = batch_df.filter(self._month.isin(stored_months))
        day_lookup = Lookup(
            aggregate_daily(candidates_df, partitioner, count=count("*")),
            DAY_KEYS,
            weight="count",
        )
        partition_ids = day_lookup.table.agg(collect_set(self._month)).first()[0]
        paths = (
            f"{self._path}/{PARTITION_COLUMN}={partition_id}"
            for partition_id in partition_ids
        )
        return day_lookup.attach(self._read(*paths), "left_semi")

    def read(self) -> DataFrame:
        return self._read(self._path)

    def _stored_months(self) -> list[int]:
        names = set(storage.list_names(self.spark, self._path))
        return [
            partition_id
            for partition_id in range(MAX_PARTITIONS)
            if f"{PARTITION_COLUMN}={partition_id}" in names
        ]

    def _read(self, *paths: str) -> DataFrame:
        with batched_listing(self.spark):
            stored_df = storage.read_parquet(self.spark, self.stream.schema, *paths)
        return stored_df.select(*self.stream.columns)
