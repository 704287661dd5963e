"""Replay archived deliveries in arrival order.

This rebuilds a streaming job's tables from the archive, using the same checkpoint and restart
cycle as in daily operation.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
)

from skyledger import storage
from skyledger.functions import draws
from skyledger.functions.dates import timestamp_ntz_lit
from skyledger.schema import DEFAULT_SEED
from skyledger.sources.file_archive import unpack_files
from skyledger.sources.file_stream import observation_stream
from skyledger.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3

JobFactory = Callable[[DataFrame, str], StreamJob]


def split_by_arrival(
    observations: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split observations into deliveries of roughly equal size, ordered by arrival date."""
    delivery_index = _delivery_by_arrival(observations, num_deliveries)
    return [
        observations.filter(delivery_index == index) for index in range(num_deliveries)
    ]


def land_observations(
    observations: DataFrame, landing_dir: str, num_deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[int]:
    """Write each delivery to ``landing_dir`` as Parquet and yield its index.

    Each delivery is staged in a folder that streams ignore, then renamed into place. Deliveries
    are written in separate passes, since a task that wrote them all would sort its input first.
    """
    for index, delivery_df in enumerate(split_by_arrival(observations, num_deliveries)):
        staging_path = f"{landing_dir}/_waiting/delivery-{index}"
        delivery_df.write.parquet(staging_path)
        storage.rename(
            observations.sparkSession, staging_path, f"{landing_dir}/delivery-{index}"
        )
        yield index


def land_files(
    files_df: DataFrame, landing_dir: str, num_deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[int]:
    """Unpack archived files into ``landing_dir``, oldest first, and yield each delivery's index."""
    delivery_index = _delivery_by_landing(files_df, num_deliveries)
    for index in range(num_deliveries):
        unpack_files(files_df.filter(delivery_index == index), landing_dir)
        yield index


def replay_observations(
    observations: DataFrame, folder: str, job_factory: JobFactory
) -> DataFrame:
    """Replay the archive through ``job_factory(stream, folder)`` and return the job's output.

    The query stops after each delivery and restarts from its checkpoint for the next.
    """
    landing_dir = f"{folder}/inbox"
    storage.make_folder(observations.sparkSession, landing_dir)
    job = job_factory(
        observation_stream(observations.sparkSession, landing_dir), f"{folder}/job"
    )
    for _ in land_observations(observations, landing_dir):
        job.catch_up()
    return job.read()


def _delivery_by_landing(files_df: DataFrame, num_deliveries: int) -> Column:
    """Assign deliveries by modification time, breaking ties by name to avoid empty deliveries."""
    sort_keys = ("modified_at", "file_name")
    partitioned_df = files_df.select(*sort_keys).repartitionByRange(
        num_deliveries, *sort_keys
    )
    min_keys_df = partitioned_df.groupBy(spark_partition_id()).agg(
        F.min(struct(*sort_keys)).alias("first")
    )
    lower_bounds = [
        struct(timestamp_ntz_lit(modified_at), lit(name))
        for modified_at, name in min_keys_df.select("first.*").collect()
    ]
    return sum(
        ((struct(*sort_keys) >= bound).cast("int") for bound in lower_bounds), lit(-1)
    )


def _delivery_by_arrival(observations: DataFrame, num_deliveries: int) -> Column:
    """Assign deliveries by arrival date, with hash-based jitter so skewed days are also split."""
    jitter = draws.uniform(draws.row_seed(DEFAULT_SEED, "obs_id"), "delivery")
    arrival_key = unix_date(to_date("arrived_at")) + jitter
    probabilities = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    upper_bounds = (
        observations.agg(percentile_approx(arrival_key, probabilities, 100)).first()[0]
        or []
    )
    return sum(
        ((arrival_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
