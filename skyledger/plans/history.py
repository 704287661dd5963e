"""Rebuild the snapshots of past daily runs from the archive."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from skyledger.functions.dates import timestamp_ntz_lit
from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.summary import (
    combine_partials,
    finalize_summary,
    monthly_partials,
)
from skyledger.session import run_concurrently
from skyledger.sinks.snapshots import ROWS_PER_FILE, target_file_count, write_snapshot
from skyledger.storage import cached


class Run(NamedTuple):
    """A daily run: the execution date of its snapshot, and its start time (the input cutoff)."""

    execution_date: date
    started_at: datetime


def list_runs(daily_runs: DataFrame) -> list[Run]:
    """Collect the runs, ordered by start time. Each is replayed as a separate Spark job."""
    rows = sorted(daily_runs.select("started_at", "run_id", "execution_date").collect())
    return [Run(row.execution_date, row.started_at) for row in rows]


def replay_runs(
    observations: DataFrame,
    runs: Sequence[Run],
    output_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Publish, for each run, the summary of the observations that had arrived by its start time.

    The archive is scanned once, into partials tagged with the first run that includes them. Runs
    for the same date are written sequentially, so the latest overwrites the earlier ones. Different
    dates are written concurrently.
    """
    if not runs:
        return
    cutoff_filters = [
        col("arrived_at") <= timestamp_ntz_lit(run.started_at) for run in runs
    ]
    first_run = coalesce(
        *(
            when(has_arrived, run_index)
            for run_index, has_arrived in enumerate(cutoff_filters)
        )
    )
    valid_df = filter_valid_readings(
        observations.filter(cutoff_filters[-1])
    ).withColumn("first_run", first_run)

    run_indices_by_date = defaultdict(list)
    for run_index, run in enumerate(runs):
        run_indices_by_date[run.execution_date].append(run_index)

    # Cache the partials partitioned by city so each run can combine and impute without a shuffle.
    with cached(
        monthly_partials(valid_df, "first_run").repartition("city")
    ) as partials:
        file_count = target_file_count(
            combine_partials(partials).count(), rows_per_file
        )

        def publish(execution_date: date) -> None:
            for run_index in run_indices_by_date[execution_date]:
                run_partials = combine_partials(
                    partials.filter(col("first_run") <= run_index)
                )
                write_snapshot(
                    finalize_summary(run_partials),
                    output_path,
                    execution_date,
                    file_count,
                )

        run_concurrently(observations.sparkSession, publish, run_indices_by_date)
