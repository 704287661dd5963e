"""Persisted monthly summary, refreshed incrementally as source files are overwritten or deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.lookup import Lookup
from skyledger.operators.summary import (
    combine_partials,
    finalize_summary,
    monthly_partials,
)
from skyledger.session import create_small_df
from skyledger.sinks.merge_table import MergeTable
from skyledger.sources.tables import TABLE_SCHEMAS
from skyledger.storage import cached


class StoredSummary:
    """The monthly summary, stored alongside each source file's monthly partial aggregates.

    A refresh replaces the partials of changed files and re-aggregates the affected cities, so it
    never scans the archive. Subtracting a file's contribution instead could never remove its NaNs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        partials = _partials_by_file(
            create_small_df(spark, [], TABLE_SCHEMAS["observations"])
        )
        self._partials = MergeTable(
            spark, f"{path}/partials", partials.schema, col("year")
        )
        self._summary = MergeTable(
            spark, f"{path}/summary", _summarize(partials).schema
        )

    @property
    def is_built(self) -> bool:
        """Whether :meth:`build` has completed."""
        return self._summary.version > 0

    def build(self, observations: DataFrame) -> None:
        """Build and persist the summary from the full archive."""
        self._partials.replace(_partials_by_file(observations))
        self._summary.replace(_summarize(self._partials.read()))

    def apply_changes(self, file_changes: DataFrame, reissued_rows: DataFrame) -> None:
        """Apply the latest change for each file in the change log.

        The summary is written before the partials, so a retry after a failure between the two
        writes can still identify the cities that the changed files previously contained.
        """
        changed_files = Lookup(_latest_changes(file_changes), ["source_file"])
        existing_df = self._partials.read()
        removed_df = changed_files.attach(existing_df, "left_semi")
        added_df = _reissued_partials(reissued_rows, changed_files.table)

        def replace_partials(partials: DataFrame) -> DataFrame:
            return changed_files.attach(partials, "left_anti").unionByName(added_df)

        with cached(added_df), cached(
            removed_df.unionByName(added_df).select("city", "year")
        ) as affected_keys:
            self._restate(
                Lookup(affected_keys.select("city").distinct(), ["city"]),
                replace_partials(existing_df),
            )
            self._partials.merge(
                affected_keys, lambda current_df, _: replace_partials(current_df)
            )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed build or refresh."""
        return self._summary.read()

    def _restate(self, cities: Lookup, partials: DataFrame) -> None:
        """Recompute all months for these cities, since a new mean changes every imputed value."""
        unchanged_df = cities.attach(self._summary.read(), "left_anti")
        recomputed_df = _summarize(cities.attach(partials, "left_semi"))
        self._summary.replace(unchanged_df.unionByName(recomputed_df))


def _partials_by_file(observations: DataFrame) -> DataFrame:
    return monthly_partials(filter_valid_readings(observations), "source_file")


def _summarize(partials_by_file: DataFrame) -> DataFrame:
    return finalize_summary(combine_partials(partials_by_file))


def _latest_changes(file_changes: DataFrame) -> DataFrame:
    latest_change = F.max(struct("changed_at", "change_id", "is_deleted")).alias(
        "latest"
    )
    latest_per_file = file_changes.groupBy("source_file").agg(latest_change)
    return latest_per_file.select(
        "source_file", "latest.change_id", "latest.is_deleted"
    )


def _reissued_partials(reissued_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute per-file partial aggregates from the new contents of overwritten files."""
    overwrites = Lookup(
        changes.filter(~col("is_deleted")).drop("is_deleted"), ["change_id"]
    )
    partials = monthly_partials(filter_valid_readings(reissued_rows), "change_id")
    return overwrites.attach(partials, "inner").drop("change_id")
