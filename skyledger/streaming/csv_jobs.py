"""Streaming jobs over a folder of CSV files. Files must not change once they have landed."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import (
    drop_missing_keys,
    dropped_rows,
    filter_valid_readings,
)
from skyledger.operators.summary import MONTH_KEYS, finalize_summary, raw_partials
from skyledger.plans.summary_job import RowCounts, publish_partials
from skyledger.schema import MEASURES
from skyledger.sinks.batch_log import BatchLog
from skyledger.sinks.snapshots import ROWS_PER_FILE
from skyledger.sources.input_folder import InputFolder
from skyledger.storage import cached, make_folder, read_parquet
from skyledger.streaming.job import StreamJob


class IncrementalSummary(StreamJob):
    """Maintain the monthly summary incrementally by reading only new files.

    The state holds partial aggregates, which grow with cities and months but not with row count.
    A new row changes its city's means and therefore earlier months, so missing values are imputed
    only at publish time. A full snapshot needs all partials, so each batch overwrites them in full.
    """

    output_mode = "complete"

    def __init__(self, source: InputFolder, folder: str) -> None:
        super().__init__(raw_partials(source.stream()), folder)
        self._path = f"{folder}/partials"
        make_folder(self.spark, self._path)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(self._path, mode="overwrite")

    def read(self) -> DataFrame:
        return finalize_summary(drop_missing_keys(self._partials(), MONTH_KEYS))

    def publish(
        self, output_path: str, execution_date: date, rows_per_file: int = ROWS_PER_FILE
    ) -> RowCounts:
        """Process any new files and publish a full snapshot for ``execution_date``."""
        self.catch_up()
        partials_df = self._partials()
        return publish_partials(
            partials_df, output_path, execution_date, rows_per_file=rows_per_file
        )

    def _partials(self) -> DataFrame:
        return read_parquet(self.spark, self.stream.schema, self._path)


class CleanIngest(StreamJob):
    """Write each data row exactly once: typed to ``table``, or to ``quarantine`` with a reason.

    A single stream feeds both sinks, so each file is parsed once.
    """

    def __init__(self, source: InputFolder, folder: str) -> None:
        super().__init__(source.stream(), folder)
        self.table = BatchLog(
            self.spark, f"{folder}/readings", self._kept(self.stream).schema
        )
        self.quarantine = BatchLog(
            self.spark, f"{folder}/quarantine", dropped_rows(self.stream).schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.table.append(self._kept(batch_df), batch_id)
            self.quarantine.append(dropped_rows(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _kept(df: DataFrame) -> DataFrame:
        return filter_valid_readings(df).select(
            "file_name", "city", "obs_day", "year", "month", *MEASURES
        )
