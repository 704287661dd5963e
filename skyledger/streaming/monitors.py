"""Streaming jobs that raise alerts on incoming observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnan, lit

from skyledger.functions.csv_text import is_missing
from skyledger.operators.baseline import city_offsets, find_baseline_alerts
from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.file_quality import with_missing_rate
from skyledger.schema import COLUMN_BY_NAME, MEASURES, REQUIRED_NAMES
from skyledger.sinks.batch_log import BatchLog
from skyledger.sinks.merge_table import MergeTable
from skyledger.streaming.job import StreamJob

_MONITORED_COLUMNS = [COLUMN_BY_NAME[name] for name in REQUIRED_NAMES]


class QualityAlerts(StreamJob):
    """Maintain alerts for source files and columns with a high missing-value rate.

    The state is one row of counts per file. A file's rows may span batches, so an alert is cleared
    when later rows bring the rate back within the threshold.
    """

    output_mode = "update"

    def __init__(self, observations: DataFrame, folder: str) -> None:
        counts_df = observations.groupBy("source_file").agg(
            count("*").alias("data_rows"),
            *(
                count_if(_is_value_missing(column)).alias(column)
                for column in _MONITORED_COLUMNS
            ),
        )
        missing_rates_df = with_missing_rate(
            counts_df.unpivot(
                ["source_file", "data_rows"],
                _MONITORED_COLUMNS,
                "column_name",
                "missing_rows",
            ).select("source_file", "column_name", "data_rows", "missing_rows")
        )
        super().__init__(missing_rates_df, folder)
        schema = missing_rates_df.drop("is_issue").schema
        self._alerts = MergeTable(self.spark, f"{folder}/alerts", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(
            batch_df, ["source_file", "column_name"], keep=col("is_issue")
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class BaselineAlerts(StreamJob):
    """Alert on each temperature far from its city's seasonal baseline. This job is stateless."""

    def __init__(self, observations: DataFrame, folder: str, cities: DataFrame) -> None:
        super().__init__(
            filter_valid_readings(observations).select(
                "obs_id", "city", "obs_day", "temperature"
            ),
            folder,
        )
        schema = self.stream.withColumns(
            {"baseline": lit(0.0), "residual": lit(0.0)}
        ).schema
        self._offsets = city_offsets(cities)
        self._alerts = BatchLog(self.spark, f"{folder}/alerts", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(find_baseline_alerts(batch_df, self._offsets), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _is_value_missing(column: str) -> Column:
    if column in MEASURES:
        return col(column).isNull() | isnan(column)
    return is_missing(col(column))
