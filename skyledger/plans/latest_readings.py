"""Persisted table holding the latest reading per city and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.dates import month_number
from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.daily import DAY_KEYS, latest_per_day
from skyledger.schema import MEASURES
from skyledger.sinks.merge_table import LayeredTable

_SCHEMA = (
    "city string, obs_day date, obs_id bigint, source_file string, arrived_at timestamp_ntz, "
    + ", ".join(f"{name} double" for name in MEASURES)
)


class LatestReadings:
    """Readings upserted by city and day, where a correction replaces the entire earlier row.

    The row with the latest arrival time is retained, so merges are idempotent and order-independent.
    Each merge writes its own rows and occasionally compacts them with older rows of the same months.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(_SCHEMA)
        month = month_number("obs_day")
        self._table = LayeredTable(spark, path, schema, month, DAY_KEYS, latest_per_day)

    def merge(self, observations: DataFrame) -> None:
        """Upsert a batch's valid readings by city and day."""
        self._table.upsert(filter_valid_readings(observations))

    def read(self) -> DataFrame:
        """Return the latest readings as of the last completed merge."""
        return self._table.read()
