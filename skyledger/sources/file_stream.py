"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.sources.tables import TABLE_SCHEMAS
from skyledger.storage import escape_glob

# By default, Spark skips files over a week older than the newest one. Always accept late files.
MAX_FILE_AGE = "36500d"

# Process a backlog in micro-batches of this size, so a failure loses at most one batch of work.
MAX_BATCH_BYTES = 1 << 40


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age."""
    return spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def observation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream observations from Parquet files that land anywhere under a directory."""
    reader = file_stream(spark).schema(TABLE_SCHEMAS["observations"])
    return reader.parquet(escape_glob(folder), recursiveFileLookup=True)
