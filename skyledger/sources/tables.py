"""The Parquet tables of a weather archive, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import MEASURES
from skyledger.storage import read_parquet

_READING_SCHEMA = "obs_date string, city string, " + ", ".join(
    f"{name} double" for name in MEASURES
)
_OBSERVATION_SCHEMA = (
    f"obs_id bigint, {_READING_SCHEMA}, source_file string, arrived_at timestamp_ntz"
)
_FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, file_text string"

TABLE_SCHEMAS = {
    # All ingested rows, typed but not cleaned.
    "observations": _OBSERVATION_SCHEMA,
    # Observations from partner networks, excluded from the summaries.
    "partner_observations": _OBSERVATION_SCHEMA,
    # Maps each source file to its feed (the series of files sent by one station).
    "feed_files": "source_file string, feed_id bigint",
    # The contents of an input directory, one row per file.
    "raw_files": _FILE_SCHEMA,
    # The next batch for that directory. Existing files with the same name are overwritten.
    "later_files": _FILE_SCHEMA,
    # Change events for overwritten or deleted source files.
    "file_changes": (
        "change_id bigint, source_file string, changed_at timestamp_ntz, is_deleted boolean"
    ),
    # The new content of overwritten files.
    "reissued_rows": f"change_id bigint, {_READING_SCHEMA}",
    # The cities that are expected to report.
    "cities": "city string, temp_offset int, opened_on date",
    # The execution date and start time of each daily job run.
    "daily_runs": "run_id bigint, execution_date date, started_at timestamp_ntz",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table defined in ``TABLE_SCHEMAS``, stored as a single file or as a directory."""
    return read_parquet(
        spark, TABLE_SCHEMAS[table_name], f"{data_dir}/{table_name}.parquet"
    )
