"""Shared input loaders for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import filter_valid_readings
from skyledger.sources.file_archive import unpack_files
from skyledger.sources.input_folder import InputFolder
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder

# Execution date used to name the snapshots that the queries publish.
EXECUTION_DATE = date(2025, 1, 5)


def load_valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived observations that have a city and a valid date."""
    return filter_valid_readings(load_table(spark, data_dir, "observations"))


def restore_input_folder(spark: SparkSession, data_dir: str) -> InputFolder:
    """Unpack the archived input files into a scratch folder and return it."""
    path = scratch_folder(spark, "input")
    unpack_files(load_table(spark, data_dir, "raw_files"), path)
    return InputFolder(spark, path)
