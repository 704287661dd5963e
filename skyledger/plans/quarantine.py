"""Quarantine and count the records that loading and cleaning would discard."""

from pyspark.sql import DataFrame

from skyledger.operators.audits import reconcile_rows
from skyledger.operators.cleaning import dropped_rows
from skyledger.operators.file_damage import (
    count_faults_per_file,
    get_malformed_lines,
    count_line_faults,
)
from skyledger.sources.input_folder import InputFolder
from skyledger.storage import materialize

# Quarantine subdirectories under the output path. A rerun overwrites only these.
MALFORMED_LINES_DIR = "damaged_lines"
DROPPED_ROWS_DIR = "dropped_rows"


def quarantine_malformed_lines(folder: InputFolder, output_path: str) -> DataFrame:
    """Quarantine malformed lines with their file name and return fault counts per file.

    Both outputs come from a single scan of the folder.
    """
    fault_counts = materialize(count_line_faults(folder.lines()), "damage")
    get_malformed_lines(fault_counts).write.parquet(
        f"{output_path}/{MALFORMED_LINES_DIR}", mode="overwrite"
    )
    return count_faults_per_file(fault_counts, folder.file_names())


def quarantine_dropped_rows(observations: DataFrame, output_path: str) -> DataFrame:
    """Quarantine rows missing a valid date or city, with the reason, and reconcile counts per file."""
    dropped_df = dropped_rows(observations).hint("rebalance")
    dropped_df.write.parquet(f"{output_path}/{DROPPED_ROWS_DIR}", mode="overwrite")
    return reconcile_rows(observations)
