"""Pre-run data quality checks for an input folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, size

from skyledger.functions.numbers import total
from skyledger.operators.file_quality import validate_files, profile_files
from skyledger.schema import MAX_MISSING_PCT
from skyledger.session import create_small_df
from skyledger.sources.input_folder import InputFolder
from skyledger.storage import materialize

logger = logging.getLogger(__name__)

# Maximum number of issues to log. The report contains all of them.
MAX_LOGGED_ISSUES = 20


@dataclass(frozen=True)
class QualityReport:
    """The result of the quality check. ``files`` has each file's ``data_rows`` and ``issues``."""

    files: DataFrame
    issue_count: int
    total_rows: int

    @property
    def issues(self) -> DataFrame:
        """One row per ``issue``, with its ``file_name``."""
        return self.files.select("file_name", explode("issues").alias("issue"))

    def to_frame(self) -> DataFrame:
        """Return each ``issue`` with ``total_rows``, or one row with a null issue if none exist."""
        messages = self.issues.select("issue")
        if self.issue_count == 0:
            messages = create_small_df(messages.sparkSession, [(None,)], "issue string")
        return messages.withColumn("total_rows", lit(self.total_rows).cast("bigint"))


def list_input(folder: InputFolder) -> DataFrame:
    """Return the folder's manifest, logging a warning if it is empty."""
    if folder.count_files() == 0:
        logger.warning("There is no CSV file in %s", folder.path)
    return folder.manifest()


def profile_folder(folder: InputFolder) -> DataFrame:
    """Compute the statistics used by all checks in a single scan, with one row per input file."""
    return profile_files(folder.lines(), folder.file_names())


def check_quality(
    folder: InputFolder, max_missing_pct: float = MAX_MISSING_PCT
) -> QualityReport:
    """Check every file for missing columns and values. Issues log a warning and never raise."""
    files = materialize(
        validate_files(profile_folder(folder), max_missing_pct), "verdicts"
    )
    report = QualityReport(
        files, *files.agg(total(size("issues")), total("data_rows")).first()
    )

    logger.info("Checked %d rows in %s", report.total_rows, folder.path)
    if report.issue_count:
        messages = [
            row.issue for row in report.issues.orderBy("issue").take(MAX_LOGGED_ISSUES)
        ]
        logger.warning(
            "%d quality issues, among them: %s", report.issue_count, "; ".join(messages)
        )
    return report
