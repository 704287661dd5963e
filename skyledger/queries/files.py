"""Queries that read, validate and export CSV files."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import file_inventory, file_quality
from skyledger.plans.input_checks import check_quality, list_input, profile_folder
from skyledger.plans.quarantine import quarantine_malformed_lines
from skyledger.queries.common_sql import (
    FOLDER_SQL,
    MEASURES_SQL,
    QUALITY_SQL,
    valid_rows_sql,
    number_sql,
)
from skyledger.queries.inputs import restore_input_folder
from skyledger.schema import CSV_HEADER
from skyledger.sinks.csv_export import export_by_city, read_export
from skyledger.sources.by_name import read_by_name
from skyledger.sources.tables import load_table
from skyledger.storage import scratch_folder


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in the input folder with their sizes.

    Zero-byte files are included because they indicate a failed delivery.
    """
    return list_input(restore_input_folder(spark, data_dir))


INPUT_MANIFEST_SQL = f"""
WITH {FOLDER_SQL} SELECT file_name, strlen(file_text) AS size_bytes FROM input_files
"""


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input files into the fixed schema by position, tolerating malformed rows.

    This is the summary job's input. Headers are skipped without validation, and tokens such as
    ``NA`` are preserved in the date and city columns.
    """
    return restore_input_folder(spark, data_dir).readings()


CSV_SCAN_TYPED_SQL = f"WITH {FOLDER_SQL} SELECT * EXCLUDE (fields) FROM by_position"


def csv_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input files, mapping each file's columns by header name.

    Handles reordered, missing and extra columns. Tokens such as ``NA`` are parsed as null.
    """
    return read_by_name(restore_input_folder(spark, data_dir))


CSV_SCAN_BY_NAME_SQL = f"WITH {FOLDER_SQL} SELECT * EXCLUDE (fields) FROM by_name"


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data rows per input file, plus a grand total row with a null file name."""
    return file_quality.file_row_counts(_profile(spark, data_dir))


FILE_ROW_COUNTS_SQL = f"""
WITH {FOLDER_SQL}
SELECT file_name, data_rows FROM headers UNION ALL SELECT NULL, count(*) FROM data_lines
"""


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check headers for missing required columns and column orders that break positional reads.

    Files with reordered columns pass the quality check, so only this audit detects them.
    """
    return file_quality.audit_headers(_profile(spark, data_dir))


HEADER_AUDIT_SQL = f"""
WITH {QUALITY_SQL}
SELECT file_name, data_rows, len(header)::INT AS header_fields,
       coalesce(array_to_string(names, ','), '') AS missing_columns,
       [name FOR name, place IN header IF list_position({list(CSV_HEADER)}, name) <> place] <> []
           AS is_misplaced
FROM lacking
"""


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file and missing required column. Only the headers are read."""
    return file_quality.missing_columns(restore_input_folder(spark, data_dir).headers())


MISSING_COLUMNS_SQL = f"""
WITH {QUALITY_SQL} SELECT file_name, unnest(names) AS column_name FROM lacking
"""


def missing_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per file and required column.

    A field is missing if it is absent, empty or a token such as ``NA``. Rates over 10% are flagged.
    """
    return file_quality.missing_rates(_profile(spark, data_dir))


MISSING_RATE_PROFILE_SQL = f"""
WITH {QUALITY_SQL}
SELECT *, 100 * missing_rows / nullif(data_rows, 0) AS missing_pct,
       missing_rows * 10 > data_rows AS is_issue
FROM rates
"""


def missing_rate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue message per file and required column with a missing-value rate over 10%."""
    return file_quality.missing_rate_issues(_profile(spark, data_dir))


MISSING_RATE_ISSUES_SQL = f"WITH {QUALITY_SQL} FROM rate_issues"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all data quality issues in the input folder, each with the total data row count.

    Issues are empty files, headers missing a required column, and required columns with over 10%
    missing values in a file. If there are none, returns a single row with a null issue.
    """
    return check_quality(restore_input_folder(spark, data_dir)).to_frame()


QUALITY_REPORT_SQL = f"""
WITH {QUALITY_SQL}
SELECT issue, (SELECT count(*) FROM data_lines) AS total_rows
FROM (SELECT issue FROM issues UNION ALL SELECT NULL WHERE NOT EXISTS (FROM issues))
"""


def csv_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and report the data lost to permissive parsing in each file.

    A row is malformed if it has the wrong number of fields or an unparseable number or date.
    """
    folder = restore_input_folder(spark, data_dir)
    return quarantine_malformed_lines(folder, scratch_folder(spark, "output"))


CSV_DAMAGE_REPORT_SQL = f"""
WITH {FOLDER_SQL}, {valid_rows_sql("by_position")},
faults AS (
    SELECT file_name, len(fields) AS width, obs_date IS NOT NULL AND obs_day IS NULL AS bad_date,
           len([f FOR f IN fields[3:7] IF f <> '' AND {number_sql("f")} IS NULL]) AS bad_fields,
           obs_day IS NOT NULL AND city IS NOT NULL AS is_kept
    FROM dated
)
SELECT file_name, count(width) AS data_rows,
       count(*) FILTER (width < 7) AS short_rows, count(*) FILTER (width > 7) AS long_rows,
       coalesce(sum(bad_fields), 0)::BIGINT AS bad_numbers, count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (width <> 7 OR bad_fields > 0 OR bad_date) AS damaged_rows,
       count(*) FILTER (is_kept) AS kept_rows
FROM input_files LEFT JOIN faults USING (file_name) GROUP BY file_name
"""


def csv_export_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw readings as CSV partitioned by city, then read them back.

    City names that differ only in case share a ``file_key``. The round trip is lossless, except
    that empty strings are read back as null.
    """
    observations = load_table(spark, data_dir, "observations")
    return read_export(
        spark, export_by_city(observations, scratch_folder(spark, "output"))
    )


CSV_EXPORT_BY_CITY_SQL = f"""
SELECT lower(o.city) AS file_key, nullif(obs_date, '') AS obs_date, nullif(o.city, '') AS city,
       {MEASURES_SQL}
FROM observations AS o WHERE o.city IS NOT NULL
"""


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that duplicate an earlier file, with the number of double-counted rows."""
    return file_inventory.find_duplicate_files(_inventory(spark, data_dir))


_INVENTORY_SQL = rf"""{FOLDER_SQL},
inventory AS (
    SELECT *, file_name IN (SELECT file_name FROM input_files) AS is_input,
           (SELECT first(i.file_name ORDER BY i.modified_at, i.file_name)
            FROM input_files AS i WHERE i.file_text = f.file_text) AS original_name,
           greatest(len([
               line FOR line IN split(regexp_replace(file_text, '^\x{{FEFF}}', ''), chr(10))
               IF NOT regexp_full_match(line, '[ \t]*\r?')
           ]) - 1, 0) AS data_rows
    FROM raw_files AS f
)"""

COPIED_FILES_SQL = f"""
WITH {_INVENTORY_SQL}
SELECT file_name, original_name, data_rows FROM inventory
WHERE is_input AND file_name <> original_name AND data_rows > 0
"""


def unread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files in the input folder that no job reads, flagging those that cause data loss."""
    return file_inventory.find_unread_files(_inventory(spark, data_dir))


UNREAD_FILES_SQL = f"""
WITH {_INVENTORY_SQL}
SELECT file_name,
       CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden'
            WHEN file_name ILIKE '%.csv' THEN 'wrong_case'
            WHEN file_name LIKE '%.tmp' THEN 'unfinished' ELSE 'other_type' END AS reason,
       data_rows,
       modified_at + INTERVAL 7 DAYS <= (SELECT max(modified_at) FROM raw_files) AS is_stale,
       original_name IS NULL AND data_rows > 0 AS is_lost
FROM inventory WHERE NOT is_input
"""


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_inventory.build_inventory(load_table(spark, data_dir, "raw_files"))


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_folder(restore_input_folder(spark, data_dir))
