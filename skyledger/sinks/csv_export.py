"""Lossless CSV export of raw readings, partitioned by lowercase city name."""

import operator
import uuid
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    substr,
    url_decode,
    url_encode,
    when,
)

from skyledger.schema import CSV_HEADER, EXPORT_FOLDER_KEY, MEASURES, READING_COLUMNS
from skyledger.session import batched_listing
from skyledger.sinks import line_files
from skyledger.storage import escape_glob, exists, rename

# The export's directory name under the output path, and the prefix of its partition values.
EXPORT_NAME = "readings_by_city"
FOLDER_PREFIX = "weather_"

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 2_000_000

# Leaves room for the prefixes within the 255-byte file name limit.
_MAX_ESCAPED_LENGTH = 200

# No escaped key starts with this, since ~ is always followed by two hexadecimal digits.
_DIGEST_MARK = "~~"

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_by_city(readings_df: DataFrame, output_path: str) -> str:
    """Export rows with a non-null city and return the export path. A rerun is a full overwrite.

    Rebalancing writes one file for a small city and splits a large one across tasks. On a mounted
    disk, the previous export stays in place until the new one is written, and is then moved to a
    sibling directory named ``_superseded-<id>``.
    """
    spark = readings_df.sparkSession
    path = f"{output_path}/{EXPORT_NAME}"
    keyed_df = readings_df.filter(col("city").isNotNull()).withColumn(
        "file_key", lower("city")
    )
    rebalanced_df = keyed_df.select(*READING_COLUMNS, "file_key").hint(
        "rebalance", "file_key"
    )
    partition_columns = {EXPORT_FOLDER_KEY: _folder_name(col("file_key"))}
    if not line_files.is_mounted(spark, path):
        writer = _writer(_export_rows(rebalanced_df.withColumns(partition_columns)))
        writer.option("partitionOverwriteMode", "static").csv(path, mode="overwrite")
        return path
    sorted_df = rebalanced_df.sortWithinPartitions("file_key").withColumns(
        partition_columns
    )
    with _stage_files(_export_rows(sorted_df), output_path) as staged_df:
        if exists(spark, path):
            rename(spark, path, f"{output_path}/_superseded-{uuid.uuid4().hex}")
        line_files.publish(staged_df, path)
    return path


def with_city_folder(rows: DataFrame) -> DataFrame:
    """Add the export partition column, derived from ``city``."""
    return rows.withColumn(EXPORT_FOLDER_KEY, _folder_name(lower("city")))


def append_city_folders(readings_df: DataFrame, folder: str) -> None:
    """Append per-city partitions directly under ``folder``, keeping its existing contents.

    The input must have the column added by :func:`with_city_folder` and already be partitioned by
    city, since this function does not shuffle.
    """
    if not line_files.is_mounted(readings_df.sparkSession, folder):
        _writer(_export_rows(readings_df)).csv(folder, mode="append")
        return
    with _stage_files(_export_rows(readings_df), folder) as staged_df:
        line_files.publish(staged_df, folder)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, with a leading ``file_key`` column decoded from each row's partition."""
    ddl_fields = [
        f"{name} {'double' if column in MEASURES else 'string'}"
        for name, column in zip(CSV_HEADER, READING_COLUMNS)
    ]
    reader = spark.read.schema(", ".join([*ddl_fields, f"{EXPORT_FOLDER_KEY} string"]))
    with batched_listing(spark):
        export_df = reader.options(multiLine=True, **_DIALECT).csv(escape_glob(path))
    file_key = _file_key(col(EXPORT_FOLDER_KEY), col("City"))
    return export_df.select(file_key, *CSV_HEADER).toDF("file_key", *READING_COLUMNS)


def _export_rows(readings_df: DataFrame) -> DataFrame:
    return (
        readings_df.filter(col("city").isNotNull())
        .select(*READING_COLUMNS, EXPORT_FOLDER_KEY)
        .toDF(*CSV_HEADER, EXPORT_FOLDER_KEY)
    )


def _writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.partitionBy(EXPORT_FOLDER_KEY)
    return writer.options(maxRecordsPerFile=ROWS_PER_FILE, emptyValue="", **_DIALECT)


def _stage_files(rows: DataFrame, parent: str) -> AbstractContextManager[DataFrame]:
    """Stage the same CSV files that :func:`_writer` would write."""
    fields = [
        coalesce(
            col(name).cast("string") if column in MEASURES else _quoted(name), lit("")
        )
        for name, column in zip(CSV_HEADER, READING_COLUMNS)
    ]
    line = concat(concat_ws(",", *fields), lit("\n")).cast("binary")
    partition_dir = concat(lit(f"{EXPORT_FOLDER_KEY}="), EXPORT_FOLDER_KEY)
    lines_df = rows.select(partition_dir.alias("folder"), line.alias("line"))
    return line_files.drafted(
        lines_df, parent, ",".join(CSV_HEADER) + "\n", ROWS_PER_FILE
    )


def _quoted(name: str) -> Column:
    text = col(name).cast("string")
    quote = lit('"')
    needs_quotes = reduce(operator.or_, map(text.contains, ',"\r\n'))
    escaped = replace(text, quote, lit('""'))
    return when(needs_quotes, concat(quote, escaped, quote)).otherwise(text)


def _folder_name(key: Column) -> Column:
    """Build a unique, portable partition value: the URL-encoded key, or its hash if too long.

    The escape character is ~, because Spark would double-escape %.
    """
    encoded = replace(url_encode(key), lit("*"), lit("%2A"))
    escaped = replace(encoded, lit("%"), lit("~"))
    digest = concat(lit(_DIGEST_MARK), sha2(key, 256))
    within_limit = octet_length(key) * 3 <= _MAX_ESCAPED_LENGTH
    return concat(lit(FOLDER_PREFIX), when(within_limit, escaped).otherwise(digest))


def _file_key(partition_value: Column, city: Column) -> Column:
    """Invert :func:`_folder_name`. A hash resolves to the row's lowercase city if it matches."""
    escaped = substr(partition_value, lit(len(FOLDER_PREFIX) + 1))
    return when(
        ~escaped.startswith(_DIGEST_MARK),
        url_decode(replace(escaped, lit("~"), lit("%"))),
    ).when(partition_value == _folder_name(lower(city)), lower(city))
