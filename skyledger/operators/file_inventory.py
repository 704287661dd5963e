"""Find delivered files that the summary double-counts or skips, given one row per file.

File contents are hashed in the task that reads them, so no content is shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    lower,
    sha2,
    size,
    struct,
    when,
)

from skyledger.functions.csv_text import split_lines
from skyledger.functions.dates import timestamp_ntz_lit
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize

# After this long, an unread file is no longer expected to be renamed by its sender.
STALE_AFTER = timedelta(days=7)


def build_inventory(files: DataFrame) -> DataFrame:
    """List each file with its ``data_rows``, skip ``reason`` (if any) and ``original_name``.

    ``original_name`` is the earliest input file with the same content, or null if there is none.
    """
    text = col("file_text")
    metadata = files.select(
        "file_name",
        "modified_at",
        unread_reason(col("file_name")).alias("reason"),
        greatest(size(split_lines(text)) - 1, lit(0)).cast("bigint").alias("data_rows"),
        sha2(text, 256).alias("digest"),
    )
    inventory = materialize(metadata, "inventory")

    arrival_key = when(col("reason").isNull(), struct("modified_at", "file_name"))
    originals = inventory.groupBy("digest").agg(
        count("*").alias("files"),
        F.min(arrival_key)["file_name"].alias("original_name"),
    )
    return (
        Lookup(originals, ["digest"], weight="files")
        .attach(inventory)
        .drop("digest", "files")
    )


def find_duplicate_files(inventory: DataFrame) -> DataFrame:
    """Find input files that duplicate an earlier file, causing rainfall to be double-counted."""
    is_duplicate = col("reason").isNull() & (col("file_name") != col("original_name"))
    duplicates = inventory.filter(is_duplicate & (col("data_rows") > 0))
    return duplicates.select("file_name", "original_name", "data_rows")


def find_unread_files(
    inventory: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Find files that every job skips because of their name.

    A file ``is_stale`` if it landed at least ``stale_after`` before the latest file. It
    ``is_lost`` if it has data rows and no input file has the same content.
    """
    latest_modified_at = timestamp_ntz_lit(
        inventory.agg(F.max("modified_at")).first()[0]
    )
    return inventory.filter(col("reason").isNotNull()).select(
        "file_name",
        "reason",
        "data_rows",
        (col("modified_at") + stale_after <= latest_modified_at).alias("is_stale"),
        (col("original_name").isNull() & (col("data_rows") > 0)).alias("is_lost"),
    )


def unread_reason(file_name: Column) -> Column:
    """Return the reason jobs skip a file with this name, or null for an input file."""
    return (
        when(file_name.startswith("_") | file_name.startswith("."), "hidden")
        .when(file_name.endswith(".csv"), None)
        .when(lower(file_name).endswith(".csv"), "wrong_case")
        .when(file_name.endswith(".tmp"), "unfinished")
        .otherwise("other_type")
    )
