"""Preview how a batch of files would change an input folder before the batch lands.

Files are compared by the raw text of their data rows. This detects duplicate files regardless of
file name, header, line endings or row order, as well as partial overlaps. For files that the batch
does not overwrite, only rows that also appear in the batch are aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from skyledger.functions.csv_text import split_lines
from skyledger.functions.numbers import total
from skyledger.operators.file_inventory import unread_reason
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize


def preview_batch(existing_files: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Classify the ``data_rows`` of each batch file. Both inputs have one row per file.

    ``unchanged_rows`` also appear in the existing file that it ``overwrites``, and
    ``withdrawn_rows`` are that file's remaining rows. ``new_rows`` are distinct rows that appear in
    no existing input file and no earlier input file of the batch. The rest are ``repeated_rows``,
    duplicates of rows already delivered.

    Files where ``is_input`` is false are not read by any job. They are ordered after all input
    files, so their ``new_rows`` are the rows that would never be ingested.
    """
    is_input = unread_reason(col("file_name")).isNull()
    batch_lookup = Lookup(batch_files.select("file_name", "modified_at"), ["file_name"])
    overwritten = batch_lookup.attach(existing_files.drop("modified_at"), "inner")
    line_counts = materialize(_count_rows(overwritten, batch_files), "batch-rows")

    before, after = col("before"), col("after")
    arrival_order = when(is_input & (after > 0), struct("modified_at", "file_name"))
    line_sources = line_counts.groupBy("line").agg(
        count("*").alias("files"),
        F.min(arrival_order)["file_name"].alias("first_sender"),
    )
    lines = _flag_known_lines(
        Lookup(line_sources, ["line"]), existing_files.filter(is_input)
    )

    is_first_source = coalesce("first_sender", "file_name") == col("file_name")
    unchanged_count = total(least(before, after))
    new_count = count_if((before == 0) & is_first_source & ~col("is_known"))
    metrics = {
        "data_rows": total(after),
        "unchanged_rows": unchanged_count,
        "new_rows": new_count,
        "repeated_rows": total(after) - unchanged_count - new_count,
        "withdrawn_rows": total(before) - unchanged_count,
    }
    per_file = (
        Lookup(lines, ["line"], weight="files")
        .attach(line_counts)
        .groupBy("file_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        batch_files.select("file_name", is_input.alias("is_input"))
        .join(
            overwritten.select("file_name", lit(True).alias("overwrites")),
            "file_name",
            "left",
        )
        .join(per_file, "file_name", "left")
        .fillna({"overwrites": False, **dict.fromkeys(metrics, 0)})
    )


def _explode_data_lines() -> Column:
    return explode(F.filter(split_lines(col("file_text")), lambda _, i: i > 0)).alias(
        "line"
    )


def _count_rows(overwritten: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Count occurrences of each ``line`` per file, ``before`` and ``after`` the batch lands."""
    keys = ["file_name", "modified_at"]
    is_new = col("is_new")
    old_lines = overwritten.select(
        *keys, _explode_data_lines(), lit(False).alias("is_new")
    )
    new_lines = batch_files.select(
        *keys, _explode_data_lines(), lit(True).alias("is_new")
    )
    return (
        old_lines.unionByName(new_lines)
        .groupBy(*keys, "line")
        .agg(count_if(~is_new).alias("before"), count_if(is_new).alias("after"))
    )


def _flag_known_lines(line_lookup: Lookup, files: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag for lines that already appear as data rows in ``files``."""
    known_lines = line_lookup.attach(
        files.select(_explode_data_lines()), "left_semi"
    ).distinct()
    flagged = line_lookup.table.join(
        known_lines.withColumn("is_known", lit(True)), "line", "left"
    )
    return flagged.fillna({"is_known": False})
