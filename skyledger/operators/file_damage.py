"""Detect faults that a permissive positional load hides: bad field counts, numbers and dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    count,
    explode,
    get,
    greatest,
    lit,
    nullif,
    size,
    when,
)

from skyledger.functions.csv_text import parse_number, split_fields
from skyledger.functions.dates import parse_day
from skyledger.functions.numbers import total
from skyledger.schema import MEASURES, READING_COLUMNS

FAULT_TYPES = ("short_rows", "long_rows", "bad_numbers", "bad_dates")


def count_line_faults(lines: DataFrame) -> DataFrame:
    """Count each file's ``data_rows``, grouped by the ``FAULT_TYPES`` columns and ``is_kept``.

    ``damaged_line`` retains the text of malformed lines, while well-formed lines are only counted.
    Each file split is aggregated separately, so no group exceeds one task's input.
    """
    split_keys = ("file_name", "split_start")
    validation_cols = (*FAULT_TYPES, "is_kept", "damaged_line")
    fault_counts = (
        _validate_lines(lines)
        .groupBy(*split_keys, *validation_cols)
        .agg(count("*").alias("lines"), F.min("line_order").alias("first_line"))
    )
    starts_split = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy(*split_keys)
    )
    contains_header = starts_split & (F.col("split_start") == 0)
    data_rows = F.col("lines") - contains_header.cast("int")
    return fault_counts.select(
        "file_name", *validation_cols, data_rows.alias("data_rows")
    )


def get_malformed_lines(fault_counts: DataFrame) -> DataFrame:
    """Return one row for each occurrence of a malformed ``line`` in a file."""
    copies = explode(array_repeat(lit(0), F.col("data_rows").cast("int")))
    malformed = fault_counts.filter(F.col("damaged_line").isNotNull()).withColumn(
        "copy", copies
    )
    return malformed.select("file_name", F.col("damaged_line").alias("line"))


def count_faults_per_file(fault_counts: DataFrame, file_names: DataFrame) -> DataFrame:
    """Aggregate fault counts to one row per file in ``file_names``."""
    row_count = F.col("data_rows")
    return (
        fault_counts.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            total(row_count).alias("data_rows"),
            *(total(row_count * F.col(fault)).alias(fault) for fault in FAULT_TYPES),
            total(when(greatest(*FAULT_TYPES) > 0, row_count)).alias("damaged_rows"),
            total(when(F.col("is_kept"), row_count)).alias("kept_rows"),
        )
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    fields = {
        column: nullif(get("fields", position), lit(""))
        for position, column in enumerate(READING_COLUMNS)
    }
    has_valid_date = parse_day(fields["obs_date"]).isNotNull()
    parse_errors = [
        fields[col].isNotNull() & parse_number(fields[col]).isNull() for col in MEASURES
    ]
    faults = {
        "short_rows": (size("fields") < len(READING_COLUMNS)).cast("int"),
        "long_rows": (size("fields") > len(READING_COLUMNS)).cast("int"),
        "bad_numbers": sum(flag.cast("int") for flag in parse_errors),
        "bad_dates": (fields["obs_date"].isNotNull() & ~has_valid_date).cast("int"),
    }
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns({**faults, "is_kept": has_valid_date & fields["city"].isNotNull()})
        .withColumn("damaged_line", when(greatest(*FAULT_TYPES) > 0, F.col("line")))
    )
