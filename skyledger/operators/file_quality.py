"""Check CSV files for missing columns and missing values, using each file's own header.

A task reading a split in the middle of a large file cannot see the header. Each line is therefore
encoded as a *pattern* with one code per field, and the header is applied to the pattern counts.
This takes one scan and no join, and reduces a file of any size to a few patterns before the
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    format_number,
    format_string,
    get,
    lit,
    min_by,
    size,
    transform,
    try_divide,
    when,
)

from skyledger.functions.csv_text import split_fields
from skyledger.functions.numbers import total
from skyledger.schema import CSV_HEADER, MAX_MISSING_PCT, MISSING_TOKENS, REQUIRED_NAMES

# A field that matches a column name is encoded as that name's 1-based position in CSV_HEADER. Any
# other non-missing value is encoded as 0.
_HEADER_NAME_CODES = {
    name: position for position, name in enumerate(CSV_HEADER, start=1)
}
_MISSING_CODE = -1


def profile_files(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Build one profile row per file in ``file_names``, including empty files.

    Each row has ``data_rows``, ``header_fields`` and ``is_misplaced``, plus a missing-value count
    named after each required column. The count is null if the column is not in the header.
    """
    pattern_counts = lines.groupBy(
        "file_name", _pattern(col("line")).alias("pattern")
    ).agg(
        F.count("*").alias("lines"),
        F.min(when(col("split_start") == 0, col("line_order"))).alias("first_line"),
    )
    first_pattern = min_by("pattern", "first_line").over(
        Window.partitionBy("file_name")
    )
    with_header = pattern_counts.unionByName(
        file_names, allowMissingColumns=True
    ).withColumn("header", coalesce(first_pattern, array()))

    missing_counts = []
    for name in REQUIRED_NAMES:
        position = (array_position("header", _HEADER_NAME_CODES[name]) - 1).cast("int")
        field_code = coalesce(get("pattern", position), lit(_MISSING_CODE))
        count = total(when(field_code == _MISSING_CODE, col("lines")))
        missing_counts.append(when(position >= 0, count).alias(name))
    misplaced = F.filter(
        "header", lambda code, position: (code > 0) & (code != position + 1)
    )
    return with_header.groupBy("file_name", "header").agg(
        coalesce(F.sum("lines") - 1, lit(0)).alias("data_rows"),
        size("header").alias("header_fields"),
        (size(misplaced) > 0).alias("is_misplaced"),
        *missing_counts,
    )


def audit_headers(profile: DataFrame) -> DataFrame:
    """Report each file's row count, missing columns and whether a known column is misplaced."""
    missing = array_join(_missing_required_names(), ",").alias("missing_columns")
    return profile.select(
        "file_name", "data_rows", "header_fields", missing, "is_misplaced"
    )


def missing_columns(headers: DataFrame) -> DataFrame:
    """Return one row per file and required ``column_name`` missing from its ``header``."""
    header_names = split_fields(coalesce("header", lit("")))
    missing = array_except(lit(sorted(REQUIRED_NAMES)), header_names)
    return headers.select("file_name", explode(missing).alias("column_name"))


def file_row_counts(profile: DataFrame) -> DataFrame:
    """Return data row counts per file, plus a grand total row with a null ``file_name``."""
    total_df = profile.agg(total("data_rows").alias("data_rows"))
    return profile.select("file_name", "data_rows").unionByName(
        total_df, allowMissingColumns=True
    )


def missing_rates(
    profile: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Compute the missing-value rate for each required column present in each file."""
    counts = (
        profile.unpivot(
            ["file_name", "data_rows"], REQUIRED_NAMES, "column_name", "missing_rows"
        )
        .filter(col("missing_rows").isNotNull())
        .select("file_name", "column_name", "data_rows", "missing_rows")
    )
    return with_missing_rate(counts, max_missing_pct)


def with_missing_rate(
    counts: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Add ``missing_pct`` and ``is_issue``, derived from ``missing_rows`` and ``data_rows``."""
    missing_rows = col("missing_rows")
    return counts.withColumns(
        {
            "missing_pct": try_divide(missing_rows * 100, "data_rows"),
            "is_issue": _exceeds_missing_threshold(missing_rows, max_missing_pct),
        }
    )


def missing_rate_issues(
    profile: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Return an ``issue`` message per file and required column that exceeds ``max_missing_pct``."""
    messages = array_compact(array(*_rate_messages(max_missing_pct)))
    return profile.select("file_name", explode(messages).alias("issue"))


def validate_files(
    profile: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Return each file's ``data_rows`` and ``issues`` array, which is empty if the file passes."""
    messages = array_compact(array(_header_message(), *_rate_messages(max_missing_pct)))
    return profile.select("file_name", "data_rows", messages.alias("issues"))


def _pattern(line: Column) -> Column:
    """Encode each field of a line. Data values, the common case, need only one set lookup."""

    def encode_field(field: Column) -> Column:
        position = array_position(lit(list(CSV_HEADER)), field).cast("int")
        is_data_value = ~field.isin("", *MISSING_TOKENS, *CSV_HEADER)
        return (
            when(is_data_value, 0).when(position > 0, position).otherwise(_MISSING_CODE)
        )

    return transform(split_fields(line), encode_field)


def _exceeds_missing_threshold(missing_rows: Column, max_missing_pct: float) -> Column:
    return missing_rows * 100 > col("data_rows") * max_missing_pct


def _missing_required_names() -> Column:
    """Return the required column names missing from a profiled file, in ascending order."""
    names = [when(col(name).isNull(), name) for name in sorted(REQUIRED_NAMES)]
    return array_compact(array(*names))


def _header_message() -> Column:
    names = array_join(_missing_required_names(), "', '")
    empty_message = format_string("%s: Empty file", "file_name")
    missing_message = format_string("%s: Missing columns {'%s'}", "file_name", names)
    return when(col("header_fields") == 0, empty_message).when(
        names != "", missing_message
    )


def _rate_messages(max_missing_pct: float) -> list[Column]:
    messages = []
    for name in REQUIRED_NAMES:
        # format_number rounds half to even, whereas format_string would round half up.
        missing_pct = format_number(try_divide(name, "data_rows") * 100, 1)
        message = format_string(
            f"%s: {name} has %s%% missing values", "file_name", missing_pct
        )
        messages.append(
            when(_exceeds_missing_threshold(col(name), max_missing_pct), message)
        )
    return messages
