"""Column expression helpers for strings and arrays. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace (space, tab, LF, VT, FF and CR).
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalising them."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercased alphanumeric terms from text."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def shingles(tokens: Column, shingle_size: int) -> Column:
    """Return space-joined n-grams of ``shingle_size`` tokens. Shorter input yields one shingle."""

    def build_shingles(token_array: Column) -> Column:
        starts = sequence(
            lit(1), greatest(F.size(token_array) - shingle_size + 1, lit(1))
        )
        return transform(
            starts,
            lambda start: array_join(F.slice(token_array, start, shingle_size), " "),
        )

    return let(tokens, build_shingles)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression in ``text``."""
    return regexp_count(text, lit(pattern))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would re-evaluate it at each use in a lambda."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array with an associative function, such as prefix sums.

    The stride doubles in each pass (Hillis and Steele, 1986). Appending one result at a time would
    copy the array for each element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def run_scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(F.size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, run_scan)


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count elements ``<= value`` in an ascending array of length ``size`` using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return aggregate(complex_lit(steps, "array<int>"), lit(0), advance)


def hex64(number: Column | str) -> Column:
    """Format the 64 bits of a ``bigint`` as 16 lowercase hexadecimal digits."""
    return format_string("%016x", number)


def complex_lit(value: object, data_type: str) -> Column:
    """Create an array or map literal of any size and depth, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records, evaluated entirely in the JVM."""
    records_array = complex_lit(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))
