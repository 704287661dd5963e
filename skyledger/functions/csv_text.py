"""Helpers for parsing CSV lines and fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from skyledger.schema import MISSING_TOKENS

# The NaN and infinity literals accepted as numeric values.
_NON_FINITE = r"\A(NaN|-?Inf(inity)?)\z"

BYTE_ORDER_MARK = "\ufeff"

# Matches a comma followed by a field, either quoted or extending to the next comma.
_FIELD = r',(?:"((?:[^"]++|"")*+)"(?![^,])|([^,]*))'


def strip_carriage_return(text: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF lines on LF. A lone CR becomes null."""
    stripped = when(text != "\r", left(text, length(text) - 1))
    return when(text.endswith("\r"), stripped).otherwise(text)


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and tabs. Most lines short-circuit before the regex."""
    return (line < "!") & line.rlike(r"\A[ \t]*\z")


def split_lines(text: Column) -> Column:
    """Split file contents into non-blank lines, stripping line endings and any byte-order mark."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    normalised = replace(concat(without_bom, lit("\n")), lit("\r\n"), lit("\n"))
    return F.filter(split(normalised, "\n"), lambda line: ~is_blank(line))


def split_fields(line: Column) -> Column:
    """Split a line into any number of fields. Only lines with quotes incur the regex cost."""
    newline_delimited = regexp_replace(concat(lit(","), line), _FIELD, "\n$1$2")
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, r"\n")).otherwise(split(line, ","))


def split_fields_py(line: str) -> list[str]:
    """Split a single line into fields. Pure-Python equivalent of :func:`split_fields`."""
    fields = re.findall(_FIELD, f",{line}")
    return [(quoted or unquoted).replace('""', '"') for quoted, unquoted in fields]


def is_missing(field: Column) -> Column:
    """Check whether a field is null, empty or a missing-value token such as ``NA``."""
    return field.isNull() | field.isin("", *MISSING_TOKENS)


def parse_number(field: Column) -> Column:
    """Parse a field as a double, returning null if it is invalid.

    A plain cast would also accept ``nan`` and ``inf`` case-insensitively. These are the only
    castable strings containing an n, so checking for that letter is enough to detect them.
    """
    contains_n = field.contains("n") | field.contains("N")
    return when(~contains_n | field.rlike(_NON_FINITE), field).try_cast("double")
