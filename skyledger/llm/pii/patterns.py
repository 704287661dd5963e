"""Strict and loose PII regex patterns, with helpers to locate and validate their matches.

Quantifiers are possessive or bounded, and start only at the beginning of a character run. Matching
therefore takes linear time and cannot overflow the stack, even on a megabyte of digits.
"""

from collections.abc import Iterable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from skyledger.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

CHARACTERS_BEFORE = 40
CHARACTERS_AFTER = 12

_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_GENERATORS = [
    (
        "email",
        rf"(?i)(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,6}}",
    ),
    ("ip", rf"(?i)(?<!\d)\d{{1,3}}(?:{_DOT}\d{{1,3}}){{3}}(?!\d)"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    (
        "card",
        r"(?<!\w)(?:\d{13,19}|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{1,4}|\d{6}\1\d{4,5}))(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])\+?\(?\d{1,5}\)?(?:[ ./-]?\(?\d{2,5}\)?){0,4}[ ./-]?\d{2,5}(?!\w)",
    ),
    ("ssn", r"(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)"),
    (
        "secret",
        r"(?<![\w+/-])(?=[a-z_+/-]*+[A-Z\d][a-z_+/-]*+[A-Z\d])[\w+/-]{20,}+={0,2}",
    ),
    ("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+"""),
]


def base_matches(text: Column) -> Column:
    """Return each strict pattern's valid leftmost matches. Rejected matches are not rescanned."""

    def is_valid(match: Column) -> Column:
        kind, value = match["kind"], match["value"]
        num_digits = length(digits_of(value))
        return (
            when(kind == "ip", has_valid_octets(value))
            .when(kind == "card", num_digits.between(14, 19) & passes_luhn(value))
            .when(kind == "phone", num_digits.between(10, 15))
            .otherwise(True)
        )

    return F.filter(_locate_matches(text, _BASE_PATTERNS.items()), is_valid)


def candidate_matches(text: Column) -> Column:
    """Return PII candidates from the loose patterns. Matches of different patterns may overlap."""
    return _locate_matches(text, _GENERATORS)


def digits_of(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]", "")


def has_valid_octets(value: Column) -> Column:
    """Check that no number in a string exceeds 255."""
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def passes_luhn(value: Column) -> Column:
    """Check that a string's digits pass the Luhn checksum used by payment cards."""

    def compute_luhn_term(character: Column, i: Column) -> Column:
        scaled = (F.ascii(character) - ord("0")) * (i % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    reversed_digits = split(reverse(digits_of(value)), "")
    return (
        aggregate(transform(reversed_digits, compute_luhn_term), lit(0), add) % 10 == 0
    )


def passes_mod97(value: Column) -> Column:
    """Check that a string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return aggregate(characters, lit(0), update_remainder) == 1


def _locate_matches(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Return each match's ``kind``, ``value``, ``start``, ``end`` and ``before``/``after`` context.

    Spark returns matched strings without their offsets, so the offsets (in code points) are derived
    from the cumulative lengths of the matches and the gaps between them.
    """

    def search_pattern(kind: str, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, pattern).alias("gaps")
            result = struct(lit(kind).alias("kind"), values.alias("values"), gaps)
            return when(size(values) > 0, result)

        return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

    def build_matches(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: struct(
                result["kind"].alias("kind"),
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                substring(gaps[i], -CHARACTERS_BEFORE, CHARACTERS_BEFORE).alias(
                    "before"
                ),
                substring(gaps[i + 1], 1, CHARACTERS_AFTER).alias("after"),
            ),
        )

    results = array(*(search_pattern(kind, pattern) for kind, pattern in patterns))
    return flatten(
        transform(F.filter(results, lambda result: result.isNotNull()), build_matches)
    )
