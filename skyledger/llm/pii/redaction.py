"""Detect PII spans in each document and replace them with placeholders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from skyledger.llm.expressions import let, prefix_scan, text_or_empty
from skyledger.llm.pii.model import SpanModel
from skyledger.llm.pii.patterns import KINDS, base_matches, candidate_matches


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per input row, with spans sorted by start, then ``KINDS``.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, ``is_base`` and a
    ``probability`` (1 for base spans). Base spans are always kept. Accepted candidates nested in
    another span are dropped, and among candidates with identical offsets the most probable is kept.

    Null or empty text has no spans, and long text is searched in full. Duplicate rows and null IDs
    are processed normally, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", _detect_spans(text_or_empty(), model).alias("spans"))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are fully redacted, with one placeholder each. Null text stays null, and all
    other columns are unchanged.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        def rebuild_text(characters: Column, max_ends: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                length = greatest(end - start, lit(0))
                return array_join(F.slice(characters, start + 1, length), "")

            def build_segment(span: Column, i: Column) -> Column:
                gap = slice_text(coalesce(get(max_ends, i - 1), lit(0)), span["start"])
                return concat(gap, lit("["), upper(span["kind"]), lit("]"))

            suffix = slice_text(element_at(max_ends, -1), size(characters))
            return concat(array_join(transform(spans, build_segment), ""), suffix)

        running_max_ends = prefix_scan(spans["end"], greatest)
        redacted = let(
            split(text, ""),
            lambda chars: let(running_max_ends, lambda ends: rebuild_text(chars, ends)),
        )
        return when(size(spans) == 0, text).otherwise(redacted)

    return docs.withColumn(
        "text", let(_detect_spans(text_or_empty(), model), redact_spans)
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def build_span(match: Column, is_base: bool) -> Column:
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            match["kind"].alias("kind"),
            lit(is_base).alias("is_base"),
            (lit(1.0) if is_base else model.probability(match)).alias("probability"),
        )

    base_spans = transform(base_matches(text), lambda match: build_span(match, True))
    scored = transform(candidate_matches(text), lambda match: build_span(match, False))
    accepted = F.filter(
        scored, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    outermost_first = _sort_by(
        concat(base_spans, accepted),
        lambda span: [
            span["start"],
            -span["end"],
            ~span["is_base"],
            -span["probability"],
        ],
    )
    return _sort_by(
        let(outermost_first, _drop_nested_spans),
        lambda span: [span["start"], array_position(lit(list(KINDS)), span["kind"])],
    )


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["is_base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(prefix_scan(spans["end"], greatest), filter_spans)


def _sort_by(items: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        items, lambda item: struct(struct(*key_fn(item)), item.alias("item"))
    )
    return sort_array(keyed)["item"]
