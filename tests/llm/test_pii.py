"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import size

from skyledger.llm.pii.boosting import fit_trees
from skyledger.llm.pii.examples import generate_annotated_examples
from skyledger.llm.pii.model import SpanModel, fit_default_model
from skyledger.llm.pii.redaction import find_pii, redact_pii
from skyledger.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_corpus, corpus_from_texts


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return fit_default_model(spark)


def collect_spans(spark, model, texts) -> list[list]:
    spans_df = find_pii(corpus_from_texts(spark, texts), model)
    return [row.spans for row in sorted(spans_df.collect())]


def test_base_spans_match_reference_rules_on_fuzzed_text(spark, model):
    parts = [
        "a@b.c",
        "_x@y-.z9",
        "@",
        ".",
        " ",
        "-",
        "+",
        "é",
        "\U0001f327",
        "\n",
        "0",
        "7",
        "256",
    ]
    parts += [
        "10.0.0.255",
        "1.2.3.0004",
        "4111 1111-1111 1111",
        "+1 (202) 555-0147",
        "0" * 14,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]

    for text, spans in zip(texts, collect_spans(spark, model, texts), strict=True):
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        sorted_expected = sorted(expected, key=lambda span: span[0])
        assert [span[:3] for span in spans if span.is_base] == sorted_expected, text


def test_model_finds_spans_missed_by_rules_in_held_out_examples(spark, model):
    examples = list(generate_annotated_examples(1500, seed=1))
    true_spans = {
        (e["doc_id"], s["start"], s["end"]) for e in examples for s in e["spans"]
    }
    detected = collect_spans(spark, model, [example["text"] for example in examples])
    base_spans, model_spans = (
        {
            (n, s.start, s.end)
            for n, spans in enumerate(detected)
            for s in spans
            if s.is_base == is_base
        }
        for is_base in (True, False)
    )
    assert len(model_spans & true_spans) / len(model_spans) > 0.95
    assert len(model_spans & true_spans) / len(true_spans - base_spans) > 0.9


def test_redaction_uses_context_and_preserves_other_text(spark, model):
    pii_cases = {
        "\U0001f327 call 212-555-0147 now": "\U0001f327 call [PHONE] now",
        "jo [at] example [dot] org, jo@example.org": "[EMAIL], [EMAIL]",
        "SSN 219-09-9999; password=hunter2024 é": "SSN [SSN]; password=[SECRET] é",
        "pay GB82 WEST 1234 5698 7654 32 today": "pay [IBAN] today",
        "me@10.0.0.1 is in two spans": "[EMAIL][IP] is in two spans",
    }
    non_pii = [
        "order 212-555-0147 shipped",
        "on 2024-03-15 at 12:30:45",
        "commit " + "3fa9c" * 8,
    ]
    cases = pii_cases | dict(zip(non_pii, non_pii))
    redacted_df = redact_pii(corpus_from_texts(spark, cases), model).select(
        "doc_id", "text"
    )
    assert_rows(redacted_df, *enumerate(cases.values()))


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark, model):
    runs = [
        "7" * 200_000,
        "a" * 200_000,
        "a." * 100_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
    ]
    detected = collect_spans(spark, model, [*runs, "a@b.cd " * 5000])
    assert [sum(span.is_base for span in spans) for spans in detected] == [
        0,
        0,
        0,
        0,
        1,
        5000,
    ]
    assert detected[-1][-1].end == 7 * 5000 - 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_spans_and_are_unchanged(spark, model, rows):
    docs = edge_case_corpus(spark, rows)
    span_counts_df = find_pii(docs, model).select("doc_id", size("spans"))
    assert_rows(span_counts_df, *((row[0], 0) for row in rows))
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert_rows(redacted_df.select("doc_id", "text"), *(row[:2] for row in rows))


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 90, (600, 4))
    labels = (features[:, 0] > 30) ^ (features[:, 2] > 20)
    trees = fit_trees(features, labels, count=10, depth=3)
    assert ((trees.margins(features) > 0) == labels).all()

    df = create_small_df(spark, zip(features.tolist()), "features array<int>")
    margins = [margin for (margin,) in df.select(trees.margin(df.features)).collect()]
    np.testing.assert_allclose(margins, trees.margins(features))
