import math
import re
from itertools import combinations

import pytest

from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.llm.licenses import (
    WINDOW_SHINGLES,
    WINDOW_STEP,
    Bands,
    min_guaranteed_similarity,
    collision_probability,
    find_notices,
    scan_licenses,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
)


def shingle_set(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def detect_licenses(spark, texts) -> list[list[str]]:
    return [
        row.licenses
        for row in sorted(scan_licenses(corpus_from_texts(spark, texts)).collect())
    ]


def test_detects_exact_license_within_family_at_any_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 7, 8, 9)]
    texts = [
        f"{random_text(n, offset)} {t.text} {random_text(n, n % 3)}"
        for n, (t, offset) in enumerate(cases)
    ]
    assert detect_licenses(spark, texts) == [
        [template.license] for template, _ in cases
    ]


def test_detection_ignores_formatting_and_rejects_scattered_words(spark):
    texts = [
        "// LICENSED UNDER THE\n// APACHE LICENSE,\n// VERSION 2.0; all rights reserved",
        f"{random_text(1, 40_000)} Released under the MIT License.",
        f"under the MIT {random_text(1, 200)} the MIT License",
        "All rights were reserved for a driving license.",
    ]
    expected = [["Apache-2.0", "LicenseRef-All-Rights-Reserved"], ["MIT"], [], []]
    assert detect_licenses(spark, texts) == expected


def test_edited_notice_detection_matches_brute_force(spark):
    templates = [
        LicenseTemplate(f"L{n}", f"F{n}", random_text(n, 8 + 6 * n)) for n in range(8)
    ]
    texts = []
    for doc_id in range(240):
        words = templates[doc_id % 8].text.split()
        for edit in range(doc_id % 5):
            words[(doc_id + 13 * edit) % len(words)] = "edited"
        texts.append(
            " ".join(
                [
                    random_text(100 + doc_id, doc_id % 11),
                    *words,
                    random_text(500 + doc_id, 9),
                ]
            )
        )
    containment_scores = (
        (
            doc_id,
            t.license,
            len(shingle_set(t.text) & shingle_set(text)) / len(shingle_set(t.text)),
        )
        for doc_id, text in enumerate(texts)
        for t in templates
    )
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert 100 < len(expected) < 200
    assert_rows(find_notices(corpus_from_texts(spark, texts), templates), *expected)


@pytest.mark.parametrize("size", range(1, 17))
def test_best_window_meets_guaranteed_similarity_under_worst_case_edits(size):
    def jaccard_similarity(start: int, intact: tuple[int, ...]) -> float:
        overlap = sum(
            start <= position < start + WINDOW_SHINGLES for position in intact
        )
        return overlap / (WINDOW_SHINGLES + min(size, WINDOW_SHINGLES) - overlap)

    min_similarity = min(
        max(
            jaccard_similarity(start, intact)
            for start in range(-offset, size, WINDOW_STEP)
        )
        for intact in combinations(range(size), math.ceil(0.8 * size))
        for offset in range(WINDOW_STEP)
    )
    bands = Bands.for_recall([1, size], 0.8, 0.999)
    assert min_similarity >= min_guaranteed_similarity(size, 0.8)
    assert collision_probability(min_similarity, bands.count, bands.rows[1]) >= 0.999


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (None, "CC BY 4.0")], []], ids=["odd", "empty"]
)
def test_rows_with_same_doc_id_share_license_matches(spark, rows):
    expected = [(row[0], float(row[0] is None)) for row in rows]
    assert_rows(
        scan_licenses(edge_case_corpus(spark, rows)).drop("licenses"), *expected
    )


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            corpus_from_texts(spark, []), [LicenseTemplate("MIT", "MIT", "MIT License")]
        )
