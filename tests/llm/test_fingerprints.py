import math
import unicodedata
from collections import Counter

import pytest
import xxhash

from skyledger.llm.fingerprints import find_neighbours, fingerprint_texts
from skyledger.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    clustered_fingerprints,
    distance,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
    to_signed_int64,
)


def weighted_simhash(text: str | None) -> int:
    normalized_chars = (
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    )
    bit_weights = [0] * 64
    for term, count in Counter("".join(normalized_chars).split()).items():
        weight = round(min(len(term), 10) * (1 + math.log(count)))
        term_hash = xxhash.xxh64(term.encode(), seed=42).intdigest()
        for bit in range(64):
            bit_weights[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_match_brute_force(spark, rows):
    expected = [
        (doc_id, weighted_simhash(text)) for doc_id, text in {row[:2] for row in rows}
    ]
    fingerprints_df = fingerprint_texts(edge_case_corpus(spark, rows))
    assert_rows(fingerprints_df, *expected)
    link_counts = [
        (doc_id, sum(distance(fp, other) <= 3 for _, other in expected) - 1)
        for doc_id, fp in expected
    ]
    assert_rows(
        find_neighbours(fingerprints_df).select("doc_id", "n_links"), *link_counts
    )


def test_hamming_distance_is_small_for_minor_edits_and_large_for_unrelated_text(spark):
    texts = [
        random_text(1, 500),
        random_text(1, 500).replace(" ", ",\n"),
        random_text(1, 495),
        random_text(2, 500),
    ]
    fingerprints = dict(fingerprint_texts(corpus_from_texts(spark, texts)).collect())
    assert fingerprints[0] == fingerprints[1]
    assert (
        distance(fingerprints[0], fingerprints[2])
        <= 5
        < 20
        <= distance(fingerprints[0], fingerprints[3])
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "chunk_rows"),
    [(3, 3, 128), (3, 1, 4), (5, 2, 16), (0, 1, 4)],
)
def test_finds_each_neighbour_within_radius_exactly_once(
    spark, radius, key_blocks, chunk_rows
):
    distinct = clustered_fingerprints(300)
    rows = list(enumerate(distinct + [distinct[7]] * 150))
    df = create_small_df(spark, rows, "doc_id bigint, fingerprint bigint").repartition(
        3
    )

    actual = find_neighbours(df, radius, key_blocks, chunk_rows).collect()

    assert len(actual) == len(rows)
    for doc_id, fp, class_id, n_links, near_classes in actual:
        neighbour_ids = [
            i for i, other in enumerate(distinct) if 0 < distance(fp, other) <= radius
        ]
        assert class_id == distinct.index(fp)
        assert n_links == sum(distance(fp, other) <= radius for _, other in rows) - 1
        assert near_classes == (neighbour_ids if doc_id == class_id else None)
