"""Test that documents whose lengths pack poorly are split to meet the padding limit."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.bin_slack import plan_windows, plan_with_splits
from skyledger.llm.queries import (
    END_OF_DOCUMENT_ID,
    MAX_PADDING,
    TOKENIZER_FILE,
    pack_documents,
)
from tests.llm.corpora import corpus, random_text


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**9), max_size=12),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_plan_meets_padding_limit_and_preserves_all_tokens(histogram, max_padding):
    splits, patterns = plan_with_splits(histogram, 100, max_padding)

    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    unassigned = Counter()
    for length, count in histogram.items():
        for part in splits.get(length, [length]):
            unassigned[part] += count
    for pieces, windows in patterns:
        assert sum(pieces.elements()) <= 100
        unassigned.subtract(
            {length: count * windows for length, count in pieces.items()}
        )
    assert not any(unassigned.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(windows for _, windows in patterns) <= math.ceil(
        total_tokens * (1 + max_padding) / 100
    )


def test_lengths_that_pack_well_are_not_split():
    histogram = {60: 1000, 39: 1000}
    assert plan_with_splits(histogram, 100, 0.02) == (
        {},
        list(plan_windows(histogram, 100)),
    )


def test_length_just_over_half_capacity_is_split_once():
    assert plan_with_splits({2049: 10**9}, 4096, 0.02).cuts == {2049: [2047, 2]}


@pytest.mark.parametrize("max_padding", [-0.1, math.nan, math.inf])
def test_rejects_invalid_max_padding(max_padding):
    with pytest.raises(ValueError):
        plan_with_splits({}, 100, max_padding)


def test_hard_to_pack_documents_meet_padding_limit_and_preserve_token_ids(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = [*[random_text(1, 850)] * 40, random_text(2, 2500), None]

    pieces = pack_documents(corpus(spark, enumerate(texts))).toArrow().to_pandas()

    assert pieces.doc_tokens[pieces.doc_id == 0].between(2049, 3000).all()
    assert list(pieces.ids_crc32) == list(map(zlib.crc32, pieces.ids))
    for doc_id, text in enumerate(texts):
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        assert b"".join(doc_pieces.ids) == np.array(ids, "<u4").tobytes()
        assert list(doc_pieces.start) == list(
            doc_pieces.length.cumsum() - doc_pieces.length
        )
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert (sequences.length.cumsum() - pieces.length).equals(
        pieces.offset.rename("length")
    )
    assert sequences.length.sum().max() <= 4096
    assert len(sequences) <= math.ceil(pieces.length.sum() * (1 + MAX_PADDING) / 4096)
