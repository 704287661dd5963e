import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.bin_slack import solve_subset_sum, plan_windows
from skyledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from skyledger.llm.queries import TOKENIZER_FILE
from skyledger.llm.tokens import TextEncoder, WordEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
)

END_ID, PAD_ID = 2, 7

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=6)


@pytest.fixture(scope="module")
def word_tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(word_tokenizer) -> tuple[TextEncoder, WordEncoder]:
    definition = word_tokenizer.read_text(encoding="utf-8")
    return TextEncoder(definition), WordEncoder(definition)


@given(histograms, st.integers(0, 60))
@settings(deadline=None)
def test_subset_sum_minimizes_slack(counts, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    assert sum(subset.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert subset <= Counter(counts)


@given(histograms)
def test_plan_uses_each_piece_exactly_once(histogram):
    plan = list(plan_windows(histogram, 40))
    used_counts = Counter(
        length for pieces, n in plan for length in list(pieces.elements()) * n
    )
    assert used_counts == histogram
    assert all(sum(pieces.elements()) <= 40 for pieces, _ in plan)


def test_plan_for_billions_of_pieces_is_compact_with_high_utilization():
    rng = random.Random(0)
    histogram = {n: int(1e9 * rng.uniform(0.5, 1) / (n + 200)) for n in range(1, 1025)}
    plan = list(plan_windows(histogram, 1024))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 2 * 1024
    assert total_tokens / (1024 * sum(pattern.windows for pattern in plan)) > 0.999


EDGE_CASE_STRINGS = [
    "\x01",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\u0301",
    "'s",
    "Σ",
    "<|endoftext|>",
    "a",
]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None)
def test_word_encoder_matches_text_encoder(encoders, texts):
    expected_ids, actual_ids = (
        encoder.encode(pa.array(texts)).to_pylist() for encoder in encoders
    )
    assert actual_ids == expected_ids


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 400)
    word_encoder = WordEncoder(encoders[0].definition)
    for seed in range(4):
        texts = pa.array(["skipped", random_text(seed, 300)])[1:]
        assert (
            word_encoder.encode(texts).to_pylist()
            == encoders[0].encode(texts).to_pylist()
        )


@pytest.mark.parametrize(
    ("file", "by_word", "rows"),
    [
        (TOKENIZER_FILE, True, EDGE_CASE_ROWS),
        ("byte_bpe_50k.json", False, EDGE_CASE_ROWS),
        (TOKENIZER_FILE, True, []),
    ],
    ids=["by word", "whole texts", "empty"],
)
def test_token_ids_round_trip_through_packing(
    spark, word_tokenizer, file, by_word, rows
):
    path = str(word_tokenizer.with_name(file))
    capacity = 500
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for start in range(0, len(ids), capacity):
            expected[doc_id, start, len(ids), *ids[start : start + capacity]] += 1

    pieces_df = chunk_documents(
        edge_case_corpus(spark, rows), path, END_ID, capacity, by_word
    )
    packed_df = pack_pieces(pieces_df, capacity)
    sequences = {
        row[0]: row for row in assemble_sequences(packed_df, PAD_ID, capacity).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequence_lengths)))
    assert all(
        row.length == sequence_lengths[seq_id] <= capacity
        for seq_id, row in sequences.items()
    )


def test_packing_fills_windows_where_first_fit_leaves_gaps(spark, word_tokenizer):
    docs = corpus_from_texts(
        spark, ["a " * (length - 1) for length in [5, 4, 4, 3, 2, 2] * 20]
    )
    pieces_df = chunk_documents(docs, str(word_tokenizer), END_ID, 10, by_word=True)
    assert pack_pieces(pieces_df, 10).select("sequence_id").distinct().count() == 40


@pytest.mark.parametrize(("length", "padding"), [(4, 0), (5, 11), (16, 0)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, word_tokenizer, length, padding
):
    pieces_df = chunk_documents(
        corpus_from_texts(spark, ["a " * (length - 1)]), str(word_tokenizer), END_ID, 16
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces_df, 16), PAD_ID, 16).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert ids[length - 1 :] == [END_ID] + [PAD_ID] * padding
