"""Tests for toxicity scoring. All abusive text and its obfuscated variants are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from skyledger.llm.folding import fold
from skyledger.llm.lexicon import Lexicon
from skyledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import assert_rows, explain_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_labels,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You, IDIOT!!", " you idiot "),
        ("1d10t st00p!d $cum tr@sh a$$", " idiot stoopid scum trash ass "),
        ("іdіоt ΜΟRON ｌｏｓｅｒ", " idiot moron loser "),
        ("íd\u200bíot Straße", " idiot strasse "),
        ("@name 455 $20 trash$$$", " name 455 20 trash "),
        ("", " "),
    ],
)
def test_fold_normalizes_text(text, folded):
    assert fold(text) == folded


def test_lexicon_matches_whole_words_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {"loser": 1, "trash": 0.5, "idiot*": 0.25, "idiot child": 2}, ["trash can"]
    )
    cases = {
        "loser loser 1oser": (3, 3, 3),
        "closer losers": (2, 0, 0),
        "trash, TRASH-can trash cannon": (5, 2, 1),
        "idiotic idiot\nchild": (3, 2, 2.25),
        None: (0, 0, 0),
    }
    matches_df = corpus_from_texts(spark, cases).select(
        "text", lexicon.measure(col("text")).alias("found")
    )
    metrics_df = matches_df.select("text", "found.words", "found.hits", "found.weight")
    assert_rows(metrics_df, *((text, *row) for text, row in cases.items()))


def test_score_is_length_normalized_and_counts_hits_at_end_of_text(spark):
    texts = [f"{random_text(1, num_words)} idiot moron" for num_words in (20, 2000)]
    texts.append(random_text(1, 50_000) + " moron" * 1000)
    scores_df = score_toxicity(corpus_from_texts(spark, texts))
    assert_rows(
        scores_df.select("doc_id", "predicted", "hits"),
        (0, 1, 2),
        (1, 0, 2),
        (2, 1, 1000),
    )


def test_long_text_is_flagged_for_clustered_but_not_scattered_hits(spark):
    scattered = " moron ".join(random_text(seed, 299) for seed in range(11))
    clustered = f"{random_text(0, 3289)}{' moron' * 10}"
    docs = corpus_from_texts(spark, [scattered, clustered])
    assert_rows(score_toxicity(docs).drop("score"), (0, 0, 10, 3299), (1, 1, 10, 3299))
    peak = ToxicityModel().lexicon.measure(col("text"))["peak"]
    assert_rows(docs.select("doc_id", peak), (0, 1), (1, 10))


def test_learned_stems_match_unseen_words_in_held_out_texts(spark):
    def make_text(seed: int) -> str:
        num_words = random.Random(seed).randint(30, 400)
        slurs = (
            f"zorg{random_text(1000 * seed + i, 1)}" for i in range(2 + num_words // 60)
        )
        return " ".join(
            [random_text(seed, num_words), *(slurs if seed % 5 == 0 else [])]
        )

    # Duplicates, boilerplate and one foreign-language text must not make benign words predictive.
    foreign_text = f"{make_text(10)} xyzzy{random_text(0, 300).replace(' ', ' xyzzy')}"
    boilerplate_texts = (
        f"{make_text(seed)} sent from my old phone" for seed in range(1000, 1250, 5)
    )
    texts = [
        *map(make_text, range(400)),
        *[make_text(5)] * 49,
        *boilerplate_texts,
        foreign_text,
    ]
    training_labels = [
        (doc_id, int("zorg" in texts[doc_id])) for doc_id in range(100, 500)
    ]
    docs = corpus_from_texts(spark, texts)

    model = fit_toxicity(docs, make_labels(spark, training_labels), seed=Lexicon({}))

    assert "zorg*" in model.lexicon.weights
    assert all(term.startswith("zorg") for term in model.lexicon.weights)
    held_out_df = score_toxicity(docs.filter("doc_id < 100"), model).select(
        "doc_id", "predicted"
    )
    assert_rows(held_out_df, *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)))


def test_benign_words_matching_learned_stem_become_exceptions(spark):
    def make_text(seed: int) -> str:
        slurs = (f"zorg{random_text(1000 * seed + i, 1)}" for i in range(6))
        benign_words = ["zorg"] * (seed % 2) + ["zorghum"] * (seed % 7 == 1)
        return " ".join(
            [random_text(seed, 100), *benign_words, *(slurs if seed % 5 == 0 else [])]
        )

    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    model = fit_toxicity(
        corpus_from_texts(spark, map(make_text, range(300))),
        labels_df,
        seed=Lexicon({}, ()),
    )

    assert set(model.lexicon.exceptions) == {"zorg", "zorghum"}
    unseen_df = corpus_from_texts(
        spark,
        [random_text(1, 100) + words * 6 for words in (" zorg zorghum", " zorgly")],
    )
    scores_df = score_toxicity(unseen_df, model)
    assert_rows(scores_df.select("doc_id", "predicted", "hits"), (0, 0, 0), (1, 1, 6))


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (None, "idiot moron")], []], ids=["odd", "empty"]
)
def test_unusable_labels_fall_back_to_default_model_for_edge_case_rows(spark, rows):
    docs = edge_case_corpus(spark, rows)
    model = fit_toxicity(
        docs, make_labels(spark, [(1, 0), (4, 0), (4, 1), (5, None), (None, 1)])
    )
    assert model == ToxicityModel()

    scores_df = score_toxicity(docs, model).filter(col("score").between(0, 1))
    expected = [(row[0], int(row[1] == "idiot moron")) for row in rows]
    assert_rows(scores_df.select("doc_id", "predicted"), *expected)
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), *(row[:2] for row in rows[:-1]))


def test_drop_toxic_evaluates_udf_once(spark):
    assert (
        explain_plan(drop_toxic(edge_case_corpus(spark))).count(") ArrowEvalPython")
        == 1
    )
