import random

import numpy as np
import pandas as pd
import pytest

from skyledger.llm.logistic import fit_logistic
from skyledger.llm.quality import score_quality, url_host, url_section
from skyledger.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_labels,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
)


def collect_scores(docs, labels) -> pd.DataFrame:
    scores_df = score_quality(
        docs, make_labels(docs.sparkSession, labels), docs.source, docs.lang
    )
    return scores_df.toArrow().to_pandas().set_index("doc_id").sort_index()


def test_separates_low_quality_text_from_prose_in_held_out_rows(spark):
    # Synthetic corruptions that simulate low-quality text.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper(),
        lambda text: " ".join(word for word in text.split()[:20] for _ in range(8)),
    ]
    texts = [random_text(doc_id, 30 + doc_id % 170) for doc_id in range(600)]
    texts = [
        corruptions[n % 3](text) if n % 5 == 0 else text for n, text in enumerate(texts)
    ]
    labels = [int(doc_id % 5 > 0) for doc_id in range(600)]
    scores = collect_scores(
        corpus_from_texts(spark, texts), list(enumerate(labels))[200:]
    )
    assert list(scores.predicted[:200]) == labels[:200]


def test_site_priors_rank_identical_texts_with_shrinkage_for_sparse_sites(spark):
    # (host, path) -> (good, bad) label counts. Each site also has one unlabelled document.
    sites = {(f"good{n}", path): (19, 1) for n in range(6) for path in "xy"}
    sites |= {("spam", "x"): (1, 39), ("sparse", "x"): (0, 1), ("unseen", "x"): (0, 0)}
    sites |= {("good0", "forum"): (2, 18), ("spam", "new"): (0, 0)}
    labelled = [
        (site, label)
        for site, (good, bad) in sites.items()
        for label in [1] * good + [0] * bad
    ]
    rows = [*labelled, *((site, None) for site in sites)]
    docs = corpus(
        spark, [(n, "same", path, host) for n, ((host, path), _) in enumerate(rows)]
    )

    scores = collect_scores(
        docs, [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    )

    site_scores = dict(zip(sites, scores.score[len(labelled) :]))
    global_prior = (sum(label for _, label in labelled) + 1) / (len(labelled) + 2)
    assert site_scores["unseen", "x"] == pytest.approx(global_prior, abs=0.01)
    assert (
        site_scores["spam", "x"]
        < 0.1
        < site_scores["sparse", "x"]
        < global_prior
        < site_scores["good1", "x"]
    )
    assert (
        site_scores["spam", "new"] < 0.3
        and site_scores["good0", "forum"] < 0.5 < site_scores["good0", "x"]
    )
    # Leave-one-out: the sparse site's only label is excluded from that document's own prior.
    assert scores.path_prior[rows.index((("sparse", "x"), 0))] == pytest.approx(
        global_prior
    )


def test_site_priors_are_nearly_uniform_for_random_labels(spark):
    rng = random.Random(0)
    docs = corpus(spark, [(n, "same", str(n % 3), str(n % 50)) for n in range(3000)])
    scores = collect_scores(
        docs, [(doc_id, int(rng.random() < 0.7)) for doc_id in range(3000)]
    )
    assert scores.path_prior.std() < 0.02


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        (
            EDGE_CASE_ROWS,
            [(2, 0), (5, 1), (5, 1), (4, 0), (4, 1), (6, None), (None, 1)],
        ),
        (EDGE_CASE_ROWS, [(5, 1)]),
        (EDGE_CASE_ROWS, []),
        ([], [(1, 1)]),
    ],
    ids=["odd", "one class", "no labels", "empty"],
)
def test_edge_case_rows_get_valid_probabilities(spark, rows, labels):
    scores = collect_scores(edge_case_corpus(spark, rows), labels)
    assert len(scores) == len(rows) and scores.score.between(0, 1).all()
    assert labels or (scores.score == 0.5).all()


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org/forum/7?a=b/c",
        "http://m.example.org/top",
        "no url",
        None,
    ]
    df = create_small_df(spark, zip(urls), "url string")
    sites_df = df.select(
        url_host(df.url).alias("host"), url_section(df.url).alias("path")
    )
    assert_rows(
        sites_df, ("example.org", "forum"), ("m.example.org", ""), *[(None, None)] * 2
    )


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(5, 2, 50_000), np.full(50_000, 0.1)])
    labels = rng.random(50_000) < 1 / (1 + np.exp(4 - features[:, 0]))
    model = fit_logistic(features, labels)
    assert (model.intercept, *model.slopes) == pytest.approx((-4, 1, 0), abs=0.1)
