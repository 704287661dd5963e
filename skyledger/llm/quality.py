"""Score document quality with hierarchical empirical Bayes.

A classifier maps text statistics to evidence, expressed as a log likelihood ratio. The evidence
updates a prior estimated from the labels of the document's site: each path's positive rate is
shrunk towards its host's, and each host's towards the corpus rate. The shrinkage strength is
estimated from the between-site variance, so sites have no effect when they are uninformative.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    get,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    try_divide,
    try_parse_url,
    xxhash64,
)

from skyledger.functions.numbers import total
from skyledger.llm.corpus import get_consistent_labels, bounded_sample
from skyledger.llm.expressions import count_matches, let, text_or_empty, split_words
from skyledger.llm.logistic import LogisticModel, fit_logistic, sigmoid
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize

DEFAULT_THRESHOLD = 0.5
DEFAULT_TRAINING_ROWS = 50_000

# Minimum and maximum prior strength, as an equivalent number of labelled documents.
_STRENGTH_LIMITS = (1.0, 1e6)
# Smoothing term added to the word count, so that short texts cannot produce extreme ratios.
_PADDING = 5
_NUM_FEATURES = 9


@dataclass(frozen=True)
class SitePriors:
    """The corpus-wide positive rate, and the host and path prior strengths as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def url_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if the URL is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = DEFAULT_THRESHOLD,
    training_rows: int = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Estimate the probability that each document is high quality.

    ``labels`` holds ``doc_id`` and ``label`` for a subset of the documents. Returns one row per
    input row: ``doc_id``, ``score``, ``predicted`` (1 if the score is at least ``threshold``),
    the text's ``evidence``, ``host_prior`` and ``path_prior``. The classifier is fitted on at most
    ``training_rows`` labelled rows. Site rates use all labels except the document's own.

    Null text is treated as empty, and long text is never truncated. A null host or path forms its
    own group. Null and conflicting labels are ignored, and without labels every score is 0.5.
    Duplicate rows are each counted, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    features_df = docs.select(
        "doc_id",
        xxhash64(host).alias("host"),
        xxhash64(path).alias("path"),
        _shape_features(text_or_empty()).alias("features"),
    )
    joined_df = materialize(
        features_df.join(get_consistent_labels(labels), "doc_id", "left"), "features"
    )
    classifier = _fit_evidence(
        joined_df.filter(col("label").isNotNull()), training_rows
    )

    path_counts = joined_df.groupBy("host", "path").agg(
        count("*").alias("rows"),
        count("label").alias("path_labels"),
        total("label").alias("path_good"),
    )
    path_counts = materialize(path_counts, "paths")
    host_counts = path_counts.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum("path_labels").alias("host_labels"),
        F.sum("path_good").alias("host_good"),
    )
    host_lookup = Lookup(host_counts, ["host"], weight="paths")
    path_lookup = Lookup(
        host_lookup.attach(path_counts), ["host", "path"], weight="rows"
    )
    host_prior, path_prior = _posterior_rates(
        _estimate_priors(host_lookup.table, path_lookup.table)
    )

    evidence = classifier.log_odds([col("features")[i] for i in range(_NUM_FEATURES)])
    score = sigmoid(evidence + log(path_prior / (1 - path_prior)))
    return path_lookup.attach(joined_df).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        evidence.alias("evidence"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _shape_features(text: Column) -> Column:
    """Compute language-agnostic features that separate prose from menus, spam and boilerplate."""

    def build_features(tokens: Column) -> Column:
        smoothed_count = size(tokens) + _PADDING
        consecutive_repeats = F.filter(
            tokens, lambda word, i: word == get(tokens, i + 1)
        )
        duplicate_line_ratio = let(
            split(text, "\n"),
            lambda lines: 1 - size(array_distinct(lines)) / size(lines),
        )
        return array(
            log(smoothed_count),
            log1p(length(text) / smoothed_count),
            (size(array_distinct(tokens)) + _PADDING) / smoothed_count,
            size(consecutive_repeats) / smoothed_count,
            duplicate_line_ratio,
            log1p(count_matches(text, r"[!#$%&*+<=>@\\^_{|}~]+") / smoothed_count),
            log1p(count_matches(text, r"\p{Lu}{2,}") / smoothed_count),
            log1p(count_matches(text, r"[0-9]+") / smoothed_count),
            log1p(count_matches(text, r"[.?。](?!\S)") / smoothed_count),
        )

    return let(split_words(text), build_features)


def _fit_evidence(labelled: DataFrame, max_rows: int) -> LogisticModel:
    """Fit a classifier and subtract the sample's prior log odds, which the site priors replace."""
    sample_rows = bounded_sample(
        labelled.select("doc_id", "features", "label"), max_rows
    ).collect()
    features = np.array([row.features for row in sample_rows], float).reshape(
        -1, _NUM_FEATURES
    )
    labels = np.array([row.label for row in sample_rows], float)
    model = fit_logistic(features, labels, ridge=1.0)
    sample_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    return LogisticModel(model.intercept - math.log(sample_odds), model.slopes)


def _estimate_priors(host_counts: DataFrame, path_counts: DataFrame) -> SitePriors:
    num_labels, num_positive = host_counts.agg(
        total("host_labels"), total("host_good")
    ).first()
    corpus_rate = (num_positive + 1) / (num_labels + 2)
    host_rate = try_divide("host_good", "host_labels")
    return SitePriors(
        corpus_rate,
        _prior_strength(host_counts, "host", lit(corpus_rate), lit(num_labels)),
        _prior_strength(path_counts, "path", host_rate, col("host_labels")),
    )


def _prior_strength(
    site_counts: DataFrame, level: str, parent_rate: Column, num_parent_labels: Column
) -> float:
    """Estimate the precision of a beta-binomial model by the method of moments (Kleinman, 1973).

    The estimate is based on the overdispersion of site rates around their parent's rate. A site
    that holds most of its parent's labels cannot deviate much from it, so it is down-weighted.
    """
    num_labels = col(f"{level}_labels")
    num_positive = col(f"{level}_good")
    expected_dispersion = (
        parent_rate * (1 - parent_rate) * (1 - num_labels / num_parent_labels)
    )
    dispersion = num_labels * F.pow(num_positive / num_labels - parent_rate, 2)
    overdispersion, max_overdispersion = (
        site_counts.filter(num_labels > 0)
        .agg(
            total(dispersion - expected_dispersion),
            total(expected_dispersion * (num_labels - 1)),
        )
        .first()
    )
    min_strength, max_strength = _STRENGTH_LIMITS
    if overdispersion <= 0 or max_overdispersion <= 0:
        return max_strength
    return min(max(max_overdispersion / overdispersion - 1, min_strength), max_strength)


def _posterior_rates(priors: SitePriors) -> tuple[Column, Column]:
    """Return the leave-one-out posterior rates for a document's host and path.

    The host rate excludes the document's path. It serves as the prior for the path rate, which
    excludes the document's own label.
    """

    def shrink_rate(
        num_positive: Column, num_labels: Column, prior: Column | float, strength: float
    ) -> Column:
        return (num_positive + prior * strength) / (num_labels + strength)

    host = shrink_rate(
        col("host_good") - col("path_good"),
        col("host_labels") - col("path_labels"),
        priors.rate,
        priors.host_strength,
    )
    path = shrink_rate(
        col("path_good") - coalesce("label", lit(0)),
        col("path_labels") - col("label").isNotNull().cast("int"),
        host,
        priors.path_strength,
    )
    return host, least(path, lit(math.nextafter(1, 0)))
