"""Train, calibrate and apply the classifier for candidate PII spans."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, explode, struct, xxhash64

from skyledger.llm.corpus import bounded_sample
from skyledger.llm.expressions import complex_lit, create_literal_df, text_or_empty
from skyledger.llm.logistic import LogisticModel, fit_logistic, sigmoid
from skyledger.llm.pii.boosting import BoostedTrees, fit_trees
from skyledger.llm.pii.examples import generate_annotated_examples
from skyledger.llm.pii.features import extract_features
from skyledger.llm.pii.patterns import KINDS, candidate_matches
from skyledger.storage import materialize

DEFAULT_TRAINING_ROWS = 50_000
DEFAULT_EXAMPLES = 5000
# Assumed cost of a false negative (missed PII) relative to a false positive (needless redaction).
DEFAULT_MISS_COST = 2.0

ANNOTATED_FIELDS = "doc_id: bigint, text: string, spans: array<struct<kind: string, start: int, end: int>>"

_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree classifier with probability calibration and a threshold per PII kind."""

    trees: BoostedTrees
    calibration: LogisticModel
    thresholds: Mapping[str, float]

    def probability(self, match: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        return sigmoid(
            self.calibration.log_odds([self.trees.margin(extract_features(match))])
        )

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a candidate of this kind is redacted."""
        return complex_lit(dict(self.thresholds), "map<string, double>")[kind]


def fit_default_model(
    spark: SparkSession, num_examples: int = DEFAULT_EXAMPLES
) -> SpanModel:
    """Fit a model on the built-in synthetic examples. The result is deterministic."""
    return fit_span_model(
        create_literal_df(
            spark, generate_annotated_examples(num_examples), ANNOTATED_FIELDS
        )
    )


def fit_span_model(
    annotated: DataFrame,
    training_rows: int = DEFAULT_TRAINING_ROWS,
    miss_cost: float = DEFAULT_MISS_COST,
) -> SpanModel:
    """Fit a model on at most ``training_rows`` candidates from rows with ``ANNOTATED_FIELDS``.

    A candidate is positive if an annotated span has the same kind, start and end. Two thirds of
    the texts train the trees; the rest are held out for calibration and threshold selection.
    """
    match = col("match")
    span = struct(match["kind"], match["start"], match["end"])
    candidates = annotated.withColumn(
        "match", explode(candidate_matches(text_or_empty()))
    ).select(
        xxhash64("text").alias("draw"),
        array_contains("spans", span).eqNullSafe(True).alias("label"),
        "match",
    )
    sample_df = bounded_sample(materialize(candidates, "candidates"), training_rows)
    sample_rows = sample_df.select(
        "draw", "match.kind", "label", extract_features(match)
    ).collect()
    if not sample_rows:
        raise ValueError("The annotated texts hold no candidate to learn from")
    text_hashes, kinds, labels, features = map(np.array, zip(*sample_rows))
    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])

    kinds, labels, margins = (
        kinds[is_holdout],
        labels[is_holdout],
        trees.margins(features[is_holdout])[:, None],
    )
    calibration = fit_logistic(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        is_redacted = probabilities >= threshold
        error_cost = np.sum(is_redacted & ~labels) + miss_cost * np.sum(
            ~is_redacted & labels
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)
