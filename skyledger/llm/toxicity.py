"""Lexicon-based toxicity scoring, using the weight of a text's abusive terms per word.

Labeled documents extend the seed lexicon to the corpus's own languages and slang, and calibrate
the score. A score depends only on the model and the text.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    least,
    left,
    lit,
    log,
    make_valid_utf8,
    pandas_udf,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.numbers import total
from skyledger.llm.corpus import get_consistent_labels, bounded_sample
from skyledger.llm.expressions import shingles, text_or_empty, split_words
from skyledger.llm.folding import fold
from skyledger.llm.lexicon import PASSAGE_WORDS, SEED_WEIGHTS, Lexicon
from skyledger.llm.logistic import LogisticModel, fit_logistic, sigmoid
from skyledger.storage import materialize

DEFAULT_THRESHOLD = 0.3
DEFAULT_TRAINING_ROWS = 20_000
DEFAULT_MAX_TERMS = 20_000

# A learned term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 10
# A word matching a learned stem is exempt if its lift stays below this with one more toxic use.
_HARMLESS_LIFT = 5
_STEM_LENGTHS = (4, 12)
# A stem must branch: each next letter must account for less than this share of its toxic uses.
_MAX_BRANCH_SHARE = 0.7
_PADDING_CHOICES = (10, 25, 50, 100, 150, 200, 400)
_PEAK_SHARE_CHOICES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibration curve that maps a text's weight per word to its score.

    ``padding`` is added to the word count as smoothing, so one hit does not flag a short text. The
    most toxic passage is weighted by ``peak_share``, so a long text does not dilute it. The default
    curve reaches 0.3 at about one strong term per hundred words.
    """

    lexicon: Lexicon = Lexicon(SEED_WEIGHTS)
    padding: int = 50
    peak_share: float = 0.5
    curve: LogisticModel = LogisticModel(-4.0, (320.0,))

    def density(self, stats: Column) -> Column:
        """Return the smoothed weight per word from the output of :meth:`Lexicon.measure`."""
        overall = stats["weight"] / (stats["words"] + self.padding)
        peak = stats["peak"] / (
            least(stats["words"], lit(PASSAGE_WORDS)) + self.padding
        )
        return overall * (1 - self.peak_share) + peak * self.peak_share

    def score(self, stats: Column) -> Column:
        """Return the probability that a text is toxic."""
        return sigmoid(self.curve.log_odds([self.density(stats)]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ToxicityModel.lexicon,
    training_rows: int = DEFAULT_TRAINING_ROWS,
    max_terms: int = DEFAULT_MAX_TERMS,
) -> ToxicityModel:
    """Learn words, stems, stem exceptions and the calibration curve from ``doc_id`` and ``label``.

    At most ``training_rows`` labeled documents, sampled by hash, are used to learn at most
    ``max_terms`` terms and as many exceptions. Null and conflicting labels are ignored. The default
    curve is kept if toxicity does not increase with lexicon weight, for example when there are no
    labels.
    """
    examples = _training_examples(docs, labels, training_rows)
    lexicon = _extend_lexicon(seed, examples, max_terms)
    stats_df = examples.select("label", lexicon.measure(col("folded")).alias("found"))
    param_grid = product(_PADDING_CHOICES, _PEAK_SHARE_CHOICES)
    candidates = [ToxicityModel(lexicon, *params) for params in param_grid]
    densities = [candidate.density(col("found")) for candidate in candidates]
    rows = bounded_sample(stats_df, training_rows).select("label", *densities).collect()
    y, *features = np.array(rows, float).reshape(-1, 1 + len(candidates)).T

    def calibrate(
        candidate: ToxicityModel, density: np.ndarray
    ) -> tuple[float, ToxicityModel]:
        curve = fit_logistic(density[:, None], y)
        return curve.loss(density[:, None], y), replace(candidate, curve=curve)

    _, best = min(map(calibrate, candidates, features), key=lambda result: result[0])
    return (
        best
        if len(set(y)) == 2 and best.curve.slopes[0] > 0
        else ToxicityModel(lexicon)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted``, ``hits`` and ``words`` for each row.

    ``predicted`` is 1 when the score is at least ``threshold``. The full text is matched, with no
    shuffle. Null or empty text scores like any text without hits. Duplicate rows and null ids are
    scored normally, other columns are ignored, and empty input returns an empty result.
    """
    stats_df = docs.select("doc_id", model.lexicon.measure(col("text")).alias("found"))
    score = model.score(col("found"))
    predicted = (score >= threshold).cast("int").alias("predicted")
    return stats_df.select(
        "doc_id", score.alias("score"), predicted, "found.hits", "found.words"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` predicts to be clean, with columns unchanged."""
    stats = model.lexicon.measure(col("text")).alias("found")
    stats_df = docs.select(struct("*").alias("row"), stats)
    return stats_df.where(model.score(col("found")) < threshold).select("row.*")


def _training_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return normalized, labeled texts, dropping near-duplicates so no one text biases the fit."""
    valid_labels = get_consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, max_rows))
    labeled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")

    @pandas_udf("string")
    def fold_texts(texts: pd.Series) -> pd.Series:
        return texts.map(fold)

    folded = labeled.select(
        "label", fold_texts(make_valid_utf8(text_or_empty())).alias("folded")
    )
    hashes = transform(shingles(split_words(col("folded")), 5), lambda s: xxhash64(s))
    deduplicated = folded.groupBy("label", array_min(hashes)).agg(
        F.min("folded").alias("folded")
    )
    return materialize(deduplicated.select("label", "folded"), "examples")


def _extend_lexicon(seed: Lexicon, examples: DataFrame, max_terms: int) -> Lexicon:
    """Add the words and stems that are significantly overrepresented in toxic texts.

    A term's weight is the share of its toxic occurrences not explained by its rate in clean texts.
    Harmless words that happen to match a stem become exceptions, unless the seed lists them.
    """
    vocabulary = materialize(_count_words(examples), "vocabulary")
    totals = vocabulary.agg(F.count("*"), total("toxic"), total("clean"))
    vocab_size, total_toxic, total_clean = totals.first()
    if not total_toxic or not total_clean:
        return seed

    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (pooled_rate * class_total))).otherwise(0.0)
        for count, class_total in ((toxic, total_toxic), (clean, total_clean))
    )
    lift = (toxic / total_toxic) / ((clean + 1) / total_clean)
    is_harmless = (toxic + 1) / total_toxic < _HARMLESS_LIFT * clean / total_clean
    toxic_terms = (
        vocabulary.unionByName(_stems(vocabulary, is_harmless))
        .where((lift >= _MIN_LIFT) & (log_likelihood_ratio >= math.log(vocab_size)))
        .where(col("first") != col("last"))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    toxic_terms = materialize(
        toxic_terms.select("term", (1 - 1 / lift).alias("weight")), "terms"
    )

    harmless_terms = (
        _with_stems(vocabulary.where(is_harmless))
        .join(
            broadcast(toxic_terms.select(col("term").alias("stem"))),
            "stem",
            "left_semi",
        )
        .select("term", "clean")
        .distinct()
        .orderBy(clean.desc(), "term")
        .limit(max_terms)
    )
    exceptions = (
        term for term, _ in harmless_terms.collect() if term not in seed.weights
    )
    weights = {**seed.weights, **dict(sorted(toxic_terms.collect()))}
    return Lexicon(weights, (*seed.exceptions, *exceptions))


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``term`` in ``toxic`` and ``clean`` texts.

    The toxic count is capped at the number of distinct trigrams starting with the term. Otherwise
    every word of a passage shared by toxic texts would look significant. ``first`` and ``last`` are
    the min and max hash of the term's toxic texts, and differ if it occurs in more than one.
    """
    folded, label = col("folded"), col("label")
    hashed = examples.withColumn("mark", when(label == 1, xxhash64(folded)))
    terms = hashed.select(
        label, "mark", explode(array_distinct(split_words(folded))).alias("term")
    )
    trigrams = (
        examples.where(label == 1)
        .select(
            explode(shingles(split_words(concat(folded, lit(". ."))), 3)).alias(
                "phrase"
            )
        )
        .distinct()
        .withColumn("term", substring_index("phrase", " ", 1))
    )
    return (
        terms.unionByName(trigrams, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            least(total(label), F.count("phrase")).alias("toxic"),
            total(1 - label).alias("clean"),
            F.min("mark").alias("first"),
            F.max("mark").alias("last"),
        )
    )


def _with_stems(vocabulary: DataFrame) -> DataFrame:
    """Explode each term into one row per matching ``stem``, with a trailing ``*`` wildcard."""
    min_length, max_length = _STEM_LENGTHS
    term = col("term")
    lengths = sequence(lit(min_length), least(F.length(term), lit(max_length)))
    stems = transform(lengths, lambda length: concat(left(term, length), lit("*")))
    return vocabulary.where(F.length(term) >= min_length).withColumn(
        "stem", explode(stems)
    )


def _stems(vocabulary: DataFrame, is_harmless: Column) -> DataFrame:
    """Aggregate counts for prefixes shared by several words, to match unseen inflections.

    A stem may itself be a harmless word, so only longer words count toward it. A stem is dropped
    as too general if at least a third of its next letters lead to harmless words.
    """
    term = col("term")
    stem = col("stem")
    total_toxic = F.sum("toxic")
    agg_funcs = {"toxic": F.sum, "clean": F.sum, "first": F.min, "last": F.max}
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    is_branching = F.max("toxic") < total_toxic * _MAX_BRANCH_SHARE
    is_specific = 3 * count_if(is_harmless) < F.count("*")
    return (
        _with_stems(vocabulary)
        .where(F.length(term) >= F.length(stem))
        .groupBy(stem, substring(term, F.length(stem), 1))
        .agg(*agg_exprs)
        .groupBy(stem.alias("term"))
        .agg(*agg_exprs, (is_branching & is_specific).alias("is_stem"))
        .where("is_stem")
        .drop("is_stem")
    )
