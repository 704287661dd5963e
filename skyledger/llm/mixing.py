"""Resample a corpus to target source weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, entropy balancing picks those
closest in relative entropy to sampling every document once. The rates are exponentially tilted,
``rate = min(max_copies, exp(multiplier * size))``, with one Lagrange multiplier per source. The
multipliers minimise a convex dual whose gradient is each source's word count minus its target.

This affects as few documents as possible: an upsampled source repeats its long documents first, and
a downsampled source drops them first. Per-source state stays in DataFrames throughout, so there is
no limit on the number of sources.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.numbers import total
from skyledger.llm.corpus import row_key, select_rows_by_key
from skyledger.llm.expressions import complex_lit, text_or_empty, split_words
from skyledger.llm.ranges import with_prefix_sums
from skyledger.operators.lookup import Lookup
from skyledger.operators.ordering import with_row_position
from skyledger.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_MAX_COPIES = 3

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100
# Fixed-point scale for rounding rates, so that sums are exact and independent of order.
_RATE_UNITS = 1 << 24
# A stratum is a prefixed source name, so that the null source has a non-null key and sorts last.
_NAMED, _UNNAMED = "+", "~"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = DEFAULT_MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight.
    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order. Each target is capped at ``max_copies`` times
    the source's word count, and the excess is redistributed to the other sources. A source's
    sampled word count differs from its target by less than the length of its longest document.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``rate``, ``copies`` and ``row_key``. The result does not depend on partitioning.

    Null is treated as a separate source and sorts last. Null or blank text has size 0 and is
    sampled once, unless its source's target is 0. Documents are never truncated. Duplicate rows and
    null ids get no special handling, and a hash seeded with ``seed`` breaks ties. Other columns are
    ignored, and empty input returns an empty result.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and max_copies must be at least 1"
        )
    stratum = coalesce(concat(lit(_NAMED), col("source")), lit(_UNNAMED))
    doc_sizes = docs.select(
        row_key("text", "source").alias("row_key"),
        stratum.alias("stratum"),
        F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    # Documents with the same source and size share a rate, so the solver only needs their count.
    size_counts = materialize(
        doc_sizes.groupBy("stratum", "size").count(), "size-counts"
    )
    sources = _with_targets(_weigh_sources(size_counts, weights), budget, max_copies)
    multipliers = _solve_dual(size_counts, sources, max_copies)

    rates = Lookup(multipliers, ["stratum"], weight="documents").attach(doc_sizes)
    rates = rates.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    return _round_rates(rates, seed).select(
        "row_key.doc_id", "size", "source_size", "target", "rate", "copies", "row_key"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = DEFAULT_MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weights, budget, max_copies, seed)
    return select_rows_by_key(docs, row_key("text", "source"), plan)


def _weigh_sources(size_counts: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its totals and ``weight``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, all finite and not negative")
    size = col("size")
    sources = size_counts.groupBy("stratum").agg(
        count("*").alias("cells"),
        F.sum("count").alias("documents"),
        F.sum(col("count") * size).alias("source_size"),
        coalesce(F.min(when(size > 0, size)), lit(1)).alias("shortest"),
    )
    if isinstance(weights, Mapping):
        strata = [_UNNAMED if name is None else _NAMED + name for name in weights]
        weight = complex_lit(dict(zip(strata, values)), "map<string, double>")[
            col("stratum")
        ]
        return materialize(
            sources.withColumn("weight", coalesce(weight, lit(0.0))), "sources"
        )
    index = ((col("row_position") - 1) % len(values)).cast("int")
    ranked = with_row_position(sources, ["stratum"])
    return ranked.withColumn(
        "weight", complex_lit(values, "array<double>")[index]
    ).drop("row_position")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, scaling up until the uncapped sources fill the budget."""
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, col("source_size"))),
            _exact_sum(when(~is_capped, col("weight"))),
        ).first()
        remaining_words = total_words * budget - capped_words * max_copies
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_words / uncapped_weight


def _solve_dual(
    size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``multiplier``, aggregating ``size_counts`` once per Newton step.

    Sources are disjoint, so the Hessian is diagonal. The rate cap makes the gradient non-smooth, so
    the solver falls back to bisection when a step leaves the bracket around the root.
    """
    # The root lies between 0 and the multiplier that gives the shortest document the source's mean
    # rate. A capped source needs exactly that value, so the bracket extends beyond it.
    log_mean_rate = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    bound = log_mean_rate / col("shortest")
    mean_size = greatest(col("source_size") / col("documents"), col("shortest"))
    is_capped = col("target") >= col("source_size") * max_copies
    state = sources.withColumns(
        {
            "multiplier": when(is_capped, bound).otherwise(
                log_mean_rate / mean_size / 2
            ),
            "low": least(bound * 2, lit(0.0)),
            "high": greatest(bound * 2, lit(0.0)),
            "is_solved": is_capped,
        }
    )
    rate = _sampling_rate(max_copies)
    num_words = col("count") * col("size") * rate
    for _ in range(_MAX_NEWTON_STEPS):
        state_lookup = Lookup(state, ["stratum"], weight="cells")
        if state_lookup.table.filter(~col("is_solved")).isEmpty():
            return state_lookup.table
        derivatives = (
            state_lookup.attach(size_counts)
            .groupBy(*state.columns)
            .agg(
                (_exact_sum(num_words) - col("target")).alias("gradient"),
                _exact_sum(when(rate < max_copies, num_words * col("size"))).alias(
                    "curvature"
                ),
            )
        )
        state = _newton_step(derivatives).select(*state.columns)
    raise ArithmeticError(
        f"The rates did not converge in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(derivatives: DataFrame) -> DataFrame:
    multiplier = col("multiplier")
    gradient = col("gradient")
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton_estimate = multiplier - try_divide(gradient, col("curvature"))
    is_solved = F.abs(gradient) <= greatest(col("target") * _TOLERANCE, lit(0.1))
    next_multiplier = (
        when(is_solved, multiplier)
        .when((newton_estimate > low) & (newton_estimate < high), newton_estimate)
        .otherwise((low + high) / 2)
    )
    return derivatives.withColumns(
        {
            "multiplier": next_multiplier,
            "low": low,
            "high": high,
            "is_solved": is_solved,
        }
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Derive ``copies`` by rounding each source's cumulative rate, in descending document size.

    Each document's rounding error carries over to the next documents, which are of similar size.
    """
    units = F.round(col("rate") * _RATE_UNITS).cast("bigint")
    sort_keys = [-col("size"), xxhash64(lit(seed), "row_key")]
    cumulative = with_prefix_sums(
        rates, sort_keys, {"before": units}, restart="stratum"
    )
    carry = (col("before") + _RATE_UNITS // 2) % _RATE_UNITS
    return cumulative.withColumn(
        "copies", floor((carry + units) / _RATE_UNITS).cast("int")
    )


def _exact_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(38, 14)")).cast("double")
