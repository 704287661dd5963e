import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import mix_documents, plan_mix
from tests.compare import assert_rows, assert_same_frames
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, edge_case_corpus


def corpus_from_sizes(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return corpus(
        spark,
        [(n, "w " * size, "en", source) for n, (source, size) in enumerate(pairs)],
    )


def tilted_rates(sizes: np.ndarray, target: float) -> np.ndarray:
    """Compute reference sampling rates for the target size by bisection."""
    low, high = -20.0, 2.0
    for _ in range(100):
        mid = (low + high) / 2
        rates = np.exp(np.minimum(mid * sizes, np.log(3)))
        low, high = (mid, high) if rates @ sizes < target else (low, mid)
    return rates


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    counts = {"a": 150, "b": 60, "hot": 700, "tiny": 4, None: 200}
    sizes = {
        key: [int(rng.lognormvariate(3, 1.3)) for _ in range(n)]
        for key, n in counts.items()
    }
    return corpus_from_sizes(spark, sizes)


def test_excess_over_source_cap_is_fully_redistributed(spark):
    # Weights by code point: B 5, a 2, é 1, null 5. B is capped first; its excess then caps null.
    docs = corpus_from_sizes(spark, {"a": [40], "B": [2], None: [14], "é": [44]})
    targets_df = plan_mix(docs, (5, 2, 1)).select("source_size", "target")
    assert_rows(targets_df, (2, 6), (14, 42), (40, 52 * 2 / 3), (44, 52 / 3))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rates_match_dual_solution_and_copies_meet_targets(
    skewed, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    plan = plan_mix(skewed, (5, 2, 1)).toArrow().to_pandas()
    sources = plan.groupby(["source_size", "target"])
    assert sum(target for _, target in sources.groups) == pytest.approx(
        plan["size"].sum()
    )
    for (_, target), docs in sources:
        np.testing.assert_allclose(
            docs.rate, tilted_rates(docs["size"], target), atol=2e-3
        )
        assert abs(docs.copies @ docs["size"] - target) < docs["size"].max()
    assert ((plan.copies - plan.rate).abs() < 1).all() and plan.copies.max() == 3


def test_mix_plan_is_independent_of_partitioning(skewed, configure):
    baseline_df = plan_mix(skewed, (5, 2, 1))
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_frames(plan_mix(skewed.repartition(7), (5, 2, 1)), baseline_df)


def test_upsamples_documents_and_drops_unweighted_sources(spark):
    docs = corpus_from_sizes(spark, {"a": [5, 5], None: [10, 0], "unlisted": [10]})
    mixed_df = mix_documents(docs, {"a": 2, None: 1})
    assert_rows(mixed_df.groupBy("doc_id").count(), (0, 2), (1, 2), (2, 1), (3, 1))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_mix_matches_plan_for_edge_case_rows(spark, rows):
    docs = edge_case_corpus(spark, rows)
    plan_df = plan_mix(docs, (5, 2, 1))
    mixed_df = mix_documents(docs, (5, 2, 1))
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_rows(plan_df.select("doc_id", "size"), *sizes)
    assert mixed_df.columns == docs.columns
    expected_df = (
        plan_df.where("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("count"))
    )
    assert_same_frames(mixed_df.groupBy("doc_id").count(), expected_df)


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        plan_mix(corpus(spark, []), weights)
