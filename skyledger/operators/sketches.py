"""Approximate aggregates and samples with a bounded size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from skyledger.functions.draws import row_seed
from skyledger.functions.numbers import finite_or_null, total
from skyledger.operators.reshape import unpivot_measures
from skyledger.schema import DEFAULT_SEED, MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 250

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def estimate_percentiles(
    valid_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate ``QUANTILES`` of the finite values per city and measure using mergeable sketches."""
    probabilities = list(QUANTILES.values())
    sketches = [
        struct(
            F.count(finite_or_null(name)).alias("value_count"),
            percentile_approx(
                finite_or_null(name), probabilities, PERCENTILE_ACCURACY
            ).alias("values"),
        ).alias(name)
        for name in measures
    ]
    per_city = valid_df.groupBy("city").agg(*sketches)
    estimates = [
        col("sketch.values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        unpivot_measures(
            per_city, ["city"], {name: col(name) for name in measures}, "sketch"
        )
        .select("city", "measure", "sketch.value_count", *estimates)
        .filter(col("value_count") > 0)
    )


def estimate_coverage(valid_df: DataFrame) -> DataFrame:
    """Estimate distinct cities and city-days per month, year (null month) and overall (null year).

    HyperLogLog sketches are built per month, then merged for the yearly and overall estimates.
    """
    distinct_keys = {
        "city_count": xxhash64("city"),
        "city_day_count": xxhash64("city", "obs_day"),
    }
    monthly = valid_df.groupBy("year", "month").agg(
        F.count("*").alias("kept_rows"),
        *(
            hll_sketch_agg(key, SKETCH_LOG_SIZE).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    rollup_aggs = [
        total("kept_rows").alias("kept_rows"),
        *(hll_union_agg(name).alias(name) for name in distinct_keys),
    ]
    return (
        monthly.unionByName(
            monthly.groupBy("year").agg(*rollup_aggs), allowMissingColumns=True
        )
        .unionByName(monthly.agg(*rollup_aggs), allowMissingColumns=True)
        .withColumns({name: hll_sketch_estimate(name) for name in distinct_keys})
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    row_id: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, adding ``draw_number`` and a sample ``weight``.

    The sample is the rows with the lowest ``row_id`` hashes in each group. Spark applies the limit
    within each task before the shuffle, so a large group is never moved to one task in full.
    """
    hash_window = Window.partitionBy(*keys).orderBy(row_seed(seed, row_id), row_id)
    ranked = df.withColumn("draw_number", row_number().over(hash_window))
    count = F.count("*")
    weights = df.groupBy(*keys).agg(
        (count / least(count, lit(sample_size))).alias("weight")
    )
    return ranked.filter(col("draw_number") <= sample_size).join(weights, list(keys))
