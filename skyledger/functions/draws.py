"""Deterministic random numbers derived only from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so a task retried after executor loss may
produce different values. These values are hash-based and stay the same across retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_FRACTION_BITS = 52


def row_seed(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a well-distributed ``bigint``, also usable as a random sort key."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def uniform(seed: Column, tag: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different tags give independent samples."""
    bits = shiftrightunsigned(xxhash64(seed, lit(tag)), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2.0**_FRACTION_BITS


def exponential(seed: Column, tag: str, mean: Column | float = 1.0) -> Column:
    """Sample from an exponential distribution using inverse transform sampling."""
    return -log(uniform(seed, tag)) * mean


def normal(
    seed: Column, tag: str, mean: Column | float = 0.0, stddev: float = 1.0
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform (1958)."""
    radius = sqrt(exponential(seed, f"{tag} radius", 2.0))
    angle = uniform(seed, f"{tag} angle") * math.tau
    return radius * cos(angle) * stddev + mean
