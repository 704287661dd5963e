"""A network-wide monthly temperature series, adjusted for cities joining or leaving the network.

Each city's monthly mean is modelled as a city effect plus a month effect (two-way fixed effects),
fitted by least squares. The optimal city effect is the city's mean minus the mean effect of its
months. Substituting it leaves one equation per month:

    city_count * effect - overlap(effects) = sum of (temperature - the city's mean)

where ``overlap`` sums, over the month's cities, the mean effect of each city's months. The size of
the system solved on the driver therefore depends on the number of months, not of cities.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count

from skyledger.models.temperatures import with_year_and_month
from skyledger.session import create_small_df
from skyledger.storage import materialize

# Up to this many months (125 years, 18 MB), the overlap matrix is collected to the driver in one
# pass. Above that it stays distributed, and each solver iteration takes a separate pass.
MAX_COLLECTED_MONTHS = 1500

# The solver stops when no month's mean residual is larger than this, in degrees.
TOLERANCE = 1e-10

# Maximum number of city-by-month matrix entries that a task holds in memory.
_BLOCK_ENTRIES = 2_000_000

Operator = Callable[[np.ndarray], np.ndarray]


def network_series(
    city_months_df: DataFrame, max_collected_months: int = MAX_COLLECTED_MONTHS
) -> DataFrame:
    """Return the unadjusted mean across cities and the network temperature for each month.

    The network temperature is the month effect plus the mean city effect. If groups of months
    share no city, the effects of each group are centred on zero separately.
    """
    city_window = Window.partitionBy("city")
    city_stats = {
        "city_mean": avg("temperature").over(city_window),
        "share": 1 / count("*").over(city_window),
    }
    enriched_df = materialize(city_months_df.withColumns(city_stats), "cells")
    monthly_df = enriched_df.groupBy("month_number").agg(
        count("*").alias("city_count"),
        avg("temperature").alias("plain_temperature"),
        F.sum(col("temperature") - col("city_mean")).alias("departure"),
        F.sum("share").alias("share"),
        F.sum(col("temperature") * col("share")).alias("shared_temperature"),
    )
    monthly_stats = monthly_df.toArrow().sort_by("month_number").to_pandas()

    series = []
    if len(monthly_stats):
        overlap = _overlap_operator(
            enriched_df, monthly_stats["month_number"].to_numpy(), max_collected_months
        )
        series = zip(
            monthly_stats["month_number"], _network_temperatures(monthly_stats, overlap)
        )
    fitted_df = create_small_df(
        city_months_df.sparkSession,
        series,
        "month_number int, network_temperature double",
    )
    return with_year_and_month(monthly_df.join(fitted_df, "month_number")).select(
        "year", "month", "city_count", "plain_temperature", "network_temperature"
    )


def _network_temperatures(monthly_stats: pd.DataFrame, overlap: Operator) -> np.ndarray:
    effects = _solve(
        overlap,
        monthly_stats["city_count"].to_numpy(),
        monthly_stats["departure"].to_numpy(),
    )
    for component in _connected_month_masks(overlap, len(monthly_stats)):
        effects[component] -= effects[component].mean()
    # Each city's weights (``share``) add up to 1, so these weighted sums are sums over cities.
    city_effect_sum = (
        monthly_stats["shared_temperature"].sum() - effects @ monthly_stats["share"]
    )
    return effects + city_effect_sum / monthly_stats["share"].sum()


def _overlap_operator(
    city_months_df: DataFrame, numbers: np.ndarray, max_collected_months: int
) -> Operator:
    """Build the ``overlap`` operator for vectors with one value per month in ``numbers``."""
    histories_df = city_months_df.groupBy("city").agg(
        collect_list("month_number").alias("months")
    )

    def multiply(vector: np.ndarray | None) -> np.ndarray:
        partial_sums_df = histories_df.select("months").mapInArrow(
            partial(_overlap_part, numbers, vector), "entry bigint, value double"
        )
        entries = (
            partial_sums_df.groupBy("entry")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        product = np.zeros(len(numbers) ** 2 if vector is None else len(numbers))
        product[entries["entry"].to_numpy()] = entries["value"].to_numpy()
        return product

    if len(numbers) > max_collected_months:
        return multiply
    return multiply(None).reshape(len(numbers), -1).dot


def _overlap_part(
    numbers: np.ndarray, vector: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of the overlap matrix, times ``vector`` if given."""
    partial_sum = np.zeros(1)
    block_size = max(1, _BLOCK_ENTRIES // len(numbers))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            histories = batch["months"][start : start + block_size]
            lengths = histories.value_lengths().to_numpy()
            incidence = np.zeros((len(lengths), len(numbers)))
            columns = np.searchsorted(numbers, histories.flatten().to_numpy())
            incidence[np.repeat(np.arange(len(lengths)), lengths), columns] = 1
            per_city = incidence if vector is None else incidence @ vector
            partial_sum = partial_sum + (incidence.T / lengths) @ per_city
    indices = np.flatnonzero(partial_sum)
    yield pa.record_batch({"entry": indices, "value": partial_sum.ravel()[indices]})


def _solve(overlap: Operator, counts: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``counts * x - overlap(x) = rhs`` by preconditioned conjugate gradients."""
    effects = np.zeros(len(counts))
    direction = np.zeros(len(counts))
    residual, prev_rho = rhs, np.inf
    for _ in range(20 * len(counts)):
        scaled_residual = residual / counts
        if np.abs(scaled_residual).max() <= TOLERANCE:
            return effects
        rho = residual @ scaled_residual
        direction = scaled_residual + direction * (rho / prev_rho)
        matvec = counts * direction - overlap(direction)
        alpha = rho / (direction @ matvec)
        effects = effects + alpha * direction
        residual = residual - alpha * matvec
        prev_rho = rho
    raise ArithmeticError("The monthly effects did not converge")


def _connected_month_masks(overlap: Operator, num_months: int) -> Iterator[np.ndarray]:
    """Yield a boolean mask for each connected component of months linked by shared cities."""
    unvisited = np.ones(num_months, bool)
    while unvisited.any():
        component = np.arange(num_months) == unvisited.argmax()
        while not np.array_equal(
            reachable := overlap(component.astype(float)) > 0, component
        ):
            component = reachable
        unvisited &= ~component
        yield component
