"""Exact k-nearest-neighbour search over yearly city temperature profiles, without a cross join.

A k-d tree partitions the profile space into cells with roughly equal numbers of cities. Each query
first searches its own cell, which gives an upper bound on the distance to its true neighbours. It
then probes only the cells within that radius, and each probe returns its nearest candidates.

Skewed cells are salted so that every group fits in a task: candidates are bucketed by ``part`` and
queries by ``shift``, and each query bucket is compared with every candidate bucket of the cell.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from skyledger.models.temperatures import MONTHS
from skyledger.operators.lookup import Lookup
from skyledger.session import shuffle_partitions
from skyledger.storage import materialize

CELL_CITIES = 2048
SHIFT_VISITORS = 20_000

# Minimum target cell size when a small input is split further for parallelism.
_LEAST_CELL_CITIES = 64

# Profiles sampled per cell to choose the split points. With at most 2**MAX_DEPTH cells, the driver
# collects up to about a million profiles and sends one megabyte of splits to the tasks.
SAMPLES_PER_CELL = 16
MAX_DEPTH = 16

# Maximum number of pairwise distances that a task holds in memory.
_BLOCK_DISTANCES = 500_000

# Floating-point tolerance. It can only add candidates, never remove them.
_SLACK = 1e-9

GROUP_KEYS = ("cell", "part", "shift")

_PLANS = (
    "home_cell int, home_part int, query string, profile array<double>, radius double, "
    "cells array<int>, neighbour array<string>, distance array<double>"
)
_MATCHES = "query string, neighbour string, distance double"


def nearest_cities(
    profiles_df: DataFrame,
    count: int = 5,
    cell_cities: int = CELL_CITIES,
    shift_visitors: int = SHIFT_VISITORS,
) -> DataFrame:
    """Return each city's ``count`` nearest neighbours, by Euclidean ``distance`` and then name.

    Among cities with identical profiles, only the first few by name can be selected as neighbours,
    and all share one query. Dropping the other duplicates keeps them from skewing a cell.
    """
    k = count + 1
    cities_df = materialize(profiles_df, "profiles")
    duplicate_rank = row_number().over(Window.partitionBy("profile").orderBy("city"))
    candidates_df = cities_df.withColumn("copy", duplicate_rank).where(col("copy") <= k)

    matches_df = plan_search(candidates_df, k, cell_cities, shift_visitors).matches(k)
    rank = row_number().over(
        Window.partitionBy("query").orderBy("distance", "neighbour")
    )
    top_k_df = (
        matches_df.withColumn("rank", rank)
        .where(col("rank") <= k)
        .groupBy(col("query").alias("city"))
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("closest"))
    )
    profile_lookup = Lookup(top_k_df.join(cities_df, "city").drop("city"), ["profile"])

    neighbours = F.slice(
        F.filter("closest", lambda x: x.neighbour != col("city")), 1, count
    )
    return (
        profile_lookup.attach(cities_df, "inner")
        .select("city", posexplode(neighbours).alias("index", "match"))
        .select(
            "city",
            (col("index") + 1).alias("place"),
            "match.neighbour",
            "match.distance",
        )
    )


@dataclass(frozen=True)
class Cells:
    """A k-d tree over the principal axes of the profiles. Node n has children 2n and 2n + 1."""

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        """Build ``depth`` levels of median splits, each along the node's highest-variance axis."""
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
        axes = np.zeros(2**depth, int)
        splits = np.full(2**depth, np.inf)
        node_points = {1: sample @ rotation}
        for node in range(1, 2**depth):
            points = node_points.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                splits[node] = np.median(points[:, axes[node]])
            is_left = points[:, axes[node]] <= splits[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[is_left],
                points[~is_left],
            )
        return cls(rotation, axes, splits)

    def locate(self, profiles: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf cell containing each profile."""
        points = profiles @ self.rotation
        nodes = np.ones(len(profiles), int)
        while nodes[0] < len(self.cuts):
            is_right = (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
            nodes = 2 * nodes + is_right
        return nodes

    def reach(
        self, profiles: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell within any profile's radius, with the indices of those profiles."""
        points = profiles @ self.rotation
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            # Offsets are the per-axis distances from each point to the node's bounding box.
            node, indices, offsets = stack.pop()
            if node >= len(self.cuts):
                yield node, indices
                continue
            axis = self.axes[node]
            split_offset = points[indices, axis] - self.cuts[node]
            for child, axis_offset in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(offsets[:, axis], axis_offset)
                in_radius = (
                    np.linalg.norm(child_offsets, axis=1) <= radii[indices] + _SLACK
                )
                if in_radius.any():
                    stack.append((child, indices[in_radius], child_offsets[in_radius]))


@dataclass(frozen=True)
class SearchPlan:
    """Local matches, plus the queries (``visitors``) and candidates (``hosts``) left to compare."""

    home_matches: DataFrame
    visitors: DataFrame
    hosts: DataFrame

    def matches(self, k: int) -> DataFrame:
        """Return a superset of the ``k`` nearest matches for the first city with each profile."""
        groups = self.visitors.groupBy(*GROUP_KEYS).cogroup(
            self.hosts.groupBy(*GROUP_KEYS)
        )
        probe_matches_df = groups.applyInPandas(
            lambda left, right: _find_nearest(left, right, k), _MATCHES
        )
        return self.home_matches.unionByName(probe_matches_df)


def plan_search(
    candidates_df: DataFrame, k: int, cell_cities: int, shift_visitors: int
) -> SearchPlan:
    """Match each query within its own cell bucket and plan its probes of the other buckets."""
    cells = _fit_cells(candidates_df, cell_cities)

    @pandas_udf("int")
    def locate_cell(profiles: pd.Series) -> pd.Series:
        return pd.Series(cells.locate(np.stack(profiles)))

    indexed_df = materialize(
        candidates_df.withColumn("cell", locate_cell("profile")), "cells"
    )
    num_parts = _groups_per_cell(indexed_df, 2 * cell_cities)
    salted_df = indexed_df.withColumn("part", pmod(F.hash("city"), num_parts))
    plans_df = salted_df.groupBy("cell", "part").applyInPandas(
        lambda pdf: _plan_cell_probes(pdf, cells, k), _PLANS
    )
    plans_df = materialize(plans_df, "visits")

    probes_df = plans_df.withColumn("cell", explode("cells"))
    num_query_buckets = _groups_per_cell(probes_df, shift_visitors)
    queries_df = (
        probes_df.withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .where((col("cell") != col("home_cell")) | (col("part") != col("home_part")))
        .withColumn("shift", pmod(F.hash("query"), num_query_buckets))
    )
    return SearchPlan(
        home_matches=plans_df.select(
            "query", inline(arrays_zip("neighbour", "distance"))
        ),
        visitors=queries_df.select(*GROUP_KEYS, "query", "profile", "radius"),
        hosts=salted_df.withColumn(
            "shift", explode(sequence(lit(0), num_query_buckets - 1))
        ),
    )


def _groups_per_cell(rows: DataFrame, bucket_size: int) -> Column:
    """Return the bucket count for each row's cell. There are few enough cells to collect."""
    counts = dict(rows.groupBy("cell").count().collect())
    bucket_counts = [
        math.ceil(counts.get(cell, 1) / bucket_size)
        for cell in range(max(counts, default=0) + 1)
    ]
    buckets_by_cell = from_json(lit(json.dumps(bucket_counts)), "array<int>")
    return coalesce(get(buckets_by_cell, "cell"), lit(1))


def _fit_cells(candidates_df: DataFrame, cell_cities: int) -> Cells:
    """Fit the k-d tree to a sample. Sampling affects only cell balance, not the search results."""
    num_candidates = candidates_df.count()
    num_tasks = min(
        shuffle_partitions(candidates_df.sparkSession),
        num_candidates // _LEAST_CELL_CITIES,
    )
    depth = min(
        math.ceil(math.log2(max(num_candidates / cell_cities, num_tasks, 1))), MAX_DEPTH
    )
    fraction = min(SAMPLES_PER_CELL * 2**depth / max(num_candidates, 1), 1.0)
    sample = (
        candidates_df.select("profile")
        .sample(fraction, seed=0)
        .toArrow()["profile"]
        .to_numpy()
    )
    return Cells.fit(
        np.stack(sample) if len(sample) else np.zeros((1, len(MONTHS))), depth
    )


def _plan_cell_probes(candidates: pd.DataFrame, cells: Cells, k: int) -> pd.DataFrame:
    """Return one row per query with its local matches, search radius and cells to probe."""
    column_map = {
        "cell": "home_cell",
        "part": "home_part",
        "city": "query",
        "profile": "profile",
    }
    queries = candidates.loc[candidates["copy"] == 1, list(column_map)].rename(
        columns=column_map
    )
    if queries.empty:
        return pd.DataFrame()
    queries["radius"] = np.inf
    local_matches = _find_nearest(queries, candidates, k).groupby("query").agg(list)
    queries = queries.join(local_matches, on="query")
    if len(candidates) >= k:
        queries["radius"] = queries["distance"].map(max)
    probe_cells = [[] for _ in range(len(queries))]
    for node, indices in cells.reach(
        np.stack(queries["profile"]), queries["radius"].to_numpy()
    ):
        for index in indices:
            probe_cells[index].append(node)
    return queries.assign(cells=probe_cells)


def _find_nearest(
    visitors: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to ``k`` nearest candidates within the radius of each query in ``visitors``."""
    if visitors.empty or candidates.empty:
        return pd.DataFrame(columns=["query", "neighbour", "distance"])
    names = candidates["city"].to_numpy()
    candidate_points = np.stack(candidates["profile"])
    block_size = max(1, _BLOCK_DISTANCES // len(candidate_points))
    matches = []
    for start in range(0, len(visitors), block_size):
        block = visitors.iloc[start : start + block_size]
        query_points = np.stack(block["profile"])
        rows, cols = _find_candidate_pairs(
            query_points, candidate_points, block["radius"].to_numpy(), k
        )
        pairs = pd.DataFrame(
            {
                "query": block["query"].to_numpy()[rows],
                "neighbour": names[cols],
                "distance": np.linalg.norm(
                    query_points[rows] - candidate_points[cols], axis=1
                ),
            }
        )
        matches.append(
            pairs.sort_values(["distance", "neighbour"]).groupby("query").head(k)
        )
    return pd.concat(matches)


def _find_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Prefilter index pairs for exact comparison, using a fast, slightly inexact matrix product."""
    sq_distances = (
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ candidates.T
        + (candidates**2).sum(axis=1)
    )
    kth = min(k, len(candidates)) - 1
    thresholds = np.minimum(np.partition(sq_distances, kth, axis=1)[:, kth], radii**2)
    return np.nonzero(sq_distances <= thresholds[:, None] + _SLACK)
