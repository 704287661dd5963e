"""Climate zones: k-means over the cities' yearly temperature profiles.

MLlib's k-means uses random initial centroids that depend on the input partitioning, and may return
fewer clusters than requested. This module initializes Lloyd's algorithm with equal-sized buckets of
mean temperature, so the result is deterministic and never worse than that initial assignment.

A cluster assignment is a column expression that gives each city a zero-based cluster ID. Each
iteration runs one aggregation and collects one row per cluster.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    count_if,
    element_at,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from skyledger.models.temperatures import MONTHS
from skyledger.operators.ordering import with_row_position

# Iteration stops once at most this fraction of cities would change cluster.
CONVERGENCE_THRESHOLD = 0.005

Centroids = list[list[float]]


def assign_zones(profiles_df: DataFrame, num_zones: int = 5) -> DataFrame:
    """Return each city's ``zone`` and its ``distance`` to the zone's centroid.

    Zones are numbered from 1, ordered by their first city name. Fewer than ``num_zones`` are
    returned only if there are fewer distinct profiles.
    """
    profile_sum = aggregate("profile", lit(0.0), lambda acc, x: acc + x)
    ranked_df = with_row_position(
        profiles_df.withColumn("warmth", profile_sum), ["warmth", "city"]
    )
    distinct = [
        row.profile
        for row in ranked_df.select("profile").distinct().take(num_zones + 1)
    ]
    if not distinct:
        return ranked_df.select(
            "city", lit(1).alias("zone"), lit(0.0).alias("distance")
        )
    assignment = (
        _nearest_centroid(distinct)
        if len(distinct) <= num_zones
        else _run_kmeans(ranked_df, num_zones)
    )

    clusters = _collect_cluster_stats(
        ranked_df, assignment, F.min("city").alias("first_city")
    )
    clusters.sort(key=lambda row: row.first_city)
    zone = array_position(lit([row.cluster for row in clusters]), assignment).cast(
        "int"
    )
    sq_distance = element_at(
        _squared_distances([row.centre for row in clusters]), col("zone")
    )
    return ranked_df.withColumn("zone", zone).select(
        "city", "zone", sqrt(sq_distance).alias("distance")
    )


def _run_kmeans(ranked_df: DataFrame, num_zones: int) -> Column:
    """Run Lloyd's algorithm until convergence and return the cluster assignment."""
    num_cities = ranked_df.count()
    assignment = _initial_clusters(num_cities, num_zones)
    clusters = _collect_cluster_stats(ranked_df, assignment)
    while True:
        new_assignment = _nearest_centroid(
            _reseed_empty_clusters(
                ranked_df, [row.centre for row in clusters], num_zones
            )
        )
        num_reassigned = count_if(col("cluster") != col("before")).alias("moves")
        new_clusters = _collect_cluster_stats(
            ranked_df.withColumn("before", assignment), new_assignment, num_reassigned
        )
        has_converged = (
            sum(row.moves for row in new_clusters) <= CONVERGENCE_THRESHOLD * num_cities
        )
        if has_converged and len(clusters) == num_zones:
            return assignment
        assignment, clusters = new_assignment, new_clusters


def _collect_cluster_stats(
    ranked_df: DataFrame, assignment: Column, *agg_exprs: Column
) -> list[Row]:
    """Collect the centroid and given aggregates of each non-empty cluster, sorted by cluster ID."""
    centroid = array(*(avg(element_at("profile", month)) for month in MONTHS)).alias(
        "centre"
    )
    grouped = ranked_df.withColumn("cluster", assignment).groupBy("cluster")
    return sorted(grouped.agg(centroid, *agg_exprs).collect())


def _initial_clusters(cities: int, num_zones: int) -> Column:
    """Split the ranked cities into equal-sized buckets, with any remainder in the first buckets."""
    bucket_size, remainder = divmod(cities, num_zones)
    bounds = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, num_zones)
    ]
    return sum(((col("row_position") > bound).cast("int") for bound in bounds), lit(0))


def _nearest_centroid(centroids: Centroids) -> Column:
    cluster_ids = lit(list(range(len(centroids)))).alias("number")
    return array_min(arrays_zip(_squared_distances(centroids), cluster_ids))["number"]


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances from a row's profile to each centroid."""

    def compute_sq_distance(centroid: Column) -> Column:
        diffs = zip_with("profile", centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"),
        compute_sq_distance,
    )


def _reseed_empty_clusters(
    ranked_df: DataFrame, centroids: Centroids, num_zones: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    while len(centroids) < num_zones:
        min_sq_distance = array_min(_squared_distances(centroids))
        farthest = ranked_df.orderBy(min_sq_distance.desc(), "city").first()
        centroids = [*centroids, farthest.profile]
    return centroids
