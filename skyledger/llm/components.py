"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``bigint`` id in a (``node``, ``other``) edge list to its component's ``root``.

    Each iteration re-ranks the nodes and merges every node into the lowest ranked of itself and its
    neighbours. This removes a constant fraction of the nodes on average, so even a long chain
    converges in a logarithmic number of iterations. Each iteration is materialised, and no
    adjacency lists are built.
    """
    edges_df = materialize(edge_list_df.select("node", "other"), "links")
    root_lookups = [_choose_roots(edges_df, 0)]
    while not (
        edges_df := materialize(_contract_edges(edges_df, root_lookups[-1]), "links")
    ).isEmpty():
        root_lookups.append(_choose_roots(edges_df, len(root_lookups)))

    root_lookup = root_lookups.pop()
    for previous_lookup in reversed(root_lookups):
        members_df = previous_lookup.table.select(
            col("node").alias("member"), col("root").alias("node")
        )
        resolved_df = root_lookup.attach(members_df).select(
            col("member").alias("node"), coalesce("root", "node").alias("root")
        )
        root_lookup = Lookup(resolved_df, ["node"])
    return root_lookup.table.select("node", "root")


def _choose_roots(edges_df: DataFrame, iteration: int) -> Lookup:
    def rank_node(col_name: str) -> Column:
        # Rank by id in the first iteration, so a star centred on its smallest id merges in one step.
        rank = xxhash64(lit(iteration), col_name) if iteration else col(col_name)
        return struct(rank.alias("rank"), col(col_name).alias("node"))

    symmetric_edges_df = edges_df.union(edges_df.select("other", "node"))
    min_neighbour_df = symmetric_edges_df.groupBy("node").agg(
        min_by("other", rank_node("other")["rank"]).alias("other"),
        count("*").alias("degree"),
    )
    root = least(rank_node("node"), rank_node("other"))["node"]
    return Lookup(
        min_neighbour_df.select("node", root.alias("root"), "degree"),
        ["node"],
        weight="degree",
    )


def _contract_edges(edges_df: DataFrame, root_lookup: Lookup) -> DataFrame:
    partly_mapped_df = root_lookup.attach(edges_df).select(
        col("other").alias("node"), col("root").alias("other")
    )
    non_loop_edges_df = root_lookup.attach(partly_mapped_df).filter(
        col("root") != col("other")
    )
    endpoints = least("root", "other").alias("node"), greatest("root", "other").alias(
        "other"
    )
    return non_loop_edges_df.select(*endpoints).distinct()
