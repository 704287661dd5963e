from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash

from skyledger.llm.components import connected_components
from skyledger.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from skyledger.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    clustered_fingerprints,
    distance,
    brute_force_components,
    min_doc_id,
    edge_case_corpus,
    random_text,
    to_signed_int64,
)

NEAR_DUPLICATE_ROWS = [
    (100 + i, f"{random_text(i % 3, 400)} {random_text(i, 3)}") for i in range(60)
]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def expected_groups(fingerprints, radius: int):
    pairs = (
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= radius
    )
    return brute_force_components(fingerprints, pairs)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS, []], ids=["odd", "empty"]
)
def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, rows):
    fingerprints = [(row[0], simhash(row[1])) for row in rows]
    groups = expected_groups([fp for _, fp in fingerprints], 2)
    component_ids = {
        group: min_doc_id(doc_id for doc_id, fp in fingerprints if fp in group)
        for group in groups
    }
    component_id_by_fp = {fp: component_ids[group] for group in groups for fp in group}
    expected = [(doc_id, fp, component_id_by_fp[fp]) for doc_id, fp in fingerprints]
    assert not rows or max(map(len, groups)) > 5

    docs = edge_case_corpus(spark, rows)
    assert_rows(
        find_near_duplicates(docs).select("doc_id", "fingerprint", "component_id"),
        *expected,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), *zip(component_ids.values()))


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(2, 512), (2, 8), (2, 1), (3, 2), (0, 8)]
)
def test_connectivity_is_preserved_for_any_tile_size(spark, radius, tile_rows):
    fingerprints = clustered_fingerprints(700)
    fingerprints_df = create_small_df(
        spark, zip(fingerprints), "fingerprint bigint"
    ).repartition(3)
    edges = link_fingerprints(fingerprints_df, radius, tile_rows).collect()
    assert brute_force_components(fingerprints, edges) == expected_groups(
        fingerprints, radius
    )


def test_dense_component_emits_far_fewer_edges_than_pairs(spark):
    edges_df = link_fingerprints(
        spark.range(4096).toDF("fingerprint"), 2, tile_rows=200
    )
    pairs_within_radius = 4096 * (12 + 66) // 2
    assert 4095 <= edges_df.count() < pairs_within_radius / 4
    assert (
        connected_components(edges_df).groupBy("root").count().collect()[0]["count"]
        == 4096
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_handles_chain_and_star_graphs(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    edges = [
        *pairwise(range(150)),
        *((999, leaf) for leaf in range(500, 800)),
        (-1, -2),
        (-5, -5),
    ]
    nodes_by_root = defaultdict(set)
    edges_df = create_small_df(spark, edges, "node bigint, other bigint")
    for node, root in connected_components(edges_df).collect():
        nodes_by_root[root].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_root.values())) == brute_force_components(
        nodes, edges
    )
