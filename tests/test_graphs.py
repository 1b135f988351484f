"""Tests for the graph algorithms, checked against reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest

from tests.support import load_table, physical_plan, collect_dicts, collect_tuples
from tilltape.operators.graph import distances, following
from tilltape.operators.graph.components import connected_components
from tilltape.operators.graph.distances import find_nearest_sources
from tilltape.operators.graph.pagerank import pagerank
from tilltape.plans.sales import item_flow_rank

EDGE_SCHEMA = "src bigint, dst bigint"

# A long chain, a star, a cycle, a self-loop and a duplicate edge.
CHAIN_EDGES = list(itertools.pairwise(range(300)))
STAR_EDGES = [(1000, leaf) for leaf in range(1001, 1200)]
SMALL_COMPONENT_EDGES = [
    (2000, 2001),
    (2001, 2002),
    (2002, 2003),
    (2003, 2000),
    (3000, 3000),
    (4000, 4001),
    (4001, 4000),
]


def reference_shortest_paths(
    edges: list[tuple], sources: list[int]
) -> dict[int, tuple[int, int]]:
    """Compute the minimum (hops, source) for each reachable node using Bellman-Ford relaxation."""
    best = {source: (0, source) for source in sources}
    improved = True
    while improved:
        improved = False
        for src, dst in [*edges, *(edge[::-1] for edge in reversed(edges))]:
            if src in best and (
                candidate := (best[src][0] + 1, best[src][1])
            ) < best.get(dst, (np.inf,)):
                best[dst], improved = candidate, True
    return best


def reference_pagerank(nodes: list, weights: dict[tuple, int]) -> dict:
    """Compute PageRank by solving its linear system directly."""
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_handles_chains_stars_and_cycles(spark, either_limits):
    edges = CHAIN_EDGES + STAR_EDGES + SMALL_COMPONENT_EDGES
    members = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    ):
        members[component].append(node)

    assert sorted(members.values()) == [
        sorted(reference_shortest_paths(edges, [node]))
        for node in (0, 1000, 2000, 3000, 4000)
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_node_ids_differing_by_trailing_null_byte_are_distinct(spark):
    edges_df = spark.createDataFrame(
        [("a", "b"), ("a\0", "c")], "src string, dst string"
    )
    assert len(set(collect_tuples(connected_components(edges_df), "component"))) == 2


def test_nearest_sources_converges_quickly_on_star_and_long_branching_chain(spark):
    leaf_edges = [(node, node + 5000) for node in range(10, 200)]
    triangle_edges = [
        (endpoint, node + 5000)
        for node in range(200, 299)
        for endpoint in (node, node + 1)
    ]
    edges = (
        CHAIN_EDGES
        + leaf_edges
        + triangle_edges
        + STAR_EDGES
        + [(299, 1000)]
        + SMALL_COMPONENT_EDGES
    )
    with mock.patch.object(
        distances, "write_and_reload", wraps=distances.write_and_reload
    ) as write_spy:
        nearest_df = find_nearest_sources(
            spark.createDataFrame(edges, EDGE_SCHEMA),
            spark.createDataFrame([(0,)], "node bigint"),
        )

    assert collect_tuples(nearest_df) == sorted(
        (node, *best) for node, best in reference_shortest_paths(edges, [0]).items()
    )
    assert write_spy.call_count < 30


def test_traversal_does_not_reshuffle_cached_edges(spark, either_limits):
    with following(
        spark.createDataFrame(CHAIN_EDGES + STAR_EDGES, EDGE_SCHEMA)
    ) as join_edges:
        joined_df = join_edges(spark.range(2000).toDF("src"))
        assert len(joined_df.collect()) == len(CHAIN_EDGES + STAR_EDGES)
        assert (
            "Exchange" not in physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )


def test_nearest_sources_handles_random_graphs_chains_and_cycles(spark, tiny_limits):
    rng = random.Random(4)
    random_edges = [
        (rng.randrange(5000, 5040), rng.randrange(5000, 5040)) for _ in range(60)
    ]
    chain_edges = list(itertools.pairwise([random_edges[0][0], *range(6000, 6020)]))
    edges = random_edges + chain_edges + STAR_EDGES + SMALL_COMPONENT_EDGES
    sources = [random_edges[1][0], random_edges[2][1], 2001, 2003, 9999]

    nearest_df = find_nearest_sources(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(zip(sources), "node bigint"),
    )

    assert collect_tuples(nearest_df) == sorted(
        (node, *best) for node, best in reference_shortest_paths(edges, sources).items()
    )


def test_pagerank_converges_with_rank_sinks_and_dangling_nodes(spark):
    weights = {(1, 2): 1, (2, 1): 1, (3, 1): 1, (3, 4): 9, (4, 3): 5, (4, 5): 1}
    nodes = [1, 2, 3, 4, 5, 6]
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        f"{EDGE_SCHEMA}, weight bigint",
    )

    scores_df = pagerank(
        spark.createDataFrame(zip(nodes), "node bigint"), edges_df, tolerance=1e-5
    )

    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_pagerank(nodes, weights), abs=1e-5
    )


def test_item_flow_rank_matches_pagerank_of_consecutive_purchases(
    spark, odd_data, tiny_limits
):
    columns = ("customer_id", "purchase_date", "seq", "item_purchased")
    purchases = [
        tuple(row[column] for column in columns)
        for row in load_table(odd_data, "purchases")
    ]
    purchases = sorted(row for row in purchases if None not in row)
    weights = Counter(
        (prev[3], curr[3])
        for prev, curr in itertools.pairwise(purchases)
        if prev[0] == curr[0]
        and prev[3] != curr[3]
        and curr[1] - prev[1] <= timedelta(minutes=20)
    )

    ranked = collect_dicts(item_flow_rank(spark, odd_data))

    expected = reference_pagerank(sorted({row[3] for row in purchases}), weights)
    assert {row["item"]: row["score"] for row in ranked} == pytest.approx(
        expected, abs=1e-9
    )
    for row in ranked:
        assert row["in_weight"] == sum(
            weight for (_, dst), weight in weights.items() if dst == row["item"]
        )
        assert row["out_weight"] == sum(
            weight for (src, _), weight in weights.items() if src == row["item"]
        )


def test_empty_graph_returns_empty_results(spark):
    edges_df = spark.createDataFrame([], f"{EDGE_SCHEMA}, weight bigint")
    nodes_df = spark.createDataFrame([], "node bigint")
    assert connected_components(edges_df.drop("weight")).isEmpty()
    assert find_nearest_sources(edges_df.drop("weight"), nodes_df).isEmpty()
    assert pagerank(nodes_df, edges_df).isEmpty()
