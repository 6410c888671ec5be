"""Tests for connected components and subtree totals against brute force on adversarial graphs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from thermopeak.operators.graphs import connected_components, aggregate_subtrees


def test_connected_components_of_chain_star_ring_and_pair(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(leaf, 1_000) for leaf in range(1_001, 1_300)]
    ring = [(2_000 + node, 2_000 + (node + 1) % 9) for node in range(9)]
    degenerate_edges = [(-1, -2), (-2, -1), (-1, -2), (3_000, 3_000), (3_001, None)]
    edges_df = spark.createDataFrame(
        chain + star + ring + degenerate_edges, "node BIGINT, neighbour BIGINT"
    )

    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)

    expected = [range(-2, 0), range(151), range(1_000, 1_300), range(2_000, 2_009)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def generate_random_graph() -> dict:
    rng = random.Random(3)
    return {node: rng.choice([None] + [rng.randrange(320)] * 30) for node in range(300)}


def generate_cyclic_graph() -> dict:
    nodes = random.Random(4).sample(range(37), 37)
    return dict(zip(nodes, nodes[1:] + nodes[:1])) | {50: 50, 51: 50, 60: 61, 61: 60}


GRAPH_CASES = {
    "deep chain": {node: node - 1 if node else None for node in range(130)},
    "long tail into a short cycle": {
        node: node - 1 if node else 3 for node in range(21)
    },
    "long cycle": generate_cyclic_graph(),
    "random": generate_random_graph(),
    "no links": {1: None, 2: None},
}


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_subtree_totals_match_brute_force(spark, shape):
    parents = GRAPH_CASES[shape]
    values = [
        (node, day, node + 1) for node in parents for day in (1, 2) if node % 3 != day
    ]
    totals_df = aggregate_subtrees(
        spark.createDataFrame(list(parents.items()), "node BIGINT, parent BIGINT"),
        spark.createDataFrame(values, "node BIGINT, day INT, total BIGINT"),
        ["day"],
        total=F.sum,
    )

    expected = defaultdict(int)
    for node, day, value in values:
        visited = set()
        while node is not None and node not in visited:
            visited.add(node)
            expected[node, day] += value
            node = parents.get(node)
    assert rows(totals_df) == sorted((*key, total) for key, total in expected.items())
