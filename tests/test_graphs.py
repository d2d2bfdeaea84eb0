"""Tests for hierarchy bridges and same-as groups, using plain Python graph traversals as the reference."""

import random

from strongroom.operators.graphs import build_hierarchy_bridge, build_same_as_groups
from tests.support import to_multiset, create_df


def test_hierarchy_bridge_contains_all_paths_in_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 40)} | {0: None}
    parents |= {50: 51, 51: 52, 52: 53, 53: 54, 54: 50, 55: 50, 60: 60, 61: 60, 70: 999}
    expected = []
    for start in parents:
        path, node = [], start
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        expected += [
            (start, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    nodes_df = create_df(spark, "node int, parent int", list(parents.items()))
    assert to_multiset(
        build_hierarchy_bridge(nodes_df, "node", "parent")
    ) == to_multiset(expected)


def test_same_as_groups_match_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 450) for node in range(400, 500)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    edges += [(rng.randrange(800, 900), rng.randrange(800, 900)) for _ in range(60)]
    components = {
        node: {node}
        for node in [*(node for edge in edges for node in edge), 1000, 1001, 1002]
    }
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    edges_df = create_df(
        spark, "id int, same int", [*edges, *edges[:5], (1001, None), (None, 1002)]
    )
    groups_df = build_same_as_groups(
        create_df(spark, "id int", [(1000,), (5,), (None,)]), edges_df, "id", "same"
    )
    assert to_multiset(groups_df) == to_multiset(
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ]
    )
