"""Test connected components on graph topologies that are hard to contract."""

import random
from collections import defaultdict
from unittest.mock import Mock

from tablewash.operators import graph
from tests.support import collect_as_dict, make_df


def find_components(edges: list[tuple[int, int]]) -> list[set[int]]:
    components = defaultdict(set)
    result_df = graph.connected_components(make_df(edges, "a bigint, b bigint"))
    for node, leader in collect_as_dict(result_df, "node", "leader").items():
        components[leader].add(node)
    assert all(leader in nodes for leader, nodes in components.items())
    return sorted(components.values(), key=min)


def test_star_graphs_converge_within_three_iterations(monkeypatch):
    choose_leaders_spy = Mock(wraps=graph._choose_leaders)
    monkeypatch.setattr(graph, "_choose_leaders", choose_leaders_spy)
    stars = [range(0, 2), range(2, 5), range(5, 3000), range(3000, 20_000)]
    edges = [(star[0], leaf) for star in stars for leaf in star[1:]]
    assert find_components(edges) == list(map(set, stars))
    assert choose_leaders_spy.call_count <= 3


def test_disjoint_trees_and_cycles_form_separate_components():
    rng = random.Random(1)
    components = [range(start, start + 40) for start in range(0, 400, 40)]
    tree_edges = [
        (node, rng.randrange(nodes[0], node))
        for nodes in components[::2]
        for node in nodes[1:]
    ]
    cycle_edges = [
        (node, nodes[i - 1])
        for nodes in components[1::2]
        for i, node in enumerate(nodes)
    ]
    assert find_components(tree_edges + cycle_edges) == list(map(set, components))


def test_ignores_self_loops():
    assert find_components([(1, 1)]) == []
