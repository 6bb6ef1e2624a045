"""Tests for connected components against a pure Python reference."""

import random
from itertools import pairwise

from forecourt.operators.components import connected_components, edges_by_shared_value
from tests.comparison import assert_same_rows, sorted_rows

EDGES_SCHEMA = "node bigint, neighbour bigint"


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_components_match_reference_for_path_star_and_random_graphs(frame):
    rng = random.Random(4)
    edges = [
        *pairwise(range(-60, 60)),
        *pairwise(rng.sample(range(1000, 1100), 100)),
        *((2100, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        *[(5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)],
    ]
    assert_same_rows(
        sorted_rows(connected_components(frame(EDGES_SCHEMA, *edges))),
        reference_components(edges),
    )


def test_empty_graph_has_no_components(frame):
    assert sorted_rows(connected_components(frame(EDGES_SCHEMA))) == []


def test_edges_by_shared_value_builds_star_graph_and_ignores_nulls(frame):
    df = frame(
        "id bigint, name string",
        (3, "a"),
        (1, "a"),
        (2, "a"),
        (4, "b"),
        (4, "b"),
        (5, None),
        (6, None),
    )
    assert sorted_rows(edges_by_shared_value(df, "id", ["name"])) == [(2, 1), (3, 1)]
