"""Test path-doubling graph operators against brute-force, edge-by-edge traversal."""

import random

import pytest

from cohortloom.operators.frames import create_local_dataframe
from cohortloom.operators.graph import resolve_terminal_nodes, transitive_closure
from tests.support import assert_rows

EDGE_SCHEMA = "source bigint, target bigint"


def brute_force_closure(edges):
    """Return the shortest and longest path lengths for each reachable pair of distinct nodes.

    A path with at least as many edges as the graph has nodes must contain a cycle, so the longest
    length for that pair is None.
    """
    edges = {(source, target) for source, target in edges if source != target}
    node_count = len({node for edge in edges for node in edge})
    lengths_by_pair, frontier = {}, edges
    for length in range(1, 3 * node_count):
        for pair in frontier:
            lengths_by_pair.setdefault(pair, []).append(length)
        frontier = {(a, d) for a, b in frontier for c, d in edges if b == c}
    return [
        (
            source,
            target,
            min(lengths),
            max(lengths) if max(lengths) < node_count else None,
        )
        for (source, target), lengths in lengths_by_pair.items()
        if source != target
    ]


def generate_random_hierarchy(seed, node_count):
    rng = random.Random(seed)
    children = [node for node in range(1, node_count) for _ in range(rng.randint(1, 2))]
    return [(child, rng.randrange(max(0, child - 4), child)) for child in children]


# Every pair of nodes is directly connected, but the longest path has 11 edges.
SHORTCUT_EDGES = [(a, b) for a in range(100, 112) for b in range(a + 1, 112)]
CYCLIC_EDGES = [
    (200, 201),
    (201, 202),
    (202, 200),
    (203, 200),
    (202, 204),
    (203, 204),
    (203, 205),
]


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1)],
        generate_random_hierarchy(1, 25) + [(3, 3)],
        SHORTCUT_EDGES + CYCLIC_EDGES + [(204, 111), (300, 301), (301, 300)],
    ],
    ids=["self edge", "hierarchy", "shortcuts and cycles"],
)
def test_transitive_closure(spark, edges):
    closure_df = transitive_closure(create_local_dataframe(spark, edges, EDGE_SCHEMA))
    assert_rows(closure_df, brute_force_closure(edges))


def test_resolves_terminal_nodes_and_returns_null_for_cycles(spark):
    successor = {node: node + 1 for node in range(17)} | {30: 3, 31: 30}
    successor |= {40: 40, 41: 40, 50: 51, 51: 52, 52: 50, 53: 50, 60: 61, 61: 60}

    def find_terminal_node(node):
        for hops in range(len(successor) + 1):
            if node not in successor:
                return node, hops
            node = successor[node]
        return None, None

    terminals_df = resolve_terminal_nodes(
        create_local_dataframe(spark, successor.items(), EDGE_SCHEMA)
    )
    assert_rows(terminals_df, [(node, *find_terminal_node(node)) for node in successor])
