"""Tests for graph algorithms on worst-case topologies and against reference solutions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from lendlake.operators import bipartite, components
from lendlake.sources.tables import read_table
from tests.support import make_df, rows

EDGE_SCHEMA = "first long, second long"


def get_components(labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_converges_quickly_on_chains_and_stars(
    cluster, monkeypatch
):
    chain = [(n, n + 1) for n in range(3000)]
    star = [(2**62, n) for n in range(-2000, -1000)]
    extra_edges = [(5000, 5001), (5001, 5000), (5000, 5001), (6000, 6000)]
    original_contract = components._contract
    seeds = set()

    def spy(edges, seed, chunk_edges):
        seeds.add(seed)
        return original_contract(edges, seed, chunk_edges)

    monkeypatch.setattr(components, "_contract", spy)
    edges = make_df(
        cluster, EDGE_SCHEMA, random.Random(0).sample(chain + star + extra_edges, 4004)
    )
    labels = rows(components.connected_components(edges))
    expected = [range(3001), [2**62, *range(-2000, -1000)], [5000, 5001], [6000]]
    assert (
        get_components(labels) == set(map(frozenset, expected)) and len(labels) == 4005
    )
    assert 1 < len(seeds) <= 12


def test_shortest_distances_traverses_entire_chain(spark, monkeypatch):
    monkeypatch.setattr(bipartite, "_LEVELS_PER_TABLE", 3)
    chain = [(group, member) for group in range(8) for member in (group, group + 1)]
    edges = make_df(spark, EDGE_SCHEMA, chain + [(20, 0), (20, 2), (30, 50), (30, 51)])
    distances = bipartite.shortest_distances(
        edges, make_df(spark, "member long", [(0,)])
    )
    assert rows(distances) == [
        (0, 0),
        (1, 1),
        *((member, member - 1) for member in range(2, 9)),
    ]


def test_k_core_iteratively_prunes_low_degree_nodes(spark):
    biclique = [(group, member) for group in (0, 1) for member in (0, 1)]
    tail = [(group, member) for group in (2, 3) for member in (group - 1, group)]
    core = bipartite.k_core(make_df(spark, EDGE_SCHEMA, biclique + tail), 2)
    assert rows(core) == [
        (side, node, 2) for side in ("group", "member") for node in (0, 1)
    ]


def assert_ranks_match_exact_solution(scores, edges):
    readers, books = (np.unique(side, return_inverse=True)[1] for side in zip(*edges))
    exact = np.ones(books.max() + 1)
    for _ in range(200):
        contributions = exact / np.bincount(books)
        per_reader = np.bincount(readers, contributions[books]) / np.bincount(readers)
        exact = 0.15 + 0.85 * np.bincount(books, per_reader[readers])
    assert [book for book, _ in scores] == sorted({book for _, book in edges})
    np.testing.assert_allclose([score for _, score in scores], exact, rtol=0.001)
