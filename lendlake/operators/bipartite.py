"""Iterative algorithms on a bipartite graph of groups and members.

Inputs have two columns, a group and a member, with no nulls or duplicate rows, and should be
materialized. Each iteration writes only a node table to shared storage. Edges are rewritten only
when half of them can be pruned, so the rewrites in total are smaller than the graph.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators import walk_rank
from lendlake.operators.block_graph import BlockGraph
from lendlake.operators.grouping import union_all
from lendlake.operators.hot_keys import HotKeys, sample_rows
from lendlake.operators.joins import RepeatedLookup, lookup_join
from lendlake.operators.label_propagation import Labels
from lendlake.operators.lineage import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
    scratch_scope,
)

_SIDES = ("group", "member")
_LEVELS_PER_TABLE = 32


class _Edges:
    """An edge table for repeated joins with sets of nodes. Use it as a context manager."""

    def __init__(self, memberships: DataFrame):
        self._rows = memberships.toDF(*_SIDES)
        self._size = self._rows.count()
        hot_keys = HotKeys.in_sample(
            sample_rows(self._rows), *([side] for side in _SIDES)
        )
        self._hot = dict(zip(_SIDES, hot_keys))
        self._lookups = {
            side: RepeatedLookup(self._rows, side, self._hot[side]) for side in _SIDES
        }

    def __enter__(self) -> "_Edges":
        return self

    def __exit__(self, *_) -> None:
        self._use(self._rows)

    def __len__(self) -> int:
        return self._size

    def of(self, nodes: DataFrame) -> DataFrame:
        """Return edges incident to distinct ``nodes``, whose only column is named after a side."""
        return self._lookups[nodes.columns[0]].join(nodes)

    def narrow(self, how: str, *node_tables: DataFrame) -> None:
        """Keep (``semi``) or drop (``anti``) the edges incident to the given nodes."""
        edges = self._rows
        for nodes in node_tables:
            edges = lookup_join(
                edges, nodes, nodes.columns, how, hot=self._hot[nodes.columns[0]]
            )
        previous_edges, (edges, self._size) = self._rows, materialize_with_count(edges)
        self._use(edges)
        discard(previous_edges)

    def _use(self, edges: DataFrame) -> None:
        self._rows = edges
        for lookup in self._lookups.values():
            lookup.continue_with(edges)


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member``'s distance from the nearest source, in groups traversed.

    The breadth-first search expands through group nodes, so a large group is traversed once rather
    than once per pair of members.
    """
    frontier = previous = materialize(sources.toDF("member").distinct())
    levels, visited_edge_count = [], 0
    with _Edges(memberships) as edges:
        for distance in count():
            levels.append(frontier.select("member", F.lit(distance).alias("distance")))
            group_counts = edges.of(frontier).groupBy("group").count()
            groups, frontier_edge_count = materialize_with_aggregates(
                group_counts, F.sum("count")
            )
            neighbours = edges.of(groups.select("group")).select("member").distinct()
            # Neighbours are in the same or an adjacent level, so older levels need not be checked.
            unvisited = neighbours.join(frontier.union(previous), "member", "anti")
            previous, (frontier, frontier_size) = frontier, materialize_with_count(
                unvisited
            )
            discard(groups)
            if not frontier_size:
                return union_all(levels)
            if len(levels) == _LEVELS_PER_TABLE:
                levels = [materialize(union_all(levels))]
            if 2 * (
                visited_edge_count := visited_edge_count + frontier_edge_count
            ) > len(edges):
                edges.narrow("anti", union_all(levels).select("member"))
                visited_edge_count = 0


def k_core(memberships: DataFrame, k: int) -> DataFrame:
    """Return the largest subgraph in which every node has at least ``k`` neighbours.

    Repeatedly removes nodes with degree below ``k`` and decrements their neighbours' degrees.
    Columns: ``side``, ``node``, ``degree``.
    """

    def count_degrees(edges: DataFrame, side: str, sign: int) -> DataFrame:
        nodes = edges.groupBy(F.col(side).alias("node")).agg(
            (sign * F.count("*")).alias("degree")
        )
        return nodes.select(F.lit(side).alias("side"), "node", "degree")

    def select_side(nodes: DataFrame, side: str) -> DataFrame:
        return nodes.filter(F.col("side") == side).select(F.col("node").alias(side))

    is_below_k = F.col("degree") < k
    metrics = F.count_if(is_below_k), F.sum("degree")
    degrees = union_all(
        count_degrees(memberships.toDF(*_SIDES), side, +1) for side in _SIDES
    )
    nodes, num_below_k, degree_sum = materialize_with_aggregates(degrees, *metrics)
    with _Edges(memberships) as edges:
        while num_below_k:
            if degree_sum < len(edges):
                edges.narrow("semi", *(select_side(nodes, side) for side in _SIDES))
            removed, deltas = materialize(nodes.filter(is_below_k)), [
                nodes.filter(~is_below_k)
            ]
            for side, other_side in (_SIDES, _SIDES[::-1]):
                deltas.append(
                    count_degrees(edges.of(select_side(removed, side)), other_side, -1)
                )
            updated = (
                union_all(deltas)
                .groupBy("side", "node")
                .agg(F.sum("degree").alias("degree"))
            )
            # Removed nodes get negative degrees; zero-degree nodes have no neighbours to update.
            previous_nodes = nodes
            nodes, num_below_k, degree_sum = materialize_with_aggregates(
                updated.filter("degree > 0"), *metrics
            )
            discard(previous_nodes, removed)
    return nodes


def member_pagerank(
    memberships: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each ``member``'s PageRank for a member-to-group-to-member random walk.

    ``score`` solves ``score = 1 - damping + damping * received`` within the relative ``tolerance``.
    The walk is reversible, so the system is symmetric when weighted by inverse degree, and the
    conjugate gradient method needs about half as many passes over the edges as power iteration.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    memberships = memberships.toDF(*_SIDES)
    if memberships.isEmpty():
        return memberships.select("member", F.lit(1.0).alias("score"))
    with BlockGraph(memberships) as graph:
        # Bounding the residual by this fraction of the constant term bounds every relative error.
        state = walk_rank.solve_pagerank(graph, damping, tolerance * (1 - damping))

    # Adding the residual gives one more power iteration without another pass over the edges.
    score = F.greatest(F.col("score") + F.col("residual"), F.lit(1 - damping))
    return state.select("member", score.alias("score"))


def detect_communities(memberships: DataFrame) -> tuple[DataFrame, float]:
    """Return the ``community`` of each ``member`` and the resulting bipartite modularity.

    Uses label propagation (Barber and Clark, 2009). Each group starts in its own community. The two
    sides then update alternately: each node joins the community with the most neighbours in excess
    of the number expected for its size, which stops a hub from absorbing the whole graph. Iteration
    continues while modularity improves, and the best assignment is returned.
    """
    memberships = memberships.toDF(*_SIDES)
    if memberships.isEmpty():
        return memberships.select("member", F.col("group").alias("community")), 0.0
    best_labels, best_modularity = None, -math.inf
    with scratch_scope() as keep, BlockGraph(memberships) as graph:
        groups, members = (Labels(graph, side) for side in _SIDES)
        groups.start_apart()
        while True:
            members.follow(groups)
            modularity = groups.follow(members)
            if modularity <= best_modularity or math.isclose(
                modularity, best_modularity
            ):
                return keep(materialize(members.as_rows(best_labels))), best_modularity
            best_labels, best_modularity = members.saved, modularity
