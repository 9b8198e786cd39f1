"""Connected components by iterative graph contraction.

Each iteration draws a new ranking, merges nodes into a lower-ranked neighbour, and keeps only the
edges between the remaining nodes. This removes a constant fraction of the nodes even on a long
chain, so the iteration count grows with the logarithm of the graph's size rather than with its
diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Within a
task, all nodes connected by the task's local edges are merged at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.changes import update_from
from lendlake.operators.grouping import with_aggregates
from lendlake.operators.lineage import discard, materialize

EDGES_PER_CHUNK = 1 << 21


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list.

    A component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("node", "root")
    contractions = []
    while not contractions or not edges.isEmpty():
        seed = len(contractions)
        # Contracting before the shuffle reduces a hub to one edge per task, which avoids skew.
        shuffled_df = _contract(edges, seed, chunk_edges).repartition("node")
        stars_df = _contract(
            shuffled_df.sortWithinPartitions("node"), seed, chunk_edges
        )
        min_rank_root = F.min_by("root", _node_hash("root", seed)).over(
            Window.partitionBy("node")
        )
        contractions.append(
            materialize(stars_df.withColumn("component", min_rank_root).distinct())
        )
        edges = (
            contractions[-1]
            .filter("root <> component")
            .drop("node")
            .toDF("node", "root")
        )

    def get_labels(stars_df: DataFrame) -> DataFrame:
        return stars_df.filter("root = component").drop("root")

    labels_df = get_labels(contractions.pop())
    for stars_df in reversed(contractions):
        resolved_df = labels_df.toDF("component", "final")
        labels_df = update_from(
            get_labels(stars_df), resolved_df, "component", component=F.col("final")
        )
        labels_df = materialize(labels_df)
        discard(stars_df)
    return labels_df


def linked_members(
    memberships: DataFrame, group: list[str], member_col: str
) -> DataFrame:
    """Return the ``component`` of each member that shares a group, following links transitively.

    Each group becomes a star graph centred on its minimum member, which avoids generating all pairs.
    """
    stars_df = with_aggregates(memberships, group, centre=F.min(member_col))
    edges = stars_df.filter(F.col(member_col) != F.col("centre")).select(
        member_col, "centre"
    )
    return connected_components(edges).toDF(member_col, "component")


def _node_hash(node: str, seed: int) -> Column:
    # Hashing a single 64-bit value with a fixed seed is a permutation, so ranks never tie.
    return F.xxhash64(F.lit(seed), node)


def _contract(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Link each node to the lowest-ranked node reachable within its chunk of edges."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        ids = np.concatenate(columns[:2])
        ranks = np.concatenate(columns[2:])
        _, first_idx, inverse_idx = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = ids[first_idx]
        endpoints = inverse_idx.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_edges:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield contract_chunk(chunk)

    ranked_df = edges.select(
        "node", "root", _node_hash("node", seed), _node_hash("root", seed)
    )
    return ranked_df.mapInArrow(contract_partition, "node long, root long")
