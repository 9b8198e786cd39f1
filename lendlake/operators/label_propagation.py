"""Bipartite label propagation: each side's communities are updated from those of the other side.

Few nodes change community after the first few iterations. Blocks therefore cache the last full
snapshot of the labels and receive only a delta: the XOR of the snapshot and the current labels,
which is nearly all zeros.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lendlake.operators.arrays import (
    factorize,
    offsets,
    order_of,
    ranges,
    runs,
    split_by,
    sum_by,
)
from lendlake.operators.block_graph import (
    DRIVER_ADDRESS,
    Block,
    BlockGraph,
    Inbox,
    received_values,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Send a new full snapshot once the deltas since the last one add up to this fraction of the edges.
_MAX_CHANGE_FRACTION = 0.4


class Labels:
    """The community labels of one side's nodes. ``saved`` lists the tables that store them."""

    def __init__(self, graph: BlockGraph, side: str):
        self._graph, self._side = graph, side
        self.saved = []
        self._base = None
        self._told = []
        self._changes = np.inf

    def start_apart(self) -> None:
        """Initialize each node as its own community."""
        self._told = [self._graph.hold(self._graph.run(self._side, _send_node_ids))]

    def follow(self, other: "Labels") -> float:
        """Assign each node to its best neighbouring community, and return the modularity."""
        graph = self._graph
        side = self._side
        needs_snapshot = self._changes > _MAX_CHANGE_FRACTION
        counts_df = graph.run(
            side, partial(_count_community_edges, graph.blocks), *other._told
        )
        volumes_df = graph.run(
            None,
            partial(_aggregate_volumes, graph.size, graph.hub_degrees[side]),
            counts_df,
        )
        inputs = (
            [volumes_df, *other._told]
            if needs_snapshot
            else [volumes_df, *other._told, self._base]
        )
        updated_df = graph.run(side, partial(_update_labels, graph.size), *inputs)
        saved_df, (total_gain, changed_edges) = graph.save(updated_df)
        if needs_snapshot:
            for cached_df in self._told[:1] + ([self._base] if self.saved else []):
                graph.release(cached_df)
            self._base = graph.hold(saved_df)
            messages = graph.hold(
                graph.run(side, partial(_send_labels, "labels"), self._base)
            )
            self.saved, self._told, self._changes = [saved_df], [messages], 0
        else:
            messages = graph.run(side, partial(_send_labels, "changes"), saved_df)
            self.saved, self._told = [self.saved[0], saved_df], [
                self._told[0],
                messages,
            ]
            self._changes += changed_edges / graph.size
        return float(total_gain / graph.size)

    def as_rows(self, saved: list[DataFrame]) -> DataFrame:
        """Return each node and its ``community`` as recorded in the ``saved`` tables."""
        messages = self._graph.run(self._side, _emit_node_labels, *saved)
        return self._graph.rows(messages, f"{self._side} long, community long")


def _send_node_ids(_: int, mail: Inbox) -> Iterator[tuple]:
    block = Block.of(mail)
    return block.tell("labels", block.nodes)


def _send_labels(topic: str, _: int, mail: Inbox) -> Iterator[tuple]:
    return Block.of(mail).tell(topic, _current_labels(mail))


def _emit_node_labels(number: int, mail: Inbox) -> Iterator[tuple]:
    block = Block.of(mail)
    yield number, "nodes", *(
        values[block.owned(number)] for values in (block.nodes, _current_labels(mail))
    )


def _count_community_edges(blocks: int, _: int, mail: Inbox) -> Iterator[tuple]:
    """Send each community's local edge counts, in total and per hub, to its owner block."""
    block = Block.of(mail)
    communities, candidate_idx = _candidate_communities(block, mail)
    volumes = np.bincount(candidate_idx, minlength=len(communities))
    hub_edge_counts = block.edges_here[block.hubs]
    hub_candidates = candidate_idx[
        ranges(offsets(block.edges_here)[block.hubs], hub_edge_counts)
    ]
    hub_idx, candidate_idx, link_counts = _count_candidate_links(
        np.arange(len(hub_edge_counts)).repeat(hub_edge_counts),
        hub_candidates,
        len(communities),
    )
    owners = _owner_block(communities, blocks)
    totals_by_owner = split_by(owners, blocks, communities, volumes)
    hub_counts_by_owner = split_by(
        owners[candidate_idx], blocks, hub_idx, communities[candidate_idx], link_counts
    )
    for destination, (totals, hub_counts) in enumerate(
        zip(totals_by_owner, hub_counts_by_owner)
    ):
        yield destination, "counts", *totals, *hub_counts


def _aggregate_volumes(
    edges: int, hub_degrees: np.ndarray, _: int, mail: Inbox
) -> Iterator[tuple]:
    """Send each block its communities' volumes and each hub's best community among those owned here."""
    community_ids, partial_volumes, hub_idx, hub_communities, link_counts = map(
        np.concatenate, zip(*mail["counts"])
    )
    communities, community_idx = factorize(community_ids)
    volumes = np.bincount(community_idx, partial_volumes).astype(np.int64)
    pair_keys, link_counts = sum_by(
        hub_idx * len(communities) + communities.searchsorted(hub_communities),
        link_counts,
    )
    hub_idx, candidate_idx = np.divmod(pair_keys, len(communities))
    candidate_gains = (
        link_counts - hub_degrees[hub_idx] / edges * volumes[candidate_idx]
    )
    hub_candidates = _select_best_candidates(
        hub_idx, candidate_gains, volumes[candidate_idx], communities[candidate_idx]
    )
    end_offsets = np.cumsum(
        [len(requested_ids) for requested_ids, *_ in mail["counts"]]
    )
    for destination, block_volumes in enumerate(
        np.split(volumes[community_idx], end_offsets[:-1])
    ):
        yield destination, "volumes", block_volumes, *hub_candidates


def _update_labels(edges: int, number: int, mail: Inbox) -> Iterator[tuple]:
    """Emit the new labels, as an XOR delta if the inbox has previous labels, and driver metrics."""
    block = Block.of(mail)
    communities, candidate_idx = _candidate_communities(block, mail)
    received_volumes, *hub_candidates = map(np.concatenate, zip(*mail["volumes"]))
    volumes = np.empty_like(received_volumes)
    volumes[order_of(_owner_block(communities, len(mail["volumes"])))] = (
        received_volumes
    )
    node_idx, candidate_idx, link_counts = _count_candidate_links(
        block.edge_nodes(), candidate_idx, len(communities)
    )
    candidate_gains = (
        link_counts - block.degree[node_idx] / edges * volumes[candidate_idx]
    )

    labels = np.zeros_like(block.nodes)
    gains = np.zeros(len(block.nodes))
    node_idx, best_gain, _, best_community = _select_best_candidates(
        node_idx, candidate_gains, volumes[candidate_idx], communities[candidate_idx]
    )
    labels[node_idx], gains[node_idx] = best_community, best_gain
    hub_idx, best_gain, _, best_community = _select_best_candidates(
        *(values[order_of(hub_candidates[0])] for values in hub_candidates)
    )
    labels[block.hubs[hub_idx]], gains[block.hubs[hub_idx]] = best_community, best_gain
    if mail["own"]:
        labels ^= _current_labels(mail)
    yield number, "own", labels
    metrics = [gains[block.owned(number)].sum(), block.edges_here[labels != 0].sum()]
    yield DRIVER_ADDRESS, "figures", np.array(metrics)


def _current_labels(mail: Inbox) -> np.ndarray:
    return np.bitwise_xor.reduce([labels for labels, in mail["own"]])


def _candidate_communities(block: Block, mail: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct neighbouring communities and each edge's index into them."""
    delta = received_values(mail, "changes") if mail["changes"] else 0
    communities, community_idx = factorize(received_values(mail, "labels") ^ delta)
    return communities, community_idx[block.slots]


def _owner_block(communities: np.ndarray, blocks: int) -> np.ndarray:
    return (pd.util.hash_array(communities) % blocks).astype(np.int64)


def _count_candidate_links(
    node_idx: np.ndarray, candidate_idx: np.ndarray, num_candidates: int
) -> tuple:
    pair_keys = np.sort(node_idx * num_candidates + candidate_idx)
    starts, link_counts = runs(pair_keys)
    return *np.divmod(pair_keys[starts], num_candidates), link_counts


def _select_best_candidates(
    node_idx: np.ndarray,
    gains: np.ndarray,
    volumes: np.ndarray,
    communities: np.ndarray,
) -> list:
    """Select the best candidate community for each node. Inputs must be sorted by node."""
    best_idx = np.arange(len(node_idx))
    # Break near ties in favour of the larger community; otherwise the smallest would always win.
    for score in (np.rint(gains), volumes, communities):
        score, (starts, lengths) = score[best_idx], runs(node_idx[best_idx])
        best_idx = best_idx[score == np.maximum.reduceat(score, starts).repeat(lengths)]
    return [values[best_idx] for values in (node_idx, gains, volumes, communities)]
