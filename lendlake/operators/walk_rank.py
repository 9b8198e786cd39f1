"""Conjugate gradient solver for the PageRank of a member-group-member random walk."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.block_graph import (
    DRIVER_ADDRESS,
    Block,
    BlockGraph,
    Inbox,
    received_values,
)
from lendlake.operators.lineage import discard

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = "member long, degree long, score double, residual double, direction double, effect double"


def solve_pagerank(graph: BlockGraph, damping: float, tolerance: float) -> DataFrame:
    """Return each ``member`` with a ``score`` whose ``residual`` is within ``tolerance``."""
    iteration = _SolverIteration(damping, step=0.0, momentum=0.0)
    prev_checkpoints = []
    while True:
        group_sums = graph.run(
            "group",
            iteration.add_up,
            graph.run("member", iteration.give, *prev_checkpoints),
        )
        member_sums = graph.run(
            "member",
            iteration.add_up,
            graph.run("group", iteration.pass_on, group_sums),
        )
        checkpoint, (norm_sq, curvature) = graph.save(
            graph.run("member", iteration.take, member_sums, *prev_checkpoints)
        )
        discard(*prev_checkpoints)
        step = float(norm_sq / curvature)
        # Deduplicate hubs: each has a nonzero degree in only one block.
        state_df = graph.rows(checkpoint, _STATE_SCHEMA).filter("degree > 0")
        score = F.col("score") + step * F.col("direction")
        residual = F.col("residual") - step * F.col("effect")
        max_residual, next_norm_sq = state_df.agg(
            F.max(F.abs(residual)), F.sum(residual**2 / state_df.degree)
        ).first()
        if max_residual <= tolerance:
            return state_df.select(
                "member", score.alias("score"), residual.alias("residual")
            )
        iteration = iteration._replace(step=step, momentum=next_norm_sq / norm_sq)
        prev_checkpoints = [checkpoint]


class _SolverIteration(NamedTuple):
    """One iteration, which first advances the saved state by ``step`` in its search direction."""

    damping: float
    step: float
    momentum: float

    def give(self, _: int, inbox: Inbox) -> Iterator[tuple]:
        block, (*_, direction) = Block.of(inbox), self._state(inbox)
        return block.tell("shares", direction / block.degree)

    def add_up(self, block_id: int, inbox: Inbox) -> Iterator[tuple]:
        block = Block.of(inbox)
        contributions = received_values(inbox, "shares")[block.slots]
        sums = np.bincount(block.edge_nodes(), contributions, len(block.nodes))
        yield block_id, "sums", sums
        for dest_block_id in range(len(block.route_ends) if len(block.hubs) else 0):
            yield dest_block_id, "hubs", sums[block.hubs]

    def pass_on(self, _: int, inbox: Inbox) -> Iterator[tuple]:
        block = Block.of(inbox)
        return block.tell("shares", _sum_received(inbox) / block.degree)

    def take(self, block_id: int, inbox: Inbox) -> Iterator[tuple]:
        block, (score, residual, direction) = Block.of(inbox), self._state(inbox)
        matvec = direction - self.damping * _sum_received(inbox)
        is_owned = block.owned(block_id)
        yield block_id, "state", block.nodes, block.degree * is_owned, score, residual, direction, matvec
        weight = is_owned / block.degree
        inner_products = [
            (weight * residual**2).sum(),
            (weight * direction * matvec).sum(),
        ]
        yield DRIVER_ADDRESS, "figures", np.array(inner_products)

    def _state(self, inbox: Inbox) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        zeros = np.zeros(len(Block.of(inbox).nodes))
        initial_state = [zeros, zeros + 1 - self.damping, zeros, zeros]
        *_, score, residual, direction, matvec = (
            inbox["state"][0] if inbox["state"] else initial_state
        )
        score = score + self.step * direction
        residual = residual - self.step * matvec
        return score, residual, residual + self.momentum * direction


def _sum_received(inbox: Inbox) -> np.ndarray:
    sums = received_values(inbox, "sums")
    sums[Block.of(inbox).hubs] = sum(partial_sum for partial_sum, in inbox["hubs"])
    return sums
