"""Tests for call ordering. All calls are synthetic."""

import random

from lendlake.llm import call_order
from tests.support import make_df, rows

DEPENDENCY_SCHEMA = (
    "conv_id long, call_id string, turn long, needed string, needed_turn long"
)


def make_dependencies(
    conv_id: int, turns: list[int], edges: set[tuple[int, int]]
) -> list[tuple]:
    return [(conv_id, f"c{a}", turns[a], f"c{b}", turns[b]) for a, b in edges]


def reference_schedule(dependencies: list[tuple]) -> list[tuple]:
    """Schedule calls in topological order. Calls left unscheduled depend on a cycle."""
    graph, turns, slots = {}, {}, {}
    for conv_id, call, turn, dep, dep_turn in dependencies:
        graph.setdefault((conv_id, call), []).append((conv_id, dep))
        turns |= {(conv_id, call): turn, (conv_id, dep): dep_turn}
    while ready := [
        c for c in turns.keys() - slots if all(d in slots for d in graph.get(c, ()))
    ]:
        for call in ready:
            lower_bounds = (
                (slots[dep][0], slots[dep][1] + 1) for dep in graph.get(call, ())
            )
            slots[call] = max([(turns[call], 0), *lower_bounds])
    out_of_order = {
        conv_id for conv_id, _, turn, _, dep_turn in dependencies if dep_turn >= turn
    }
    affected = (call for call in graph if call[0] in out_of_order)
    return rows(
        (*call, call not in slots, *slots.get(call, (None, None))) for call in affected
    )


def compute_slots(spark, dependencies: list[tuple]) -> list[tuple]:
    slots_df = call_order.compute_earliest_slots(
        make_df(spark, DEPENDENCY_SCHEMA, dependencies)
    )
    return rows(slots_df.select(*call_order.CALL_KEY, "slot.*"))


def test_earliest_slots_match_reference_on_random_cyclic_and_acyclic_graphs(spark):
    rng, deps = random.Random(0), []
    for conv_id in range(300):
        size = rng.randint(2, 12)
        edges = {
            (rng.randrange(size), rng.randrange(size))
            for _ in range(size + conv_id % 7)
        }
        if conv_id % 3:
            edges = {(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]}
        deps += make_dependencies(conv_id, rng.choices(range(6), k=size), edges)
    assert compute_slots(spark, deps) == reference_schedule(deps)


def test_long_chains_and_cycles_take_a_logarithmic_number_of_passes(spark, monkeypatch):
    size = 500
    next_pass = call_order._next_pass
    passes = []
    chain = {(n + 1, n) for n in range(size - 1)}
    ordered = list(range(size))
    cases = [
        ordered[::-1],
        [0] * size,
        [size, *ordered[1:]],
        random.Random(0).sample(ordered, size),
    ]
    deps = [
        dep
        for i, turns in enumerate(cases)
        for dep in make_dependencies(i, turns, chain)
    ]
    deps += make_dependencies(len(cases), ordered, chain | {(0, size - 1)})

    def spy(*dfs):
        passes.append(dfs)
        return next_pass(*dfs)

    monkeypatch.setattr(call_order, "_next_pass", spy)
    assert compute_slots(spark, deps) == reference_schedule(deps)
    assert len(passes) <= size.bit_length() + 3
