"""Topological sorting of tool calls that keeps each as close as possible to its original turn.

A call's *slot* is a turn and a depth within that turn: either its original turn or the position
just after its latest dependency. Delays propagate along dependency edges and along a shortcut from
each call to a distant ancestor, whose length doubles in every iteration (pointer jumping). Chains
and cycles therefore converge in a logarithmic number of iterations, and no graph needs more than
edge-by-edge propagation would. Rows have a fixed size, and no conversation is ever collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import discard, materialize, materialize_with_aggregates

CALL_KEY = ["conv_id", "call_id"]
_DEPENDENCY_KEY = ["conv_id", "needed"]


def compute_earliest_slots(links: DataFrame) -> DataFrame:
    """Compute the earliest ``slot`` of each call with dependencies in out-of-order conversations.

    ``links`` has one row per dependency edge: a call and its ``turn``, plus the call it depends on
    (``needed``) and that call's ``needed_turn``. A call in or downstream of a dependency cycle
    cannot be scheduled, so its slot is marked ``in_cycle`` and has a null turn.
    """
    is_out_of_order = F.col("needed_turn") >= F.col("turn")
    conversations = links.groupBy("conv_id").agg(
        F.count("*").alias("links"), F.max(is_out_of_order).alias("late")
    )
    links = materialize(
        lookup_join(
            links, materialize(conversations.filter("late").drop("late")), "conv_id"
        )
    )
    latest_dependencies = links.groupBy(*CALL_KEY, "turn", "links").agg(
        F.max(F.struct("needed_turn", "needed")).alias("latest")
    )
    state = latest_dependencies.select("*", "latest.*").select(
        *CALL_KEY,
        "links",
        F.greatest(
            _slot_struct(F.col("turn"), 0), _slot_struct(F.col("needed_turn"), 1)
        ).alias("slot"),
        _shortcut_struct(1, F.col("needed")).alias("shortcut"),
        is_out_of_order.alias("is_delayed"),
    )
    state, num_delayed = materialize_with_aggregates(state, F.count_if("is_delayed"))
    while num_delayed:
        previous_state = state
        state, num_delayed = materialize_with_aggregates(
            _next_pass(state, links), F.count_if("is_delayed")
        )
        discard(previous_state)
    return state.select(*CALL_KEY, "slot")


def _next_pass(state: DataFrame, links: DataFrame) -> DataFrame:
    """Reschedule each call after its newly delayed dependencies and its shortcut target."""
    sources = state.withColumnRenamed("call_id", "needed")
    direct_edges = links.select(
        *CALL_KEY, "needed", F.lit(1).cast("long").alias("steps")
    )
    shortcut_edges = state.filter("NOT slot.in_cycle").select(
        *CALL_KEY, "shortcut.needed", "shortcut.steps"
    )
    messages = lookup_join(
        direct_edges, sources.filter("is_delayed"), _DEPENDENCY_KEY
    ).unionByName(lookup_join(shortcut_edges, sources, _DEPENDENCY_KEY))
    # A path longer than its conversation's edge count must contain a cycle.
    depth = F.col("slot.depth") + F.col("steps")
    in_cycle = F.col("slot.in_cycle") | (depth > F.col("links"))
    slot = F.when(in_cycle, _slot_struct(None, None, True)).otherwise(
        _slot_struct(F.col("slot.turn"), depth)
    )
    steps = F.least(F.col("steps") + F.col("shortcut.steps"), F.col("links") + 1)
    shortcut = _shortcut_struct(steps, F.col("shortcut.needed")).alias("shortcut")
    updates = messages.groupBy(CALL_KEY).agg(
        F.max(F.struct(slot.alias("slot"), shortcut)).alias("latest"),
        F.max(shortcut).alias("longest"),
    )
    is_delayed = F.coalesce(F.col("latest.slot") > F.col("slot"), F.lit(False))
    next_shortcut = F.coalesce(
        F.when(is_delayed, F.col("latest.shortcut")), "longest", "shortcut"
    )
    return state.join(updates, CALL_KEY, "left").select(
        *CALL_KEY,
        "links",
        F.greatest("latest.slot", "slot").alias("slot"),
        next_shortcut.alias("shortcut"),
        is_delayed.alias("is_delayed"),
    )


def _slot_struct(
    turn: Column | None, depth: Column | int | None, in_cycle: bool = False
) -> Column:
    turn = F.lit(turn).cast("long")
    depth = F.lit(depth).cast("long")
    return F.struct(
        F.lit(in_cycle).alias("in_cycle"), turn.alias("turn"), depth.alias("depth")
    )


def _shortcut_struct(steps: Column | int, ancestor_id: Column) -> Column:
    return F.struct(
        F.lit(steps).cast("long").alias("steps"), ancestor_id.alias("needed")
    )
