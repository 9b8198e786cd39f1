"""A block-partitioned bipartite graph for iterative message-passing algorithms.

The nodes of each side are hash-partitioned into blocks, which are cached with their edges. Each
block has a routing table that lists, in order, its nodes adjacent to each block of the other side.
A step therefore sends one plain array to each block, with no edges, ids or duplicate values. A hub
(a node with too many edges for one block) is replicated to every block, and each replica holds the
edges to the neighbours that hash to that block.

Blocks exchange data and store state as *messages*: rows with a ``block``, ``sender``, ``topic`` and
``data``.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.arrays import (
    block_count,
    factorize,
    order_of,
    pack,
    runs,
    unpack,
)
from lendlake.operators.grouping import union_all
from lendlake.operators.hot_keys import HotKeys, sample_rows
from lendlake.operators.lineage import materialize_with_aggregates

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Destination for metric arrays, which ``BlockGraph.save`` sums on the driver.
DRIVER_ADDRESS = -1
_MESSAGE_SCHEMA = "block int, sender int, topic string, data binary"

# Maps each topic to the arrays received from each sender, ordered by sender.
Inbox = dict[str, list[list[np.ndarray]]]


class Block(NamedTuple):
    """A partition of one side's nodes, sorted by id, with their edges sorted by node."""

    nodes: np.ndarray
    degree: np.ndarray
    hubs: np.ndarray
    edges_here: np.ndarray
    # For each edge, the index of its other endpoint in the values that the block receives.
    slots: np.ndarray
    # Routing table: the node indices sent to each block of the other side, and their end offsets.
    routes: np.ndarray
    route_ends: np.ndarray

    @classmethod
    def of(cls, inbox: Inbox) -> "Block":
        """Read the current block from a step's inbox."""
        return cls(*inbox["block"][0])

    def edge_nodes(self) -> np.ndarray:
        """Return the local node index of each edge."""
        return np.arange(len(self.nodes)).repeat(self.edges_here)

    def tell(self, topic: str, values: np.ndarray) -> Iterator[tuple]:
        """Yield messages that send each node's value to the blocks of its neighbours."""
        for destination, payload in enumerate(
            np.split(values[self.routes], self.route_ends[:-1])
        ):
            yield destination, topic, payload

    def owned(self, block_id: int) -> np.ndarray:
        """Return a mask of the nodes this block owns. Block 0 owns all hubs, so each counts once."""
        is_owned = np.ones(len(self.nodes), bool)
        is_owned[self.hubs] = block_id == 0
        return is_owned


def received_values(inbox: Inbox, topic: str) -> np.ndarray:
    """Return the values received from the other side, in the order that ``Block.slots`` indexes."""
    return np.concatenate([values for values, in inbox[topic]])


class BlockGraph:
    """A block-partitioned graph built from materialized, distinct edges.

    The two edge columns name the sides. Use it as a context manager.
    """

    def __init__(self, edges: DataFrame):
        self._spark = edges.sparkSession
        sides = edges.columns
        self.size = edges.count()
        self.blocks = block_count(self._spark, self.size)
        self._address = self._addresses()
        hot_keys = HotKeys.in_sample(sample_rows(edges), *([side] for side in sides))
        self._is_hub = {side: keys.is_hot() for side, keys in zip(sides, hot_keys)}
        self.hub_degrees = {}
        self._cached = set()
        self._sides = {}
        for side, other_side in (sides, sides[::-1]):
            self._sides[side] = self.hold(self._cut(edges, side, other_side))

    def __enter__(self) -> "BlockGraph":
        return self

    def __exit__(self, *_) -> None:
        for cached_df in list(self._cached):
            self.release(cached_df)

    def run(self, side: str | None, step: Callable, *messages: DataFrame) -> DataFrame:
        """Call ``step`` with each block's id and ``Inbox``, and return the messages it sends.

        ``step`` yields ``(destination, topic, *arrays)`` tuples. If ``side`` is given, it can read
        its block with ``Block.of``.
        """

        def apply_step(incoming: pa.Table) -> pa.Table:
            block_id = incoming["block"][0].as_py()
            inbox = defaultdict(list)
            for i in np.asarray(incoming["sender"]).argsort().tolist():
                inbox[incoming["topic"][i].as_py()].append(
                    unpack(incoming["data"][i].as_buffer())
                )
            return _serialize_messages(block_id, step(block_id, inbox))

        inputs = [*messages, self._sides[side]] if side else messages
        inbox_df = union_all(
            df if df in self._cached else self._deliver(df) for df in inputs
        )
        return inbox_df.groupBy("address").applyInArrow(apply_step, _MESSAGE_SCHEMA)

    def hold(self, messages: DataFrame) -> DataFrame:
        """Cache messages partitioned by destination, so steps can reuse them without a shuffle."""
        cached_df = self._deliver(messages).persist()
        self._cached.add(cached_df)
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        return cached_df

    def release(self, cached_df: DataFrame) -> None:
        """Unpersist cached messages that are no longer needed."""
        self._cached.remove(cached_df)
        cached_df.unpersist()

    @staticmethod
    def save(messages: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Return the materialized messages and the sum of metrics sent to ``DRIVER_ADDRESS``."""
        is_metric = F.col("block") == DRIVER_ADDRESS
        saved_df, payloads = materialize_with_aggregates(
            messages, F.collect_list(F.when(is_metric, F.hex("data")))
        )
        metrics = (unpack(bytes.fromhex(payload))[0] for payload in sorted(payloads))
        return saved_df, sum(metrics)

    @staticmethod
    def rows(messages: DataFrame, schema: str) -> DataFrame:
        """Deserialize the arrays in each message into the columns of ``schema``."""

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["data"]:
                    yield pa.record_batch(
                        unpack(payload.as_buffer())[: len(columns)], columns
                    )

        columns = [field.split()[0] for field in schema.split(",")]
        return messages.filter(F.col("block") != DRIVER_ADDRESS).mapInArrow(
            deserialize_batches, schema
        )

    def _deliver(self, messages: DataFrame) -> DataFrame:
        addressed_df = messages.filter(F.col("block") != DRIVER_ADDRESS).withColumn(
            "address", self._address
        )
        return addressed_df.repartition(self.blocks, "address")

    def _addresses(self) -> Column:
        """Map each block to a key that hashes to its own partition, as block ids would collide."""
        for keys_per_block in count(16, 16):
            keys_df = self._spark.range(keys_per_block * self.blocks, numPartitions=1)
            min_keys = (
                keys_df.groupBy(F.pmod(F.hash("id"), F.lit(self.blocks)))
                .min("id")
                .collect()
            )
            if len(min_keys) == self.blocks:
                return F.get(F.lit([key for _, key in sorted(min_keys)]), "block").cast(
                    "long"
                )

    def _cut(self, edges: DataFrame, side: str, other_side: str) -> DataFrame:
        def assign_block(node: str, neighbour: str) -> Column:
            key = F.when(self._is_hub[node], F.xxhash64(neighbour)).otherwise(
                F.xxhash64(node)
            )
            return F.pmod(key, F.lit(num_blocks)).cast("int")

        def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_id = TaskContext.get().partitionId()
            empty = np.empty((3, 0), np.int64)
            edge_arrays = np.hstack(
                [empty, *(np.vstack(batch.columns) for batch in batches)]
            )
            block = _block(*edge_arrays, hubs, hub_degrees, num_blocks)
            yield from _serialize_messages(
                block_id, [(block_id, "block", *block)]
            ).to_batches()

        hub_rows = edges.filter(self._is_hub[side]).groupBy(side).count().collect()
        hubs, hub_degrees = (
            np.array(sorted(map(tuple, hub_rows)), np.int64).reshape(-1, 2).T
        )
        num_blocks, self.hub_degrees[side] = self.blocks, hub_degrees
        return (
            edges.repartitionById(num_blocks, assign_block(side, other_side))
            .select(side, other_side, assign_block(other_side, side).alias("peer"))
            .mapInArrow(build_block, _MESSAGE_SCHEMA)
        )


def _block(
    src_ids: np.ndarray,
    dst_ids: np.ndarray,
    dst_blocks: np.ndarray,
    hubs: np.ndarray,
    hub_degrees: np.ndarray,
    num_blocks: int,
) -> Block:
    """Build a block and its routing table from edge arrays.

    Sender and receiver both sort a route's nodes by id, so they need no coordination.
    """
    nodes, node_idx = factorize(np.append(hubs, src_ids))
    hubs, node_idx = np.split(node_idx, [len(hubs)])
    local_degree = np.bincount(node_idx, minlength=len(nodes))
    degree = local_degree.copy()
    degree[hubs] = hub_degrees
    neighbours, neighbour_idx = factorize(dst_ids)
    _, slots = factorize(dst_blocks * len(neighbours) + neighbour_idx)
    route_keys = np.sort(dst_blocks * len(nodes) + node_idx)
    destinations, routes = np.divmod(route_keys[runs(route_keys)[0]], len(nodes))
    route_ends = np.bincount(destinations, minlength=num_blocks).cumsum()
    return Block(
        nodes, degree, hubs, local_degree, slots[order_of(node_idx)], routes, route_ends
    )


def _serialize_messages(sender: int, messages: Iterator[tuple]) -> pa.Table:
    fields = {
        "block": pa.int32(),
        "sender": pa.int32(),
        "topic": pa.string(),
        "data": pa.binary(),
    }
    rows = [
        dict(zip(fields, (destination, sender, topic, pack(*arrays))))
        for destination, topic, *arrays in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))
