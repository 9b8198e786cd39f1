"""Compact shuffling of sparse matrix entries, a few bytes each, into blocks that fit in memory.

A shuffled row is several times larger than an entry, so entries are packed into *cells*, one per
target. With one partition per block, a large corpus would have more targets than a task has
entries. Cells are therefore routed to a bounded number of partitions. A partition that holds
several blocks repacks its cells and has Spark sort them by block, spilling to disk if necessary.

Entries are the columns of a two-dimensional array of 64-bit integers. Entries with two fields
(document and column) are partitioned by column. Those that also have a frequency and a weight are
partitioned by document. Routing is independent of how entries are packed, so a retried task sends
the same entries to each partition.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendlake.llm.arrays import mixed, to_object_array, run_starts

ENTRY_FIELDS = ("doc", "column", "frequency", "weight")
CELL_SCHEMA = "target int, first_doc long, " + ", ".join(
    f"`{name}` binary" for name in ENTRY_FIELDS
)
# Use one partition per block up to this limit, even if the session has fewer shuffle partitions.
MAX_OWN_PARTITIONS = 2048
_ENTRIES_PER_CELL = 128
_MAX_BUFFERED_ENTRIES = 1 << 21

Batches = Iterator[pa.RecordBatch]


class Layout(NamedTuple):
    """The distribution of blocks across shuffle partitions."""

    partitions: int
    blocks_each: int

    @classmethod
    def of(cls, num_blocks: int, shuffle_partitions: int) -> "Layout":
        """Create a layout with at least the given numbers of blocks and partitions."""
        num_partitions = max(shuffle_partitions, min(num_blocks, MAX_OWN_PARTITIONS))
        return cls(num_partitions, max(-(-num_blocks // num_partitions), 1))

    def pack(self, entries: Iterable[np.ndarray]) -> Batches:
        """Pack entries into cells for ``deliver``."""
        return _buffer_into_cells(entries, self.partitions, stride=1)

    def deliver(self, cells: DataFrame) -> DataFrame:
        """Shuffle cells so that ``iter_block_entries`` can read each partition block by block."""
        partitioned = cells.repartitionById(self.partitions, "target")
        if self.blocks_each == 1:
            return partitioned
        return partitioned.mapInArrow(
            partial(_route_to_blocks, self), CELL_SCHEMA
        ).sortWithinPartitions("target")


def iter_block_entries(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the column-keyed and document-keyed entries of each shuffled block."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch["target"].to_numpy()).tolist(), len(batch)]
        )
    )
    for _, cells in groupby(runs, lambda run: run["target"][0].as_py()):
        yield _unpack_column_and_doc_entries(cells)


def _route_to_blocks(layout: Layout, batches: Batches) -> Batches:
    entries = (
        chunk for batch in batches for chunk in _unpack_column_and_doc_entries([batch])
    )
    return _buffer_into_cells(entries, layout.blocks_each, stride=layout.partitions)


def _buffer_into_cells(
    entries: Iterable[np.ndarray], num_targets: int, stride: int
) -> Batches:
    """Buffer entries by field count, flushing once they fill a cell per target or hit the limit."""
    flush_threshold = min(num_targets * _ENTRIES_PER_CELL, _MAX_BUFFERED_ENTRIES)
    buffers = defaultdict(list)
    counts = defaultdict(int)
    for chunk in entries:
        num_fields, count = chunk.shape
        buffers[num_fields].append(chunk)
        counts[num_fields] += count
        if counts[num_fields] >= flush_threshold:
            counts[num_fields] = 0
            yield _pack(np.hstack(buffers.pop(num_fields)), num_targets, stride)
    for chunks in buffers.values():
        yield _pack(np.hstack(chunks), num_targets, stride)


def _pack(entries: np.ndarray, num_targets: int, stride: int) -> pa.RecordBatch:
    """Pack entries into one cell per non-empty target; ``stride`` skips hash digits already used.

    The ``column`` field takes eight bytes. Other fields use the smallest dtype that fits, with
    document ids stored as offsets from the minimum id.
    """
    doc_ids = entries[0]
    other_fields = entries[1:].view(np.uint64)
    hashes = other_fields[0] if len(other_fields) == 1 else mixed(doc_ids)
    target_ids = (hashes // stride % num_targets).astype(
        np.min_scalar_type(num_targets)
    )
    order = np.argsort(target_ids, kind="stable")
    bounds = np.append(run_starts(target_ids[order]), len(order))
    num_cells = len(bounds) - 1
    first_doc = doc_ids.min(initial=np.iinfo(np.int64).max)
    cells = {"target": target_ids[order[bounds[:-1]]].astype(np.int32)}
    cells |= {"first_doc": np.full(num_cells, first_doc)}
    cells |= dict.fromkeys(ENTRY_FIELDS, pa.nulls(num_cells, pa.binary()))
    for name, values in zip(
        ENTRY_FIELDS, [(doc_ids - first_doc).view(np.uint64), *other_fields]
    ):
        dtype = (
            np.uint64 if name == "column" else np.min_scalar_type(values.max(initial=0))
        )
        values = values.astype(dtype, copy=False)[order]
        byte_offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        cells[name] = pa.Array.from_buffers(pa.binary(), num_cells, buffers)
    return pa.record_batch(cells)


def _unpack_column_and_doc_entries(
    cells: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    column_cells, doc_cells = [], []
    for batch in cells:
        column_cells.append(batch.filter(batch["weight"].is_null()))
        doc_cells.append(batch.filter(batch["weight"].is_valid()))
    return _unpack(column_cells, ENTRY_FIELDS[:2]), _unpack(doc_cells, ENTRY_FIELDS)


def _unpack(cells: list[pa.RecordBatch], field_names: tuple[str, ...]) -> np.ndarray:
    """Decode the given fields of all entries, emptying ``cells`` in place to free memory."""
    sizes = [pc.binary_length(batch["column"]).to_numpy() // 8 for batch in cells]
    fields = np.empty((len(field_names), sum(map(np.sum, sizes))), np.int64)
    start = 0
    while cells:
        batch, counts = cells.pop(), sizes.pop().tolist()
        arrays = (to_object_array(batch[name]) for name in ("first_doc", *field_names))
        for count, first_doc, *packed in zip(counts, *arrays):
            for field, data in zip(fields, packed):
                field[start : start + count] = np.frombuffer(
                    data, f"u{len(data) // count}"
                )
            fields[0, start : start + count] += first_doc
            start += count
    return fields
