import numpy as np
import pyarrow as pa

from lendlake.llm.cells import CELL_SCHEMA, Layout, iter_block_entries
from tests.support import rows


def random_entries(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.stack(
        [rng.integers(0, 1000, count), rng.integers(-(2**63), 2**63, count)]
    )


def test_partition_count_is_capped_for_large_corpora():
    assert Layout.of(0, 8) == (8, 1)
    assert Layout.of(100, 8) == (100, 1)
    assert Layout.of(12_000_000, 50_000) == (50_000, 240)


def test_cells_stay_densely_packed_with_millions_of_blocks():
    batches = (random_entries(seed, 100_000) for seed in range(42))
    packed = pa.Table.from_batches(Layout.of(12_000_000, 50_000).pack(batches))
    assert packed.num_rows <= 4_200_000 / 40
    assert packed.nbytes < 4_200_000 * 11


def test_shuffle_colocates_entries_by_column_and_document_in_balanced_blocks(spark):
    layout = Layout(partitions=3, blocks_each=6)

    def generate_cells(_):
        doc_ids, columns = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 9000))
        return layout.pack(
            [
                np.stack([doc_ids, columns]),
                np.stack([doc_ids, columns, doc_ids, doc_ids]),
            ]
        )

    def summarise_blocks(batches):
        for (_, columns), (doc_ids, *_) in iter_block_entries(batches):
            key_counts = [
                np.unique(keys, return_counts=True)[1] for keys in (columns, doc_ids)
            ]
            sizes = [len(c) for c in key_counts]
            min_counts = [c.min() for c in key_counts]
            yield pa.record_batch({"size": sizes, "fewest": min_counts})

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    cells_df = session.range(4, numPartitions=4).mapInArrow(generate_cells, CELL_SCHEMA)
    stats = rows(
        layout.deliver(cells_df).mapInArrow(summarise_blocks, "size long, fewest long")
    )
    assert len(stats) == 2 * 18
    assert sum(size for size, _ in stats) == 2 * 9000
    assert all(400 < size < 600 and min_count == 4 for size, min_count in stats)
