"""Incremental stock updates from a stream of delivery lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.pruning import cluster_by_range, key_range_filter
from lendlake.restocking.delivery import TITLE_AND_YEAR, unmatched_lines
from lendlake.sources.store import Store
from lendlake.streaming.runtime import Changes, LiveTable, save_batches

STOCK_LEDGER = LiveTable("stock_ledger", key=("book_id",), summed=True)
TITLE_INDEX = LiveTable("title_index")
UNMATCHED_LINES = LiveTable("unmatched_line")


def add_deliveries(lines: DataFrame, book: DataFrame, store: Store) -> DataStreamWriter:
    """Add each delivery line to the stock of all books with the same title and year.

    Unmatched lines are saved for cataloguing. The catalogue is read once, when the stream first
    starts, and saved as an index clustered by a hash of title and year. Each batch prunes the
    index scan to its own hash ranges.
    """
    null_long = F.lit(None).cast("long")
    title_hash = F.xxhash64(*TITLE_AND_YEAR).alias("title_hash")
    index = book.select(title_hash, "book_id", *TITLE_AND_YEAR)

    def compute_changes(batch: DataFrame, snapshot: Store) -> Changes:
        totals = batch.groupBy(TITLE_AND_YEAR).agg(
            F.sum("amount").alias("amount"), F.count("*").alias("lines")
        )
        books = TITLE_INDEX.read(snapshot) if TITLE_INDEX.name in snapshot else index
        candidates = books.filter(
            key_range_filter(batch.select(title_hash), "title_hash")
        )
        matched = materialize(lookup_join(candidates, totals, TITLE_AND_YEAR))
        return {
            STOCK_LEDGER: _ledger_entries(
                matched, null_long, F.col("amount"), F.col("lines")
            ),
            UNMATCHED_LINES: unmatched_lines(batch, matched, TITLE_AND_YEAR),
        }

    opening = _ledger_entries(
        book, F.col("available_numbers"), null_long, F.lit(0).cast("long")
    )
    initial = {
        STOCK_LEDGER: opening,
        TITLE_INDEX: cluster_by_range(index, "title_hash", "book_id"),
    }
    return save_batches("restock", lines, store, compute_changes, initial)


def current_stock(store: Store) -> DataFrame:
    """Return the current stock of each book.

    Stock is null if the opening stock was null, or if the book has delivery lines and all their
    amounts are null.
    """
    delivered = F.when(F.col("lines_applied") > 0, F.col("delivered")).otherwise(0)
    stock = (F.col("opening") + delivered).alias("available_numbers")
    return STOCK_LEDGER.read(store).select("book_id", stock, "lines_applied")


def _ledger_entries(
    books: DataFrame, opening: Column, delivered: Column, line_count: Column
) -> DataFrame:
    entries = books.select("book_id", opening, delivered, line_count)
    return entries.toDF("book_id", "opening", "delivered", "lines_applied")
