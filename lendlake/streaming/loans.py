"""Reports updated incrementally from a stream of loan records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake.circulation.loans import find_long_loans
from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.sources.store import Store
from lendlake.streaming.runtime import LiveTable, save_batches

LONG_LOANS = LiveTable("long_loan")
LOAN_COUNTS = LiveTable("running_loan_count", key=("book_id",))


def report_long_loans(
    loans: DataFrame,
    book: DataFrame,
    reader: DataFrame,
    store: Store,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataStreamWriter:
    """Append incoming loans that lasted more than ``limit`` days to ``LONG_LOANS``."""
    return save_batches(
        "long_loans",
        loans.filter(loan_days() > limit),
        store,
        lambda batch, _: {LONG_LOANS: find_long_loans(batch, book, reader, limit)},
    )


def count_loans(loans: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each book's loan count and latest borrow date in ``LOAN_COUNTS``."""
    counts = (
        loans.filter(all_not_null("book_id"))
        .groupBy("book_id")
        .agg(F.count("*").alias("loans"), F.max("borrow_date").alias("last_borrowed"))
    )
    return save_batches(
        "loan_counts", counts, store, lambda updates, _: {LOAN_COUNTS: updates}
    )


def current_loan_counts(store: Store) -> DataFrame:
    """Return the current loan counts, with ``is_top`` set for all books tied for the most loans."""
    counts = LOAN_COUNTS.read(store)
    return counts.withColumn(
        "is_top", F.col("loans") == counts.agg(F.max("loans")).scalar()
    )
