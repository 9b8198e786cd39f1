"""Delivery preview and restock jobs that read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.nulls import select_non_null
from lendlake.operators.changes import before_after, insert, with_new_ids
from lendlake.restocking import delivery, restock, rules
from lendlake.sources.batches import Batch
from lendlake.sources.store import Store, open_store
from lendlake.sources.tables import read_validated, read_tables


def stage_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the unmodified delivery."""
    lines_df = read_validated(spark, data_dir, "new_book")
    return restock.stage_delivery(open_store(spark, out_dir), lines_df)


def lookup_publisher_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the publisher id for each delivery line; unknown publishers get null."""
    return delivery.with_publisher_id(
        *read_tables(spark, data_dir, "new_book", "publisher")
    )


def delivery_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct delivery lines for titles whose delivered editions are all catalogued."""
    return delivery.known_lines(
        *read_tables(spark, data_dir, "new_book", "book", "publisher")
    )


def delivery_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all delivery lines for titles with at least one uncatalogued edition."""
    return delivery.new_lines(
        *read_tables(spark, data_dir, "new_book", "book", "publisher")
    )


def uncatalogued_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered editions that are missing from the catalogue."""
    tables = read_tables(spark, data_dir, "new_book", "book", "publisher")
    return delivery.uncatalogued_editions(*tables)


def unmatched_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery lines with no matching book on title and year."""
    tables = read_tables(spark, data_dir, "new_book", "book")
    return delivery.unmatched_lines(*tables, delivery.TITLE_AND_YEAR)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery lines and copies by supplier and expected restock outcome."""
    return delivery.reconcile_delivery(
        *read_tables(spark, data_dir, "new_book", "book", "publisher")
    )


def delivery_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered titles that are likely misspellings of catalogued titles."""
    return delivery.near_matches(*read_tables(spark, data_dir, "new_book", "book"))


def compare_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books whose stock differs between the additive and overwrite restock rules."""
    return rules.compare_rules(*_read_inputs(spark, data_dir))


def top_up_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the existing books with the delivered copies added."""
    return rules.add_by_title_and_year(*_read_inputs(spark, data_dir)).books


def set_stock_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the existing books with the stock of known titles overwritten."""
    return rules.overwrite_by_title(*_read_inputs(spark, data_dir)).books


def catalogue_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalogue with unmatched lines inserted and existing stock unchanged."""
    book, lines_df, publisher = _read_inputs(spark, data_dir)
    return insert(
        book,
        restock.restock(book, lines_df, publisher, rules.add_by_title_and_year).added,
    )


def number_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a new book id to every delivery line."""
    lines_df, book = read_tables(spark, data_dir, "new_book", "book")
    return with_new_ids(lines_df, book, "book_id", restock.LINE_ORDER)


def register_new_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the publisher table with the delivery's unknown publishers inserted under new ids."""
    lines_df, publisher = read_tables(spark, data_dir, "new_book", "publisher")
    names_df = select_non_null(lines_df, "publisher_name").distinct()
    new_publishers_df = delivery.unmatched_lines(
        names_df, publisher, ["publisher_name"]
    )
    return insert(
        publisher,
        with_new_ids(new_publishers_df, publisher, "publisher_id", ["publisher_name"]),
    )


def restock_add(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    delivery_id: str = "",
) -> DataFrame:
    """Upsert on title and year: add copies to matching books and insert unmatched lines."""
    rule = rules.add_by_title_and_year
    return _run_restock(spark, data_dir, out_dir, rule, delivery_id, strict).read(
        "book"
    )


def restock_by_edition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    delivery_id: str = "",
) -> DataFrame:
    """Upsert on exact edition: add copies to matching books and insert unmatched lines."""
    return _run_restock(
        spark, data_dir, out_dir, rules.add_by_edition, delivery_id, strict
    ).read("book")


def restock_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    delivery_id: str = "",
) -> DataFrame:
    """Overwrite the stock of known titles and insert all lines for new titles."""
    rule = rules.overwrite_by_title
    return _run_restock(spark, data_dir, out_dir, rule, delivery_id, strict).read(
        "book"
    )


def append_returning_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    delivery_id: str = "",
) -> DataFrame:
    """Insert every delivery line as a new book and return the inserted books with their ids."""
    snapshot_after = _run_restock(
        spark, data_dir, out_dir, rules.append_all, delivery_id, strict
    )
    return snapshot_after.read("added_book")


def restock_before_after(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_id: str = "",
) -> DataFrame:
    """Run the additive restock and return the catalogue before and after it."""
    return _catalogue_before_after(
        _run_restock(spark, data_dir, out_dir, rules.add_by_title_and_year, delivery_id)
    )


def overwrite_before_after(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_id: str = "",
) -> DataFrame:
    """Run the overwrite restock and return the catalogue before and after it."""
    return _catalogue_before_after(
        _run_restock(spark, data_dir, out_dir, rules.overwrite_by_title, delivery_id)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "book", "new_book", "publisher")


def _run_restock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rule: rules.Rule,
    delivery_id: str,
    strict: bool = False,
) -> Store:
    batch = Batch.of(spark, data_dir, "new_book", delivery_id)
    return restock.apply_delivery(
        open_store(spark, out_dir), data_dir, batch, rule, strict
    )


def _catalogue_before_after(snapshot_after: Store) -> DataFrame:
    snapshot_before = snapshot_after.at(snapshot_after.version - 1)
    return before_after(snapshot_before.read("book"), snapshot_after.read("book")).drop(
        "book_id"
    )
