"""The standard pipeline: three reports, a restock, and a stock report on the updated catalogue."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake import wording
from lendlake.catalogue.stock import (
    author_stockouts,
    stock_vs_mean,
    stock_vs_mean_by_title,
)
from lendlake.circulation.loans import long_loans
from lendlake.circulation.popularity import most_borrowed
from lendlake.functions.numbers import sum_or_zero
from lendlake.operators.changes import conform_to_schema
from lendlake.operators.grouping import union_all
from lendlake.restocking import restock, rules
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources.batches import Batch
from lendlake.sources.saved_tables import read_in_order
from lendlake.sources.store import Store
from lendlake.sources.tables import current_tables, table_version


class Section(NamedTuple):
    """A report section: a sorted ``report`` over the ``inputs``, with its output ``columns``."""

    report: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    columns: tuple[str, ...]
    follows_restock: bool = False


def _sorted_catalogue(book: DataFrame) -> DataFrame:
    return book.orderBy("book_id")


def _stock_by_title(*tables: DataFrame) -> DataFrame:
    return stock_vs_mean_by_title(*tables).orderBy(*_STOCK_COLUMNS)


_BOOK_COLUMNS = tuple(SCHEMAS["book"].names)
_STOCK_INPUTS = ("book", "genre", "publisher")
_STOCK_COLUMNS = ("title", "genre_name", "publisher_name", "deviation")
SECTIONS = {
    "long_loans": Section(
        long_loans, ("book_reader", "book", "reader"), ("title", "reader_name", "days")
    ),
    "author_stockouts": Section(
        author_stockouts,
        ("author", "book_author", "book"),
        ("author_name", "out_of_stock"),
    ),
    "most_borrowed": Section(
        most_borrowed,
        ("book_reader", "book", "publisher"),
        ("title", "publisher_name", "year_publication", "loans"),
    ),
    "catalogue_before": Section(_sorted_catalogue, ("book",), _BOOK_COLUMNS),
    "catalogue_after": Section(
        _sorted_catalogue, ("book",), _BOOK_COLUMNS, follows_restock=True
    ),
    "stock_vs_mean": Section(
        stock_vs_mean, _STOCK_INPUTS, _STOCK_COLUMNS, follows_restock=True
    ),
    "stock_vs_mean_by_title": Section(
        _stock_by_title, _STOCK_INPUTS, _STOCK_COLUMNS, follows_restock=True
    ),
}
TASK_NUMBERS = (1, 2, 3, 4, 5)
RESTOCK_RULES = {
    "restock_add": rules.add_by_title_and_year,
    "restock_overwrite": rules.overwrite_by_title,
}
STOCK_REPORTS = ("stock_vs_mean", "stock_vs_mean_by_title")

# Expressions summed over each task's output to give a control total for comparing runs.
_CONTROL_TOTAL_EXPRS = {
    1: "days",
    2: "out_of_stock",
    3: "loans",
    4: "available_numbers",
    5: f"startswith(deviation, '{wording.ABOVE_MEAN}')",
}
_REPORT_LINE_SCHEMA = """
    section string, line_no bigint, book_id bigint, title string, reader_name string, days double,
    author_name string, out_of_stock string, genre_id bigint, genre_name string,
    publisher_id bigint, publisher_name string, year_publication int, loans bigint,
    available_numbers bigint, deviation string
"""


class TaskPipeline:
    """The five-task pipeline for one delivery, with a configurable restock rule and stock report.

    Each section is committed with the versions of its input tables, so it is skipped on restart
    and recomputed when any input changes. Tasks that precede the restock always read the
    pre-restock catalogue, even if they are run after it.
    """

    def __init__(
        self,
        store: Store,
        data_dir: str,
        delivery: Batch,
        restock_job: str,
        stock_report: str,
    ):
        for choice, choices in (
            (restock_job, RESTOCK_RULES),
            (stock_report, STOCK_REPORTS),
        ):
            if choice not in choices:
                raise ValueError(f"choose among {', '.join(choices)}, not {choice}")
        self._store = store
        self._data_dir = data_dir
        self._delivery = delivery
        self._tables = dict(
            zip(STORED_TABLES, current_tables(store, data_dir, *STORED_TABLES))
        )
        task_names = (
            "long_loans",
            "author_stockouts",
            "most_borrowed",
            restock_job,
            stock_report,
        )
        self._names = dict(zip(TASK_NUMBERS, task_names))

    def run(self, task_numbers: Collection[int]) -> DataFrame:
        """Run the selected tasks in order and return each output's row count and control total."""
        if not task_numbers or not set(task_numbers) <= set(TASK_NUMBERS):
            raise ValueError(
                f"choose among tasks {TASK_NUMBERS}, not {sorted(task_numbers)}"
            )
        return union_all(
            self._output(self._names[task_no]).agg(
                F.lit(task_no).alias("task_no"),
                F.lit(self._names[task_no]).alias("task_name"),
                F.count("*").alias("row_count"),
                sum_or_zero(
                    F.expr(_CONTROL_TOTAL_EXPRS[task_no]).try_cast("long")
                ).alias("control_total"),
            )
            for task_no in sorted(set(task_numbers))
        )

    def publish(self) -> DataFrame:
        """Run all tasks, save the pre- and post-restock catalogue, and return all sections."""
        *reports, restock_job, stock_report = self._names.values()
        steps = [
            *reports,
            "catalogue_before",
            restock_job,
            "catalogue_after",
            stock_report,
        ]
        for name in steps:
            self._output(name)
        sections = (
            read_section(self._store, name) for name in steps if name in SECTIONS
        )
        return union_all(
            conform_to_schema(section_df, StructType.fromDDL(_REPORT_LINE_SCHEMA))
            for section_df in sections
        )

    def _output(self, name: str) -> DataFrame:
        store = self._store
        if name in RESTOCK_RULES:
            snapshot_after = restock.apply_delivery(
                store, self._data_dir, self._delivery, RESTOCK_RULES[name]
            )
            return snapshot_after.read("book")

        section = SECTIONS[name]
        snapshot = restock.snapshots_around_delivery(store, self._delivery)[
            section.follows_restock
        ]
        versions = (
            table_version(snapshot if t == "book" else store, t) for t in section.inputs
        )
        run_id = " ".join((name, *versions))
        if not store.has_run(run_id) or store.after(run_id).folders(
            name
        ) != store.folders(name):
            tables = self._tables | {
                "book": snapshot.read_or("book", self._tables["book"])
            }
            report_df = section.report(*(tables[table] for table in section.inputs))
            store.commit(
                {name: report_df.toDF(*wording.HEADINGS.get(name, section.columns))},
                run_id,
            )
        return store.read(name).toDF(*section.columns)


def read_section(store: Store, name: str) -> DataFrame:
    """Read a saved section with its internal column names and a 1-based ``line_no``."""
    section_df = read_in_order(store, name).toDF("line_no", *SECTIONS[name].columns)
    return section_df.select(F.lit(name).alias("section"), "*")
