"""The main pipeline entry points, each of which runs several jobs against one store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake import files
from lendlake.defaults import AFTER_YEAR, CLOSING_DAY, FIRST_GENRE, SECOND_GENRE
from lendlake.plans import branch_search, upkeep
from lendlake.plans.tasks import TASK_NUMBERS, TaskPipeline
from lendlake.sources.batches import Batch
from lendlake.sources.scripts import dump_path, read_dumps
from lendlake.sources.store import open_store


def load_and_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_genre: str = FIRST_GENRE,
    second_genre: str = SECOND_GENRE,
    after_year: int = AFTER_YEAR,
) -> DataFrame:
    """Load the SQL dumps, list authors and readers, and run two searches in every branch."""
    return branch_search.load_and_search(
        open_store(spark, out_dir),
        read_dumps(spark, data_dir),
        files.fingerprint_files(spark, dump_path(spark, data_dir)),
        (first_genre, second_genre),
        after_year,
    )


def run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tasks: tuple[int, ...] = TASK_NUMBERS,
    restock: str = "restock_add",
    stock_report: str = "stock_vs_mean",
    delivery_id: str = "",
) -> DataFrame:
    """Run the four reports and the restock in order, resuming where an earlier run stopped."""
    store = open_store(spark, out_dir)
    delivery = Batch.of(spark, data_dir, "new_book", delivery_id)
    return TaskPipeline(store, data_dir, delivery, restock, stock_report).run(tasks)


def publish_task_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restock: str = "restock_overwrite",
    stock_report: str = "stock_vs_mean_by_title",
    delivery_id: str = "",
) -> DataFrame:
    """Save all task outputs and the pre- and post-restock catalogue, and return numbered lines."""
    store = open_store(spark, out_dir)
    delivery = Batch.of(spark, data_dir, "new_book", delivery_id)
    return TaskPipeline(store, data_dir, delivery, restock, stock_report).publish()


def run_loan_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closing_day: date = CLOSING_DAY,
) -> DataFrame:
    """Run the month-end close and return all live and archived loans."""
    store = open_store(spark, out_dir)
    upkeep.close_month(store, data_dir, closing_day)
    return upkeep.live_and_archived_loans(store)
