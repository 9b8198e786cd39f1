"""Load the branches' SQL dumps, list their authors and readers, and search their catalogues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.catalogue.search import search_books_by_genre, sort_search_results
from lendlake.operators.lineage import materialize
from lendlake.sources import sql_dump
from lendlake.sources.store import Store
from lendlake.wording import with_headings


def load_and_search(
    store: Store,
    dump_lines: DataFrame,
    batch_id: str,
    genres: tuple[str, str],
    after_year: int,
) -> DataFrame:
    """Run the pipeline and return the results of both searches with their branch and book ids.

    In addition to the loaded tables, this writes ``author_listing``, ``reader_listing``,
    ``first_search`` and ``second_search`` (the last with Russian column headers). A restart with
    the same ``batch_id`` skips the load if it already completed.
    """
    run_id = f"load {batch_id}"
    if not store.is_last_run(run_id):
        sql_dump.save_tables(store, sql_dump.parse_rows(dump_lines), run_id)

    catalogue_tables = [store.read(name) for name in ("book", "genre", "publisher")]
    results_df = materialize(
        search_books_by_genre(*catalogue_tables, genres, after_year)
    )
    output_columns = ("title", "publisher_name", "year_publication")
    first_search_df, second_search_df = (
        sort_search_results(results_df.filter(F.col("genre_name") == name)).select(
            *output_columns
        )
        for name in genres
    )
    store.commit(
        {
            "author_listing": store.read("author").orderBy("dump_id", "author_id"),
            "reader_listing": store.read("reader").orderBy("dump_id", "reader_id"),
            "first_search": first_search_df,
            "second_search": with_headings(second_search_df, "books_by_genre"),
        }
    )
    return sort_search_results(results_df).select(
        "dump_id", "book_id", "genre_name", *output_columns
    )
