"""Analyse the coauthorship graph and group editions into works."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.catalogue.records import get_valid_book_authors
from lendlake.circulation.popularity import loans_per_book
from lendlake.functions.nulls import select_non_null
from lendlake.functions.numbers import sum_or_zero
from lendlake.functions.text import clean_title
from lendlake.operators.bipartite import shortest_distances
from lendlake.operators.components import linked_members
from lendlake.operators.cooccurrence import reach
from lendlake.operators.grouping import with_aggregates
from lendlake.operators.joins import lookup_join, tiled_join
from lendlake.operators.lineage import materialize


def coauthored_book_authors(
    author: DataFrame, book_author: DataFrame, book: DataFrame
) -> DataFrame:
    """Return the distinct ``book_id`` and ``author_id`` pairs for books with multiple authors."""
    edges = get_valid_book_authors(book_author, author, book)
    with_counts = with_aggregates(materialize(edges), ["book_id"], authors=F.count("*"))
    return materialize(with_counts.filter("authors > 1").drop("authors"))


def coauthor_pairs(
    author: DataFrame, book_author: DataFrame, book: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each coauthor pair with its number of shared books and the loans of those books.

    The output needs every pair, even for a book with many authors, so a tiled join spreads the load.
    """
    edges = coauthored_book_authors(author, book_author, book)
    weighted_edges = materialize(
        lookup_join(edges, loans_per_book(loans), "book_id", "left")
    )
    return (
        tiled_join(weighted_edges, edges.toDF("book_id", "coauthor_id"), "book_id")
        .filter("author_id < coauthor_id")
        .groupBy("author_id", "coauthor_id")
        .agg(F.count("*").alias("books"), sum_or_zero("loans").alias("loans"))
    )


def coauthor_groups(
    author: DataFrame, book_author: DataFrame, book: DataFrame
) -> DataFrame:
    """Return the minimum author id and size of each author's connected component of coauthors."""
    edges = materialize(get_valid_book_authors(book_author, author, book))
    components = linked_members(edges, ["book_id"], "author_id")
    groups = with_aggregates(
        components, ["component"], first=F.min("author_id"), size=F.count("*")
    )
    return author.join(groups, "author_id", "left").select(
        "author_id",
        F.coalesce("first", "author_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def coauthor_distance(
    author: DataFrame, book_author: DataFrame, book: DataFrame
) -> DataFrame:
    """Return each author's distance from the one with the most coauthors; null if unreachable."""
    edges = coauthored_book_authors(author, book_author, book)
    neighbour_counts = reach(edges, edges).toDF("author_id", "circle")
    source = materialize(
        author.join(neighbour_counts, "author_id", "left")
        .orderBy(F.desc_nulls_last("circle"), "author_id")
        .limit(1)
        .select("author_id")
    )
    distances = shortest_distances(edges, source).toDF("author_id", "distance")
    return author.join(distances, "author_id", "left").select(
        "author_id", source.scalar().alias("source_id"), "distance"
    )


def group_editions_into_works(book: DataFrame, book_author: DataFrame) -> DataFrame:
    """Map each book to its work, with the work's edition count and total stock.

    Editions are linked when they have the same cleaned title and an author in common.
    """
    titles = book.select("book_id", clean_title(F.col("title")).alias("title"))
    edges = select_non_null(book_author, "book_id", "author_id")
    edges = materialize(lookup_join(edges, titles.filter("title <> ''"), "book_id"))
    stock = book.select("book_id", "available_numbers")
    components = linked_members(edges, ["title", "author_id"], "book_id")
    works = with_aggregates(
        materialize(components.join(stock, "book_id")),
        ["component"],
        first=F.min("book_id"),
        size=F.count("*"),
        pooled=F.sum("available_numbers"),
    )
    return stock.join(works.drop("available_numbers"), "book_id", "left").select(
        "book_id",
        F.coalesce("first", "book_id").alias("work_id"),
        F.coalesce("size", F.lit(1)).alias("editions"),
        F.coalesce("pooled", "available_numbers").alias("work_stock"),
    )
