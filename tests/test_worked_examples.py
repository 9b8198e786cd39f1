"""Tests that compare job output on the small library dataset with hand-calculated results."""

from datetime import date
from itertools import product

import pytest

from lendlake.catalogue import jobs as catalogue
from lendlake.circulation import jobs as circulation
from lendlake.integrity import jobs as integrity
from lendlake.listings import stock
from lendlake.restocking import jobs as restocking
from lendlake.sources.store import Store
from tests.small_library import TABLES
from tests.support import rows


def may_date(day: int | None) -> date | None:
    return day and date(2024, 5, day)


def make_single_book_loans(*periods: tuple) -> list[tuple]:
    """Build loans of book 1 to reader 1 from (start, end) days in May, with IDs starting at 1."""
    return [
        (n, 1, 1, may_date(start), may_date(end))
        for n, (start, end) in enumerate(periods, start=1)
    ]


JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
ALPHA, BETA, OMEGA = TABLES["new_book"]
FIVE_IDS = range(1, 6)
# Bo wrote one book with Ada and another with Cy.
COAUTHOR_CHAIN_TABLES = {"book_author": [*TABLES["book_author"], (6, 3, 2)]}
# Readers 1-5 each borrowed books 1-5. Reader 6 borrowed books 1-4 and is book 6's only borrower.
LOAN_PAIRS = [*product(FIVE_IDS, FIVE_IDS), *product((1, 2, 3, 4, 6), [6])]
READING_CIRCLE_TABLES = {
    "book_reader": [(n, *pair, None, None) for n, pair in enumerate(LOAN_PAIRS)]
}


def test_renewal_on_return_date_is_not_an_overlap(spark, small_dir):
    periods = [(1, 10), (10, 20), (15, None), (15, 16), (25, 26), (12, 11), (None, 9)]
    loans = make_single_book_loans(*periods)
    overlaps = circulation.overlapping_loans(spark, small_dir(book_reader=loans))
    assert rows(overlaps.select("book_reader_id", "copies_held")) == [
        (3, 1),
        (4, 2),
        (5, 1),
    ]


def test_same_day_return_and_loan_count_as_two_copies(spark, small_dir):
    loans = make_single_book_loans((1, 10), (10, 12), (20, None), (25, 25), (11, 2))
    peaks = rows(circulation.peak_copies_on_loan(spark, small_dir(book_reader=loans)))
    assert peaks[:2] == [(1, 0, 2, may_date(10)), (2, 1, 0, None)]


def test_return_curve_right_censors_open_loans(spark, small_dir):
    loans = make_single_book_loans((1, 2), (1, 5), (8, None), (1, 30), (11, 12), (5, 4))
    curve = circulation.loan_return_curve(
        spark, small_dir(book_reader=loans), may_date(10)
    )
    assert rows(curve) == [
        (1, 2, 4, 1, pytest.approx(0.75)),
        (1, 5, 2, 1, pytest.approx(0.375)),
    ]


def test_substitute_matches_title_and_author_and_breaks_ties_by_latest_year(
    spark, small_dir
):
    editions = [
        ("A", 2000, 0),
        ("A", 2001, 3),
        ("A", 2005, 3),
        ("A", 2009, 9),
        ("a", 2009, 9),
    ]
    editions += [("B", 2000, 0)]
    books = [
        (n, title, 1, 1, *rest) for n, (title, *rest) in enumerate(editions, start=1)
    ]
    book_authors = [(n, n, 2 if n == 4 else 1) for n in range(1, 7)]
    result = catalogue.substitute_editions(
        spark, small_dir(book=books, book_author=book_authors)
    )
    assert rows(result) == [(1, "A", 3, 3), (6, "B", None, None)]


def test_restock_strategies_differ_on_other_editions_and_publishers(spark, small_dir):
    assert rows(restocking.compare_restocks(spark, small_dir())) == [
        (2, 1, 1, 2),
        (3, 3, 7, 3),
    ]


def test_catalogue_export_overwrites_previous_export(spark, small_dir, out_dir):
    records = rows(catalogue.catalogue_export(spark, small_dir(), out_dir))
    assert records[0] == (1, "Alpha", "novel", "North", 2016, 0, ["Ada", "Bo"], 2, 0)
    assert records[4] == (5, "Kappa", None, "North", 2019, 15, [], 0, 0)
    catalogue.catalogue_export(spark, small_dir(book=TABLES["book"][2:3]), out_dir)
    saved = Store(spark, out_dir).read("edition_record")
    assert rows(saved) == [(3, "Beta", "novel", "North", 2018, 3, ["Cy"], 2, 1)]


def test_negative_stock_is_listed_and_rounded_away_from_zero(spark, small_dir):
    stock_levels = [("A", -2), ("A", -3), ("A", None), ("B", 0), ("B", 5)]
    data_dir = small_dir(
        book=[(n, title, 1, 1, 2000, x) for n, (title, x) in enumerate(stock_levels)]
    )
    listing = stock.copies_or_none(spark, data_dir)
    assert rows(listing) == [("A", "-2"), ("A", "-3"), ("B", "5"), ("B", "нет")]
    assert rows(stock.rounded_title_stock(spark, data_dir)) == [("A", -3.0), ("B", 3.0)]


def test_reports_read_deduplicated_loans(spark, small_dir):
    library_dir = small_dir(
        book_reader=make_single_book_loans((1, 20), (1, 20), (1, 21))
    )
    for _ in range(2):
        deduplicated = integrity.remove_repeated_loans(spark, library_dir, library_dir)
        assert rows(deduplicated.select("book_reader_id", "entries")) == [
            (1, 2),
            (3, 1),
        ]
    assert rows(circulation.long_loans(spark, library_dir).select("days")) == [
        (20.0,),
        (21.0,),
    ]
