"""Tests for the main reports against hand-calculated results."""

from datetime import date

import pytest

from lendlake.catalogue import jobs as catalogue
from lendlake.circulation import jobs as circulation
from tests.small_library import TABLES
from tests.support import in_order, rows


def test_search_year_lower_bound_is_exclusive(spark, small_dir):
    result_df = catalogue.books_by_genre_labelled(spark, small_dir(), "novel", 2016)
    assert result_df.columns == ["Название", "Издательство", "Год"]
    assert in_order(result_df) == [("Alpha", "South", 2018), ("Beta", "North", 2018)]


def test_genre_search_is_safe_from_sql_injection(spark, small_dir):
    # Synthetic injection payload that would match every genre if interpolated into SQL.
    name = "x' OR '1'='1"
    data_dir = small_dir(genre=[(1, "novel"), (2, name)])
    assert rows(catalogue.books_by_genre(spark, data_dir, name, 0)) == [
        ("Gamma", "South", 2020)
    ]


def test_titles_sort_by_code_point_with_nulls_first(spark, small_dir):
    titles = [None, "", "Z", "a", "Ё", "А", "ё", "Ａ", "😀"]
    data_dir = small_dir(
        book=[(-n, title, 1, 1, 2020, 1) for n, title in enumerate(titles)]
    )
    result_df = catalogue.books_by_genre(spark, data_dir, "novel", 0)
    assert [title for title, *_ in in_order(result_df)] == titles


def test_loan_duration_includes_both_endpoints_and_leap_day(spark, small_dir):
    expected = [("Alpha", "Sam", 15.0), ("Gamma", "Rae", 31.0)]
    assert in_order(circulation.long_loans(spark, small_dir())) == expected
    assert (
        in_order(circulation.long_loans(spark, small_dir(), limit=15)) == expected[1:]
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["Ada", "Bo", "Cy", "Di"], [("Ada", "1"), ("Bo", "1"), ("Cy", "нет")]),
        (["Ada", "Ada", "Ada"], [("Ada", "2")]),
        (["Ada", None, "Cy"], [(None, "1"), ("Ada", "1")]),
        (["Ada", "Bo", None], [("Ada", "1"), ("Bo", "1")]),
    ],
    ids=["plain", "namesakes", "nameless and sold out", "nameless and stocked"],
)
def test_author_stockouts(spark, small_dir, names, expected):
    data_dir = small_dir(author=list(enumerate(names, start=1)))
    assert in_order(catalogue.author_stockouts(spark, data_dir)) == expected


def test_null_author_name_is_included_when_there_are_no_stockouts(spark, small_dir):
    data_dir = small_dir(author=[(3, None)])
    assert rows(catalogue.author_stockouts(spark, data_dir)) == [(None, "нет")]


def test_most_borrowed_keeps_ties_and_counts_open_loans(spark, small_dir):
    top_books_df = circulation.most_borrowed(spark, small_dir())
    assert in_order(top_books_df) == [
        ("Alpha", "North", 2016, 2),
        ("Beta", "North", 2018, 2),
    ]


def test_most_borrowed_is_empty_when_top_book_is_not_in_catalogue(spark, small_dir):
    orphan_loans = [(n, 99, 1, date(2024, 1, 1), None) for n in (10, 11, 12)]
    data_dir = small_dir(book_reader=TABLES["book_reader"] + orphan_loans)
    assert circulation.most_borrowed(spark, data_dir).isEmpty()


def test_stock_vs_mean_excludes_unclassified_books_from_mean(spark, small_dir):
    assert in_order(catalogue.stock_vs_mean(spark, small_dir())) == [
        ("Alpha", "novel", "South", "меньше на 2.0"),
        ("Alpha", "novel", "North", "меньше на 3.0"),
        ("Beta", "novel", "North", "равно среднему"),
        ("Gamma", "poetry", "South", "больше на 3.0"),
    ]


def test_stock_vs_mean_by_title_uses_all_books_and_averages_editions(spark, small_dir):
    assert rows(catalogue.stock_vs_mean_by_title(spark, small_dir())) == [
        ("Alpha", "novel", "North", "меньше на 4.5"),
        ("Alpha", "novel", "South", "меньше на 4.5"),
        ("Beta", "novel", "North", "меньше на 2.0"),
        ("Gamma", "poetry", "South", "больше на 1.0"),
    ]


@pytest.mark.parametrize(
    "report", [catalogue.stock_vs_mean, catalogue.stock_vs_mean_by_title]
)
def test_large_deviations_are_formatted_without_scientific_notation(
    spark, small_dir, report
):
    data_dir = small_dir(
        book=[(1, "A", 1, 1, 2020, 0), (2, "B", 1, 1, 2020, 60_000_000)]
    )
    labels = rows(report(spark, data_dir).select("deviation"))
    assert labels == [("больше на 30000000.0",), ("меньше на 30000000.0",)]
