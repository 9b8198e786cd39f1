"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.estimates import jobs, sketches
from tests.support import make_df, ids, load_loans, rows


def group_by_key(records) -> list[tuple]:
    """Group ``(*key, value)`` records into ``(*key, values)`` rows, sorted by key."""
    groups = defaultdict(list)
    for *key, value in records:
        groups[tuple(key)].append(value)
    return rows((*key, values) for key, values in groups.items())


def test_distinct_readers(spark, any_dir):
    exact = group_by_key(
        (loan.genre, period, loan.reader)
        for loan in load_loans(any_dir)
        if loan.reader is not None and loan.start
        for period in (f"{loan.start:%Y-%m}", f"{loan.start:%Y}", "all")
    )
    assert rows(jobs.approx_distinct_readers(spark, any_dir)) == [
        (genre, period, len(readers), pytest.approx(len(set(readers)), rel=0.05, abs=2))
        for genre, period, readers in exact
    ]


def test_loan_days_quantiles(spark, any_dir):
    exact = group_by_key(
        (loan.genre, loan.days) for loan in load_loans(any_dir) if loan.days >= 1
    )
    estimates = rows(jobs.approx_loan_days_quantiles(spark, any_dir))
    for (genre, loan_count, *actual), (exact_genre, durations) in zip(
        estimates, exact, strict=True
    ):
        assert (genre, loan_count) == (
            exact_genre,
            len(durations),
        ) and actual == sorted(actual)
        for quantile, days in zip((0.5, 0.9, 0.99), actual):
            assert days in durations
            assert np.mean(np.less(durations, days)) <= quantile + 0.005
            assert np.mean(np.less_equal(durations, days)) >= quantile - 0.005


def assert_heavy_hitter_estimates(estimates, counts):
    total = sum(counts.values())
    reported_books = {book for book, *_ in estimates}
    assert reported_books >= {
        book for book, count in counts.items() if count * 1000 >= total
    }
    for book, estimated_count, total_loans in estimates:
        assert total_loans == total and counts[book] * 2000 >= total
        assert abs(estimated_count - counts[book]) * 2000 <= total


def test_popular_books(spark, any_dir):
    counts = Counter(loan.book for loan in load_loans(any_dir) if loan.book is not None)
    assert_heavy_hitter_estimates(
        rows(jobs.approx_popular_books(spark, any_dir)), counts
    )


def test_popular_books_when_cardinality_exceeds_sketch_capacity(spark):
    # Book n has 2n + 1 loans up to n = 299; the remaining 310,000 books have one loan each.
    loans = spark.range(400_000).selectExpr(
        "if(id < 90000, floor(sqrt(id)), id) AS book_id"
    )
    counts = dict(rows(loans.groupBy("book_id").count()))
    assert_heavy_hitter_estimates(
        rows(sketches.popular_books(loans.repartition(8))), counts
    )


def test_genre_overlap(spark, any_dir):
    genres = ids(any_dir, "genre")
    readers_by_genre = group_by_key(
        (loan.genre, loan.reader)
        for loan in load_loans(any_dir)
        if loan.genre in genres and loan.reader is not None
    )
    expected = []
    for (genre_a, readers_a), (genre_b, readers_b) in combinations(readers_by_genre, 2):
        overlap, union = len({*readers_a} & {*readers_b}), len({*readers_a, *readers_b})
        approx_counts = (
            pytest.approx(count, abs=max(2, 0.05 * union)) for count in (overlap, union)
        )
        expected.append((genre_a, genre_b, *approx_counts))
    assert rows(jobs.approx_genre_overlap(spark, any_dir)) == expected


def test_reader_sketches_stay_within_error_bounds_in_estimation_mode(spark):
    book = make_df(spark, "book_id long, genre_id long", [(0, 0), (1, 1)])
    loans = spark.range(600_000).selectExpr(
        "id DIV 300000 AS book_id", "id % 500000 AS reader_id"
    )
    [(_, _, overlap, union)] = rows(
        sketches.genre_overlap(loans, book, book.select("genre_id"))
    )
    assert (overlap, union) == pytest.approx((100_000, 500_000), abs=25_000)
    dated_loans = loans.withColumn("borrow_date", F.lit(date(2024, 1, 1)))
    reader_counts = [
        row[-1] for row in rows(sketches.distinct_readers(dated_loans, book))
    ]
    assert reader_counts == pytest.approx([300_000] * 6, rel=0.05)
