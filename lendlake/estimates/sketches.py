"""Sketch-based estimates whose partial aggregates have a fixed size regardless of input size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.circulation.loans import with_genre, with_valid_genre
from lendlake.functions.dates import loan_days
from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.operators.lineage import materialize_with_count
from lendlake.session import shuffle_partitions

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with n counters has a count error of at most 3.5 / n of all rows.
_COUNTERS_PER_FREQUENT_ITEM = 10
_SKETCHES_PER_BLOCK = 8


def distinct_readers(loans: DataFrame, book: DataFrame) -> DataFrame:
    """Count loans exactly and estimate distinct readers per genre by month, year and all time.

    HyperLogLog sketches are built once at monthly grain, then merged for longer periods.
    """
    dated_loans = loans.filter(all_not_null("reader_id", "borrow_date"))
    monthly = (
        with_genre(dated_loans.select("book_id", "reader_id", "borrow_date"), book)
        .groupBy("genre_id", F.trunc("borrow_date", "month").alias("month"))
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg("reader_id", _REGISTER_BITS).alias("seen"),
        )
    )
    periods = F.array(
        *(F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), F.lit("all")
    )
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("genre_id", "period")
        .agg(
            F.sum("loans").alias("loans"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("readers"),
        )
    )


def loan_days_quantiles(loans: DataFrame, book: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration of returned loans per genre."""
    durations = loans.select("book_id", loan_days().alias("days")).filter("days >= 1")
    quantiles = F.percentile_approx(
        "days", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_genre(durations, book)
        .groupBy("genre_id")
        .agg(F.count("*").alias("loans"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def popular_books(loans: DataFrame, share: float = 0.001) -> DataFrame:
    """Find books with at least ``share`` of all loans, without grouping loans by book.

    Counts are never underestimated, and are overestimated by less than ``share / 2`` of all loans.
    There are therefore no false negatives, and no book below ``share / 2`` is returned.
    """
    top_k = int(2 / share)
    num_counters = int(_COUNTERS_PER_FREQUENT_ITEM / share)
    # Merge sketches in two stages so that no single task receives every partition's sketch.
    num_merge_groups = math.isqrt(shuffle_partitions(loans.sparkSession))
    top = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(seen, {num_counters}), {top_k})"
    )
    sketch = F.expr(f"approx_top_k_accumulate(book_id, {num_counters})")
    aggregations = sketch.alias("seen"), F.count("*").alias("n")
    book_ids = select_non_null(loans, "book_id")
    return (
        book_ids.groupBy(F.spark_partition_id() % num_merge_groups)
        .agg(*aggregations)
        .select("seen", "n")
        # Add an empty sketch: merging needs at least one, even when there are no loans.
        .union(book_ids.limit(0).agg(*aggregations))
        .agg(top.alias("top"), F.sum("n").alias("total_loans"))
        .select(F.inline("top").alias("book_id", "loans"), "total_loans")
        .filter(F.col("loans") / F.col("total_loans") >= share)
    )


def genre_overlap(loans: DataFrame, book: DataFrame, genre: DataFrame) -> DataFrame:
    """Estimate the size of the reader intersection and union for each pair of genres.

    Each genre is aggregated to one theta sketch, so the pairing cost is independent of loan count.
    Sketches are grouped into small blocks, and the self-join is partitioned by block pair.
    """
    genre_sketches, num_genres = materialize_with_count(
        with_valid_genre(select_non_null(loans, "book_id", "reader_id"), book, genre)
        .groupBy("genre_id")
        .agg(F.theta_sketch_agg("reader_id", _REGISTER_BITS).alias("seen"))
    )
    num_blocks = num_genres // _SKETCHES_PER_BLOCK + 1
    blocks = (
        genre_sketches.groupBy(F.pmod(F.hash("genre_id"), num_blocks).alias("block"))
        .agg(F.collect_list(F.struct("genre_id", "seen")))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    )
    join_keys = ["left", "right"]
    num_partitions = shuffle_partitions(loans.sparkSession)
    left_blocks = blocks.toDF("left", "ours", "right").repartition(
        num_partitions, *join_keys
    )
    right_blocks = blocks.toDF("right", "theirs", "left").repartition(
        num_partitions, *join_keys
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("seen", "other_seen")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("seen", "other_seen", _REGISTER_BITS)
    )
    return (
        left_blocks.join(right_blocks.hint("merge"), join_keys)
        .select(F.inline("ours"), "theirs")
        .select(
            "genre_id", "seen", F.inline("theirs").alias("other_genre_id", "other_seen")
        )
        .filter("genre_id < other_genre_id")
        .select(
            "genre_id",
            "other_genre_id",
            F.least(intersection_size, union_size).alias("shared_readers"),
            union_size.alias("either_readers"),
        )
    )
