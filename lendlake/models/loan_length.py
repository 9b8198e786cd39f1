"""Predict at checkout whether a loan will exceed the loan period limit.

The log odds are a global intercept plus genre, book and reader effects. Each effect is fitted with
one penalised Newton step on the residuals of the previous effects, so it takes a single
aggregation, and the effect of a reader or book with little history stays near zero.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.functions.numbers import sum_or_zero
from lendlake.models.outcome import Outcome
from lendlake.operators.joins import lookup_join, natural_lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_cumulative_sum

# L2 penalties (the precision of each effect's normal prior). Higher values require more evidence.
_GENRE_PENALTY = 4.0
_BOOK_PENALTY = 100.0
_READER_PENALTY = 1.0


def predict_long_loans(
    loans: DataFrame, book: DataFrame, cutoff: date, limit_days: int = LOAN_LIMIT_DAYS
) -> Outcome:
    """Score loans starting on or after ``cutoff``, training only on data known before that date."""
    examples = _training_examples(loans, cutoff, limit_days)
    count_aggs = [sum_or_zero(name).alias(name) for name in ("loans", "longs")]
    book_counts = materialize(
        book.select("book_id", "genre_id")
        .join(examples.groupBy("book_id").agg(*count_aggs), "book_id", "left")
        .fillna(0, ["loans", "longs"])
    )
    total_loans, long_loans = book_counts.agg(*count_aggs).first()
    intercept = F.lit(math.log((long_loans + 1) / (total_loans - long_loans + 1)))

    def log_odds(*effects: str) -> Column:
        return sum((F.coalesce(name, F.lit(0.0)) for name in effects), intercept)

    genre_effects = book_counts.groupBy("genre_id").agg(
        _log_odds_update(intercept, _GENRE_PENALTY).alias("of_genre")
    )
    book_update = _log_odds_update(log_odds("of_genre"), _BOOK_PENALTY)
    book_effects = materialize(
        lookup_join(book_counts, genre_effects, "genre_id", null_safe=True)
        .groupBy("book_id")
        .agg((F.first("of_genre") + book_update).alias("of_book"))
    )
    reader_effects = materialize(
        lookup_join(examples, book_effects, "book_id", "left")
        .groupBy("reader_id")
        .agg(_log_odds_update(log_odds("of_book"), _READER_PENALTY).alias("of_reader"))
    )
    recent_loans = loans.filter(F.col("borrow_date") >= cutoff)
    predictions = natural_lookup_join(
        recent_loans, book_effects, reader_effects, how="left"
    ).select(
        "book_reader_id",
        _is_long(limit_days).alias("is_long"),
        _sigmoid(log_odds("of_book", "of_reader")).alias("probability"),
    )
    return Outcome(predictions, _evaluate_predictions)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds_update(log_odds: Column, penalty: float) -> Column:
    """Return an aggregate for one penalised Newton step fitting the log odds to ``longs``."""
    expected = F.col("loans") * _sigmoid(log_odds)
    return F.sum(F.col("longs") - expected) / (
        F.sum(expected * _sigmoid(-log_odds)) + penalty
    )


def _is_long(limit_days: int) -> Column:
    return F.when(loan_days() >= 1, loan_days() > limit_days)


def _training_examples(loans: DataFrame, cutoff: date, limit_days: int) -> DataFrame:
    """Label loans old enough to have a known outcome at the cutoff; open loans count as long."""
    return (
        loans.filter(F.col("borrow_date") <= cutoff - timedelta(days=limit_days))
        .withColumn("return_date", F.least("return_date", F.lit(cutoff)))
        .select("book_id", "reader_id", _is_long(limit_days).cast("int").alias("longs"))
        .filter(all_not_null("longs"))
        .withColumn("loans", F.lit(1))
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score from counts per predicted probability."""
    error = F.col("probability") - F.col("is_long").cast("int")
    histogram = (
        predictions.filter(all_not_null("is_long"))
        .groupBy("probability")
        .agg(
            F.count_if("is_long").cast("double").alias("longs"),
            F.count_if(~F.col("is_long")).cast("double").alias("others"),
            F.sum(error**2).alias("error"),
        )
    )
    cumulative = with_cumulative_sum(
        histogram, "others_so_far", F.col("others"), ["probability"]
    )
    return cumulative.selectExpr(
        "CAST(coalesce(sum(longs + others), 0) AS BIGINT) AS scored_loans",
        "try_divide(sum(longs * (others_so_far - others / 2)), sum(longs) * sum(others)) AS auc",
        "sum(error) / sum(longs + others) AS brier_score",
    )
