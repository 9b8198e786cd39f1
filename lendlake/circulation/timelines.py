"""Time-series circulation reports.

Every report first aggregates loans to one row per day, month or loan duration. The ordered windows
that follow are therefore bounded by the date range, not by the number of loans.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.circulation.loans import with_genre, with_valid_genre
from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import days_inclusive, has_valid_dates, loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.operators.grouping import aggregate_by
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_cumulative_sum


def monthly_genre_circulation(
    loans: DataFrame, book: DataFrame, limit_days: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Return loans, distinct readers, long loans and the change in loans per genre and month."""
    dated_loans = loans.filter(all_not_null("borrow_date")).select(
        "book_id",
        "reader_id",
        F.trunc("borrow_date", "month").alias("borrow_month"),
        (loan_days() > limit_days).alias("is_long"),
    )
    by_reader = aggregate_by(
        with_genre(dated_loans, book).drop("book_id"),
        ["genre_id", "borrow_month", "reader_id"],
        {
            "loans": (F.sum, F.lit(1)),
            "long_loans": (F.sum, F.expr("if(is_long, 1, 0)")),
        },
        keys_from=dated_loans,
    )
    monthly = by_reader.groupBy("genre_id", "borrow_month").agg(
        F.sum("loans").alias("loans"),
        F.count("reader_id").alias("readers"),
        F.sum("long_loans").alias("long_loans"),
    )
    previous_month_window = (
        Window.partitionBy("genre_id")
        .orderBy(F.year("borrow_month") * 12 + F.month("borrow_month"))
        .rangeBetween(-1, -1)
    )
    previous_loans = F.coalesce(F.sum("loans").over(previous_month_window), F.lit(0))
    return monthly.withColumn("loans_change", F.col("loans") - previous_loans)


def daily_loans_outstanding(loans: DataFrame) -> DataFrame:
    """Count new, returned and outstanding loans per day, from the first borrow date to the last."""
    daily_events = materialize(_count_daily_events(loans))
    calendar = (
        daily_events.filter("borrowed > 0")
        .agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
        .select(F.explode("days").alias("day"))
    )
    daily = calendar.join(daily_events, "day", "left").fillna(0)
    daily = with_cumulative_sum(
        daily, "overnight", F.col("borrowed") - F.col("returned"), ["day"]
    )
    on_loan = (F.col("overnight") + F.col("returned")).alias("on_loan")
    return daily.select(
        F.col("day").alias("calendar_day"), "borrowed", "returned", on_loan
    )


def peak_copies_on_loan(book: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each book's peak daily number of copies on loan and the first date of that peak."""
    running_window = Window.partitionBy("book_id").orderBy("day")
    end_of_day_balance = F.sum(F.col("borrowed") - F.col("returned")).over(
        running_window
    )
    peaks = (
        _count_daily_events(loans.filter(all_not_null("book_id")), "book_id")
        .withColumn("copies", end_of_day_balance + F.col("returned"))
        .groupBy("book_id")
        .agg(
            F.max("copies").alias("peak_copies"),
            F.min(F.struct(-F.col("copies"), "day"))["day"].alias("peak_day"),
        )
    )
    stock = book.select("book_id", "available_numbers")
    return stock.join(peaks, "book_id", "left").fillna(0, "peak_copies")


def loan_return_curve(
    loans: DataFrame, book: DataFrame, genre: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of loans still open, by genre and duration.

    Loans not returned by ``as_of_date`` are right-censored: they count as at risk up to that date.
    """
    observed = loans.filter(
        has_valid_dates() & (F.col("borrow_date") <= as_of_date)
    ).select(
        "book_id",
        days_inclusive("borrow_date", F.least("return_date", F.lit(as_of_date))).alias(
            "days"
        ),
        (F.col("return_date") <= as_of_date).alias("is_back"),
    )
    survival_window = Window.partitionBy("genre_id").orderBy("days")
    at_risk_window = Window.partitionBy("genre_id").orderBy(F.desc("days"))
    survival_rate = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        survival_window
    )
    return (
        with_valid_genre(observed, book, genre)
        .groupBy("genre_id", "days")
        .agg(F.count("*").alias("loans"), F.count_if("is_back").alias("returned"))
        .withColumn("at_risk", F.sum("loans").over(at_risk_window))
        .filter("returned > 0")
        .select(
            "genre_id", "days", "at_risk", "returned", survival_rate.alias("still_out")
        )
    )


def _count_daily_events(loans: DataFrame, *group_columns: str) -> DataFrame:
    """Count the loans ``borrowed`` and ``returned`` on each ``day`` in a single scan."""

    def build_event(date_column: str, is_borrow: bool) -> Column:
        return F.struct(
            F.col(date_column).alias("day"), F.lit(is_borrow).alias("is_out")
        )

    events = F.array(
        build_event("borrow_date", True), build_event("return_date", False)
    )
    return (
        loans.filter(has_valid_dates())
        .select(*group_columns, F.inline(events))
        .filter(all_not_null("day"))
        .groupBy(*group_columns, "day")
        .agg(
            F.count_if("is_out").alias("borrowed"),
            F.count_if(~F.col("is_out")).alias("returned"),
        )
    )
