"""Forecast a year of monthly loans per genre.

A forecast is the library's expected annual total, times the genre's recent share of loans, times
the month's share within the genre. Small genres have too few loans to estimate their own trend or
seasonality, so the trend is library-wide and seasonality is shrunk towards the library's.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.circulation.loans import with_valid_genre
from lendlake.functions.nulls import all_not_null
from lendlake.models.outcome import Outcome
from lendlake.operators.lineage import materialize

# Weight of each year relative to the following year.
_DECAY = 0.5
# Pseudo-count of loans with library-wide seasonality, added to smooth each genre's seasonality.
_SEASON_SMOOTHING = 500.0


def forecast_demand(
    loans: DataFrame, book: DataFrame, genre: DataFrame, year: int
) -> Outcome:
    """Forecast loans per genre and month of ``year`` from earlier years, alongside the actuals.

    The evaluation compares total absolute error against a baseline: the prior year's monthly mean.
    """
    dated_loans = loans.filter(F.year("borrow_date") <= year).select(
        "book_id",
        (year - F.year("borrow_date")).alias("age"),
        F.month("borrow_date").alias("month"),
    )
    monthly = materialize(
        with_valid_genre(dated_loans, book, genre)
        .groupBy("genre_id", "age", "month")
        .count()
    )
    age, count = F.col("age"), F.col("count")
    genre_month_stats = monthly.groupBy("genre_id", "month").agg(
        F.sum(F.when(age == 0, count)).alias("actual_loans"),
        F.sum(F.when(age > 0, count * F.pow(_DECAY, age - 1))).alias("weight"),
    )
    grid = genre.select(
        "genre_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )

    total_weight = genre_month_stats.agg(F.sum("weight")).scalar()
    global_seasonality = F.try_divide("month_weight", total_weight)
    seasonality = (F.col("weight") + _SEASON_SMOOTHING * global_seasonality) / (
        F.col("genre_weight") + _SEASON_SMOOTHING
    )
    forecast = (
        _forecast_annual_total(monthly).scalar()
        * F.try_divide("genre_weight", total_weight)
        * seasonality
    )
    forecasts = (
        grid.join(genre_month_stats, ["genre_id", "month"], "left")
        .fillna(0)
        .withColumn("month_weight", F.sum("weight").over(Window.partitionBy("month")))
        .withColumn(
            "genre_weight", F.sum("weight").over(Window.partitionBy("genre_id"))
        )
        .select(
            "genre_id",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("borrow_month"),
            "actual_loans",
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_loans"),
        )
    )

    def evaluate(predictions: DataFrame) -> DataFrame:
        baseline = (
            monthly.filter(age == 1)
            .groupBy("genre_id")
            .agg((F.sum(count) / 12).alias("flat"))
        )
        return predictions.join(baseline, "genre_id", "left").selectExpr(
            "sum(abs(forecast_loans - actual_loans)) AS absolute_error",
            "sum(abs(coalesce(flat, 0) - actual_loans)) AS baseline_absolute_error",
        )

    return Outcome(forecasts, evaluate)


def _forecast_annual_total(monthly: DataFrame) -> DataFrame:
    """Scale the latest year's loan total by its year-over-year growth in comparable months."""
    totals = (
        monthly.filter("age > 0")
        .groupBy("age", "month")
        .agg(F.sum("count").alias("loans"))
    )
    prior_year = F.sum("loans").over(
        Window.partitionBy("month").orderBy("age").rangeBetween(1, 1)
    )
    comparable_loans = F.when(all_not_null("before"), F.col("loans"))
    growth = F.coalesce(F.sum(comparable_loans) / F.sum("before"), F.lit(1.0))
    return (
        totals.withColumn("before", prior_year)
        .groupBy("age")
        .agg((F.sum("loans") * growth).alias("expected"))
        .agg(F.min_by("expected", "age"))
    )
