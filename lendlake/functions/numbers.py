"""Exact rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark formats doubles at or above this value in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def round_half_away(value: Column) -> Column:
    """Round to a whole number as a double, with ties away from zero: -2.5 becomes -3.0."""
    return F.round(value.cast("double"))


def rounded_mean(column: Column | str) -> Column:
    """Aggregate an integer column to its mean, rounded to an integer with ties away from zero.

    Integer arithmetic prevents a mean just below a .5 boundary from being rounded up.
    """
    total = F.sum(column).cast("decimal(20,0)")
    count = F.count(column)
    return F.call_function(
        "div", 2 * total + F.signum(total).cast("long") * count, 2 * count
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def plain_decimal(value: Column) -> Column:
    """Format a double from 1 to 1e20 as the shortest plain decimal: ``1.5``, ``10000000.0``."""
    candidates = [
        F.format_string(f"%.{precision}e", value) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates)
    )
    padded = shortest.cast("decimal(38,17)").cast("string")
    return F.when(
        value < _SCIENTIFIC_NOTATION_THRESHOLD, value.cast("string")
    ).otherwise(F.regexp_replace(padded, r"(?<=[0-9])0+$", ""))
