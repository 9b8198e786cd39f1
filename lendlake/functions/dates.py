"""Date and timestamp expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive; return null if either is null."""
    return F.datediff(end, start) + 1


def loan_days() -> Column:
    """Return the loan duration in days: null for open loans, below 1 if the dates are reversed."""
    return days_inclusive("borrow_date", "return_date")


def is_open() -> Column:
    """Check that a loan has not been returned."""
    return F.col("return_date").isNull()


def has_valid_dates() -> Column:
    """Check that a loan has a borrow date and is either open or returned on or after that date."""
    return F.col("borrow_date").isNotNull() & (is_open() | (loan_days() >= 1))


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-mm-dd`` date, returning null if it is missing or invalid."""
    return F.regexp_extract(text, _ISO_DATE, 0).try_cast("date")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(_to_microseconds(interval)))
    )


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, so a day is 24 hours even across DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_microseconds(offset))


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
