"""Default values for job parameters."""

from datetime import date

# Default filters for the two standard catalogue searches.
FIRST_GENRE = "Сыскная проза"
SECOND_GENRE = "Семейная сага"
AFTER_YEAR = 2016

# The reporting year. Earlier loans count as historical; loans within it count as recent.
YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)

# The first day after the month that is being closed.
CLOSING_DAY = date(2025, 2, 1)

# Loans exceeding this duration count as long. Duration includes the borrow and return dates.
LOAN_LIMIT_DAYS = 14
