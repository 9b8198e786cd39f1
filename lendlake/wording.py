"""Russian labels and column headings for staff-facing reports."""

from pyspark.sql import DataFrame

# Values printed in the stock reports.
NONE = "нет"
AT_MEAN = "равно среднему"
ABOVE_MEAN = "больше на "
BELOW_MEAN = "меньше на "
IN_STOCK = "в наличии: "

# Column headings of each report. Consumers rely on the exact spelling, including "Издательсво".
HEADINGS = {
    "books_by_genre": ("Название", "Издательство", "Год"),
    "long_loans": ("Название", "Читатель", "Количество_дней"),
    "author_stockouts": ("Автор", "Количество"),
    "most_borrowed": ("Название", "Издательсво", "Год", "Количество"),
    "stock_vs_mean": ("Название", "Жанр", "Издатель", "Отклонение"),
    "stock_vs_mean_by_title": ("Название", "Жанр", "Издатель", "Отклонение"),
}


def with_headings(df: DataFrame, report: str) -> DataFrame:
    """Rename a report's columns to its Russian headings."""
    return df.toDF(*HEADINGS[report])
