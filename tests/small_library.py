"""A synthetic library dataset small enough to compute expected results by hand."""

from datetime import date

TABLES = {
    "genre": [(1, "novel"), (2, "poetry"), (3, "unused")],
    "publisher": [(1, "North"), (2, "South")],
    "author": [(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Di")],
    "reader": [(1, "Rae"), (2, "Sam")],
    "book": [
        (1, "Alpha", 1, 1, 2016, 0),
        (2, "Alpha", 1, 2, 2018, 1),
        (3, "Beta", 1, 1, 2018, 3),
        (4, "Gamma", 2, 2, 2020, 6),
        (5, "Kappa", None, 1, 2019, 15),
    ],
    "book_author": [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 3, 3), (5, 4, 3)],
    "book_reader": [
        (1, 1, 1, date(2024, 2, 20), date(2024, 3, 4)),
        (2, 1, 2, date(2024, 2, 20), date(2024, 3, 5)),
        (3, 3, 1, date(2024, 3, 1), None),
        (4, 3, 2, date(2024, 3, 1), date(2024, 3, 1)),
        (5, 4, 1, date(2024, 1, 1), date(2024, 1, 31)),
    ],
    "new_book": [
        ("Alpha", "North", 2016, 2),
        ("Beta", "South", 2018, 4),
        ("Omega", "South", 2021, 5),
    ],
}
