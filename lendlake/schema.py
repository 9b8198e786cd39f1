"""Schemas, keys and column length limits for the library's tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = _QUANTITY = LongType()
_TEXT = StringType()
_YEAR = IntegerType()
_DATE = DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "author": _build_schema(author_id=_ID, author_name=_TEXT),
    "genre": _build_schema(genre_id=_ID, genre_name=_TEXT),
    "publisher": _build_schema(publisher_id=_ID, publisher_name=_TEXT),
    "reader": _build_schema(reader_id=_ID, reader_name=_TEXT),
    "book": _build_schema(
        book_id=_ID,
        title=_TEXT,
        genre_id=_ID,
        publisher_id=_ID,
        year_publication=_YEAR,
        available_numbers=_QUANTITY,
    ),
    "book_author": _build_schema(book_author_id=_ID, book_id=_ID, author_id=_ID),
    "book_reader": _build_schema(
        book_reader_id=_ID,
        book_id=_ID,
        reader_id=_ID,
        borrow_date=_DATE,
        return_date=_DATE,
    ),
    "new_book": _build_schema(
        title=_TEXT, publisher_name=_TEXT, year_publication=_YEAR, amount=_QUANTITY
    ),
    "dump_line": _build_schema(dump_id=_ID, line_no=_ID, line_text=_TEXT),
    "loan_feed": _build_schema(
        message_id=_ID,
        changed_at=TimestampType(),
        book_reader_id=_ID,
        book_id=_ID,
        reader_id=_ID,
        borrow_date=_TEXT,
        return_date=_TEXT,
    ),
    "withdrawal": _build_schema(
        withdrawal_id=_ID,
        genre_id=_ID,
        publisher_id=_ID,
        author_id=_ID,
        reader_id=_ID,
        book_id=_ID,
    ),
}

# Persisted tables, ordered parents before children. The other schemas describe incoming data.
STORED_TABLES = (
    "author",
    "genre",
    "publisher",
    "reader",
    "book",
    "book_author",
    "book_reader",
)


def primary_key(table: str) -> str:
    """Return the name of a stored table's primary key column."""
    return f"{table}_id"


class ForeignKey(NamedTuple):
    """A foreign key from ``child`` to the primary key of ``parent``, with cascading deletes."""

    child: str
    parent: str

    @property
    def column(self) -> str:
        return primary_key(self.parent)


FOREIGN_KEYS = (
    ForeignKey("book", "genre"),
    ForeignKey("book", "publisher"),
    ForeignKey("book_author", "book"),
    ForeignKey("book_author", "author"),
    ForeignKey("book_reader", "book"),
    ForeignKey("book_reader", "reader"),
)


def parents(table: str) -> list[str]:
    """Return the tables referenced by a stored table's foreign keys."""
    return [fk.parent for fk in FOREIGN_KEYS if fk.child == table]


# Each table's text column and its maximum length in code points.
TEXT_LIMITS = {
    "author": ("author_name", 30),
    "genre": ("genre_name", 30),
    "publisher": ("publisher_name", 40),
    "reader": ("reader_name", 30),
    "book": ("title", 80),
}
