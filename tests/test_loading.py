"""Tests for loading files and SQL dumps, using synthetic and partly malformed scripts."""

import sqlite3
from contextlib import closing
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.circulation.jobs import long_loans
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources import jobs, sql_dump
from lendlake.sources.bulk_load import PrimaryKeyError
from lendlake.sources.scripts import read_scripts
from lendlake.sources.store import Store
from lendlake.sources.tables import SchemaMismatchError, read_table
from tests.small_library import TABLES
from tests.support import dump_lines, make_df, interrupted, rows

SQL_SCRIPT = """\
('ungoverned'),
\N{BYTE ORDER MARK}INSERT INTO book (title) VALUES
('discarded'),
drop table if exists book;
insert into book (year_publication, title) values\r
  (2001, 'It''s "so" \\'),\r
(2002, 'cut off
(2003, 'one', 'too many'),
(nUlL, "NULL");
INSERT INTO book_reader (return_date, borrow_date, book_id) VALUES
('2023-02-29', '2023-02-01 10:00', 4);"""


def test_load_sql_dump_writes_typed_tables_and_quarantines_bad_lines(
    spark, small_dir, out_dir
):
    jobs.load_sql_dump(spark, small_dir(dump_line=dump_lines(7, SQL_SCRIPT)), out_dir)
    store = Store(spark, out_dir)
    for name in STORED_TABLES:
        assert store.read(name).drop("dump_id").schema == SCHEMAS[name]
    assert rows(store.read("book")) == [
        (7, 1, 'It\'s "so" \\', None, None, 2001, None),
        (7, 4, "NULL", None, None, None, None),
    ]
    assert rows(store.read("book_reader")) == [(7, 1, 4, None, date(2023, 2, 1), None)]
    assert rows(store.read("rejected_dump_line")) == [
        (7, 1, "('ungoverned'),", "no_header"),
        (7, 7, "(2002, 'cut off", "malformed"),
        (7, 8, "(2003, 'one', 'too many'),", "wrong_value_count"),
    ]

    jobs.load_sql_dump(spark, small_dir(), out_dir)
    assert Store(spark, out_dir).read("book").isEmpty()


def test_check_sql_dump_counts_every_data_line(spark, small_dir):
    summary = jobs.check_sql_dump(spark, small_dir(dump_line=dump_lines(7, SQL_SCRIPT)))
    assert rows(summary) == [
        (7, None, 0, 0, 1, 1, 0),
        (7, "book", 2, 1, 2, 7, 0),
        (7, "book_reader", 1, 0, 0, None, 0),
    ]


def test_unknown_tables_and_columns_are_reported_and_quarantined(
    spark, small_dir, out_dir
):
    script = "INSERT INTO Book (title) VALUES\n('a');\n"
    script += "INSERT INTO book (title, isbn) VALUES\n('b', 1);"
    data_dir = small_dir(dump_line=dump_lines(1, script))
    summary = jobs.check_sql_dump(spark, data_dir)
    assert rows(summary) == [(1, "Book", 0, 0, 1, 2, 0), (1, "book", 1, 0, 0, None, 1)]
    assert jobs.load_sql_dump(spark, data_dir, out_dir).count() == 3
    assert rows(Store(spark, out_dir).read("rejected_dump_line")) == [
        (1, 2, "('a');", "unknown_table"),
        (1, 4, "('b', 1);", "unknown_column"),
    ]


def test_read_scripts_numbers_lines_across_file_splits(spark, tmp_path):
    scripts = ["\n".join(f"({number}),\r" for number in range(900)), "a\n\nb"]
    for name, script in zip(
        ("north.sql", "south.sql", "notes.txt"), [*scripts, "skipped"]
    ):
        (tmp_path / name).write_bytes(script.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = read_scripts(session, str(tmp_path))
    assert rows(lines) == dump_lines(1, scripts[0]) + dump_lines(2, scripts[1])


BRANCH_SQL_TEMPLATE = """\
INSERT INTO reader (reader_name) VALUES
('{0} reader');
INSERT INTO genre (genre_name) VALUES
('{0} tales'),
('novel');
INSERT INTO book (title, genre_id) VALUES
('cut off
('{0} book', 2);
INSERT INTO book_reader (book_id, reader_id, borrow_date, return_date) VALUES
(2, 1, '2024-01-01', '2024-01-20'),
(4, 1, '2024-01-01', '2024-01-30');"""


def test_pool_branches_remaps_keys_so_reports_do_not_mix_branches(spark, tmp_path):
    data_dir = str(tmp_path)
    (tmp_path / "scripts").mkdir()
    for branch in ("North", "South"):
        (tmp_path / "scripts" / f"{branch}.sql").write_text(
            BRANCH_SQL_TEMPLATE.format(branch), "utf-8-sig"
        )

    id_ranges = jobs.pool_branches(spark, data_dir, data_dir)
    assert rows(id_ranges.filter("table_name = 'book'")) == [
        (1, "book", 1, 2),
        (2, "book", 3, 4),
    ]
    loans = read_table(spark, data_dir, "book_reader")
    assert [row[:3] for row in rows(loans)] == [
        (1, 2, 1),
        (2, None, 1),
        (3, 4, 2),
        (4, None, 2),
    ]
    expected = [
        (f"{branch} book", f"{branch} reader", 20.0) for branch in ("North", "South")
    ]
    assert rows(long_loans(spark, data_dir)) == expected

    store = Store(spark, data_dir)
    assert rows(store.read("genre")) == [
        (1, "North tales"),
        (2, "novel"),
        (3, "South tales"),
    ]
    assert rows(store.read("book").select("genre_id")) == [(2,), (2,)]
    assert rows(store.read("broken_reference")) == [
        (1, "book_reader", 2, "book_id", 4),
        (2, "book_reader", 4, "book_id", 4),
    ]


def test_multipart_sql_export_round_trips(cluster, small_dir, tmp_path):
    books = [(40, "It's\r\n(b\\", 2, 9, -5, None), (-7, "", None, 2, None, 3)]
    loans = [(8, 40, 2, date(2024, 1, 2), None)]
    out_dir = str(tmp_path / "export")
    jobs.export_sql_dump(
        cluster, small_dir(book=books, book_reader=loans, book_author=[]), out_dir
    )
    store = Store(cluster, out_dir)
    assert rows(store.read("altered_value")) == [
        ("book", 2, 40, "publisher_id", "9"),
        ("book", 2, 40, "title", books[0][1]),
    ]
    expected = TABLES | {
        "book": [(1, "", None, 2, None, 3), (2, "It's  (b\\", 2, None, -5, None)],
        "book_reader": [(1, 2, 2, date(2024, 1, 2), None)],
        "book_author": [],
    }

    (dump_dir,) = map(Path, store.folders("sql_dump"))
    parts = sorted(dump_dir.glob("part-*"))
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript("".join(part.read_text("utf-8") for part in parts))
        assert (
            len(parts) > 1
            and list(conn.execute("SELECT * FROM book")) == expected["book"]
        )

    (tmp_path / "scripts").mkdir()
    (tmp_path / "scripts" / "main.sql").symlink_to(dump_dir)
    jobs.load_sql_dump(cluster, str(tmp_path), str(tmp_path))
    loaded = Store(cluster, str(tmp_path))
    assert loaded.read("rejected_dump_line").isEmpty()
    assert all(
        rows(loaded.read(name).drop("dump_id")) == expected[name]
        for name in STORED_TABLES
    )


def test_save_and_recreate_table_preserve_committed_changes(spark, small_dir):
    data_dir = small_dir()
    Store(spark, data_dir).commit({"book": make_df(spark, "book", TABLES["book"][:2])})
    assert jobs.save_table(spark, data_dir, data_dir, "book").count() == 2
    with interrupted(commit_no=2):
        jobs.recreate_table(spark, data_dir, data_dir, "book")
    assert jobs.recreate_table(spark, data_dir, data_dir, "book").count() == 2


def test_read_table_rejects_unmerged_branch_tables(spark, out_dir):
    branch_df = make_df(spark, "dump_id long, genre_id long, genre_name string", [])
    Store(spark, out_dir).commit({"genre": branch_df})
    with pytest.raises(SchemaMismatchError, match="pool_branches"):
        read_table(spark, out_dir, "genre")


def test_long_string_values_are_not_truncated(spark):
    script = "INSERT INTO book (title) VALUES\n('" + "ж''" * 200_000 + "');"
    parsed = sql_dump.parse_rows(make_df(spark, "dump_line", dump_lines(1, script)))
    assert sql_dump.loaded_values(parsed).first().value_text == "ж'" * 200_000


def test_load_tables_is_atomic_and_idempotent(spark, small_dir, out_dir):
    with interrupted(commit_no=1):
        jobs.load_tables(spark, small_dir(), out_dir)
    assert "book" not in Store(spark, out_dir)
    for _ in range(2):
        jobs.load_tables(spark, small_dir(), out_dir)
    for name in STORED_TABLES:
        assert rows(Store(spark, out_dir).read(name)) == TABLES[name]


@pytest.mark.parametrize("readers", [[(1, "Rae"), (1, "Sam")], [(None, "Rae")]])
def test_duplicate_or_null_primary_key_is_rejected(spark, small_dir, out_dir, readers):
    with pytest.raises(PrimaryKeyError, match="reader.reader_id"):
        jobs.load_tables(spark, small_dir(reader=readers), out_dir)
    assert Store(spark, out_dir).version == 0


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"genre_id": [1]}, "genre_name is missing"),
        ({"genre_id": ["1"], "genre_name": ["novel"]}, "genre_id is string"),
    ],
)
def test_missing_column_or_wrong_type_is_rejected(
    spark, small_dir, out_dir, columns, message
):
    data_dir = small_dir()
    pq.write_table(pa.table(columns), f"{data_dir}/genre.parquet")
    with pytest.raises(SchemaMismatchError, match=message):
        jobs.load_tables(spark, data_dir, out_dir)
