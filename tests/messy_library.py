"""A small random library dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupted text. Values are drawn from small
pools, so nulls, ties, duplicates and orphan records are common. Foreign keys are skewed: one hot
key accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta, timezone

NAMES = [
    None,
    "",
    "  ",
    "Ёлкин",
    "Аксёнов",
    "аксёнов",
    "O'Neil",
    'Say "hi"',
    "a\\b",
    "📚" * 31,
]
GENRES = [None, "Сыскная проза", "сыскная проза", "Семейная сага", "Семейная сага "]
TITLES = [
    None,
    "",
    " ",
    "Ёж",
    "Е\N{COMBINING DIAERESIS}ж",
    " ёж ",
    "Мой\N{NBSP}дом",
    "мой  дом",
]
TITLES += ["Ａ", "😀", "я\n" * 41, *(f"Том {number}" for number in range(8))]
YEARS = [None, 0, 2016, 2017, 2017, 2022, 20177]
QUANTITIES = [None, -2, 0, 0, 0, 1, 2, 3, 5, 40]
BAD_DATES = [
    None,
    "",
    "31.12.2024",
    "20250101",
    "2025-02-30",
    "2025-1-5",
    " 2025-01-05",
    "вчера",
]


def generate_messy_library(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    pick = rng.choice
    sizes = {"genre": 7, "publisher": 9, "author": 30, "reader": 25, "book": 90}
    sizes |= {"book_author": 130, "book_reader": 700}
    ids = {
        name: [n * (2**33 + 1) for n in rng.sample(range(-size, 2 * size), size)]
        for name, size in sizes.items()
    }

    def random_fk(table: str) -> int | None:
        return rng.choices([ids[table][0], pick(ids[table]), None, 7], [33, 57, 5, 5])[
            0
        ]

    def random_loan_period() -> tuple[date | None, date | None]:
        start = pick(
            [
                date(2023, 1, 25),
                date(2023, 12, 20),
                date(2024, 2, 20),
                date(2024, 12, 15),
            ]
        )
        start += timedelta(rng.randrange(20))
        end = start + timedelta(pick([-1, 0, 0, 1, 5, 13, 14, 15, 60]))
        return pick([start] * 15 + [None]), pick(
            [end] * 8 + [None, None, date(2099, 12, 31)]
        )

    def random_date_string() -> str | None:
        day = date(2025, 1, rng.randint(1, 9))
        return pick([str(day)] * 4 + [f"{day} 14:30:00", pick(BAD_DATES)])

    def random_message(message_id: int) -> tuple:
        timestamp = datetime(
            2025, 1, pick([1, 1, 2, 14, 15, 16, 20]), tzinfo=timezone.utc
        )
        timestamp += timedelta(
            minutes=15 * rng.randrange(-4, 12), microseconds=pick([0, 0, 0, 1])
        )
        loan_id = pick([random_fk("book_reader"), rng.randrange(1, 30)])
        dates = random_date_string(), pick([None, random_date_string()])
        return (
            message_id,
            timestamp,
            loan_id,
            random_fk("book"),
            random_fk("reader"),
            *dates,
        )

    loans = [
        (random_fk("book"), random_fk("reader"), *random_loan_period())
        for _ in range(550)
    ]
    pools = ([*TITLES, "Новь"], NAMES, YEARS, QUANTITIES)
    new_books = [tuple(map(pick, pools)) for _ in range(25)]
    messages = [random_message(message_id) for message_id in range(250)]
    name_tables = ("publisher", "author", "reader")
    tables = {name: [(n, pick(NAMES)) for n in ids[name]] for name in name_tables}
    tables["genre"] = list(zip(ids["genre"], GENRES[1:] + GENRES))
    tables["book"] = [
        (
            n,
            pick(TITLES),
            random_fk("genre"),
            random_fk("publisher"),
            pick(YEARS),
            pick(QUANTITIES),
        )
        for n in ids["book"]
    ]
    publishers = dict(tables["publisher"])
    for _, title, _, publisher_id, year, _ in rng.choices(tables["book"], k=30):
        new_books.append((title, publishers.get(publisher_id), year, pick(QUANTITIES)))
    withdrawal_targets = ("genre", "publisher", "author", "reader", "book")
    return tables | {
        "book_author": [
            (n, random_fk("book"), random_fk("author")) for n in ids["book_author"]
        ],
        "book_reader": [(n, *pick(loans)) for n in ids["book_reader"]],
        "new_book": new_books + rng.choices(new_books, k=10) + new_books[:1] * 30,
        "loan_feed": messages + rng.choices(messages, k=30) + messages[:1] * 100,
        "withdrawal": [
            (
                n,
                *(
                    pick([None] * 5 + [7, pick(ids[name])])
                    for name in withdrawal_targets
                ),
            )
            for n in range(12)
        ],
        "dump_line": [
            (dump_id, line_no, text)
            for dump_id in (-1, 2**40)
            for line_no, text in enumerate(_random_dump_script(rng), start=1)
        ],
    }


def _random_dump_script(rng: random.Random) -> list[str]:
    pick = rng.choice
    pools = {
        "genre": {"genre_name": GENRES},
        "publisher": {"publisher_name": NAMES},
        "author": {"author_name": NAMES},
        "book_reader": {"book_id": [1, 2], "borrow_date": ["2024-02-29", *BAD_DATES]},
        "book": {
            "title": [*NAMES, "NULL", "x'), ('y", "DROP TABLE IF EXISTS book;"],
            "genre_id": [None, 1, 2, 3, 4],
            "publisher_id": [1, 2, 3, 99],
            "year_publication": YEARS,
        },
    }

    def to_sql_literal(value: object) -> str:
        if isinstance(value, str):
            quote = pick("'\"")
            return quote + value.replace(quote, quote * 2) + quote
        return pick(["NULL", "Null"]) if value is None else str(value)

    lines = ["\N{BYTE ORDER MARK}('before any header'),"]
    for table in rng.choices(list(pools), k=25):
        drop = pick(
            ["DROP TABLE IF EXISTS {};", " drop  table if exists {} ;\r"]
        ).format(table)
        columns = rng.sample(list(pools[table]), len(pools[table]))
        lines += pick(
            [[]] * 5 + [[drop, f"CREATE TABLE {table} (", ");", "", "-- (note);"]]
        )
        header = pick(
            ["INSERT INTO {} ({}) VALUES", "\N{BOM}\tinsert into {}( {} )values \r"]
        )
        lines.append(header.format(table, ", ".join(columns)))
        for _ in range(rng.randrange(12)):
            values = pick([",", " , "]).join(
                to_sql_literal(pick(pools[table][name])) for name in columns
            )
            valid = [f"({values}),", f"  ( {values} ) ;\r"]
            malformed = [f"({values}, 1),", f"({values})", f"({values[:3]}"]
            lines.append(pick([*valid * 20, *malformed, drop]))
    return lines
