"""Tests for co-occurrence, set similarity and edit distance against brute force on random data."""

import random
from collections import Counter, defaultdict

import pytest
from lendlake.operators.edit_distance import join_within_two_edits
from lendlake.operators.stripes import top_cells
from lendlake.restocking.jobs import delivery_near_matches
from tests.support import make_df, load, rows

PAIR_SCHEMA = "first long, second long"


def generate_memberships(seed: int, num_large_groups: int) -> list[tuple[int, int]]:
    """Generate (group, member) pairs: many small groups and some with about half the members."""
    rng = random.Random(seed)
    sizes = [rng.randint(1, 6) for _ in range(120)] + [
        rng.randint(20, 40) for _ in range(num_large_groups)
    ]
    members = range(-30, 30)
    return [
        (group, member)
        for group, n in enumerate(sizes)
        for member in rng.sample(members, n)
    ]


def group_by_second(pairs) -> dict[int, set[int]]:
    groups = defaultdict(set)
    for first, second in pairs:
        groups[second].add(first)
    return groups


def test_top_cells_are_exact_for_skewed_rows_and_across_arrow_batches(cluster):
    rng = random.Random(0)
    weight_choices = [-1.0, 2.0]
    stripes = [
        (
            rng.choice([0, rng.randrange(60)]),
            rng.sample(range(30), n),
            rng.choices(weight_choices, k=n),
        )
        for n in rng.choices(range(8), k=600)
    ]
    totals, expected = defaultdict(Counter), []
    for row, columns, weights in stripes:
        totals[row].update(dict(zip(columns, weights)))
    for row, cells in totals.items():
        ranked = sorted((-total, col) for col, total in cells.items() if total >= 2)
        expected += [
            (row, n + 1, col, -neg_total)
            for n, (neg_total, col) in enumerate(ranked[:3])
        ]

    session = cluster.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    stripes_df = make_df(
        session, "row long, columns array<long>, weights array<double>", stripes
    )
    assert rows(top_cells(stripes_df, stripes_df.select("row"), 3, at_least=2)) == rows(
        expected
    )


def edits(a: str, b: str, max_edits: int = 2) -> int:
    """Return the Levenshtein distance if at most ``max_edits``, else a value above that limit."""
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return len(a + b)
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return max_edits + 1
    return 1 + min(
        edits(x, y, max_edits - 1)
        for x, y in ((a[:-1], b), (a, b[:-1]), (a[:-1], b[:-1]))
    )


@pytest.mark.parametrize("common_from", [10_000, 3, 1], ids=["coarse", "mixed", "fine"])
def test_fuzzy_join_finds_all_pairs_within_two_edits(cluster, common_from):
    rng = random.Random(0)

    def add_typos(text: str) -> str:
        # Deliberately corrupt a synthetic title with up to three random edits.
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "а", "б", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    titles = [
        "".join(rng.choices("аб😀 ", k=size))
        for size in (0, 1, 2, 4, 7, 11, 25, 26, 90)
    ]
    probes, targets = (
        sorted({(rng.randrange(2), add_typos(title)) for title in titles * 12})
        for _ in range(2)
    )
    expected = [
        (probe_block, probe_text, target_text, distance)
        for probe_block, probe_text in probes
        for target_block, target_text in targets
        if probe_block == target_block
        and (distance := edits(probe_text, target_text)) <= 2
    ]
    input_dfs = (
        make_df(cluster, "block int, text string", side) for side in (probes, targets)
    )
    assert rows(join_within_two_edits(*input_dfs, common_from)) == rows(expected)


def test_near_matches_rank_by_distance_then_book_id(spark, any_dir):
    books_by_year = defaultdict(list)
    candidates = defaultdict(list)
    for book_id, title, _, _, year, _ in load(any_dir, "book"):
        if None not in (title, year):
            books_by_year[year].append((book_id, title))
    for title, year in {(line[0], line[2]) for line in load(any_dir, "new_book")}:
        for book_id, book_title in books_by_year[year] if title is not None else []:
            if (distance := edits(title, book_title)) <= 2:
                candidates[title, year].append((distance, book_id, book_title))
    best = {line: min(matches) for line, matches in candidates.items()}
    expected = [
        (*line, *match, distance)
        for line, (distance, *match) in best.items()
        if distance
    ]
    assert rows(delivery_near_matches(spark, any_dir)) == rows(expected)
