import pytest

from lendlake.llm import decontamination, jobs
from lendlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    collect_doc_ids,
    random_words,
    text,
    with_clashing_columns,
)
from tests.support import make_df, load, rows

# These benchmark questions are synthetic.
WALK_TEMPLATE = "{} walks {} {} to the shop, and {} walks {} {} more than {}. How far does {} walk in all?"
BENCHMARK_ITEMS = [
    (1, WALK_TEMPLATE.format("Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Ann")),
    (2, "Which river runs through Vienna today?"),
    (3, "12 7 19 26 45 71 116 187 303 490 793 1283 2076 3359"),
    (
        4,
        "Die große Straße führt am alten Fluß entlang bis zu der kleinen Brücke im Wald.",
    ),
    (5, "Too short"),
    (6, None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


def embed_in_random_text(passage: str) -> str:
    return text(random_words(1, 20), [passage], random_words(2, 20))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_copies_and_consistent_variants_without_false_positives(
    cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    passages = {
        1: BENCHMARK_ITEMS[0][1],
        2: BENCHMARK_ITEMS[0][1].upper().replace(",", " ;"),
        3: WALK_TEMPLATE.format(
            "Priya", "1,250.5", "km", "Lee", "twelve", "km", "Priya", "Lee"
        ),
        4: "Which river runs through Cairo today",
        5: BENCHMARK_ITEMS[2][1],
        6: BENCHMARK_ITEMS[3][1].upper(),
        # Inconsistent substitutions: one name maps to two, two names to one, and one unit to two.
        7: WALK_TEMPLATE.format("Priya", 9, "km", "Lee", 4, "km", "Omar", "Lee"),
        8: WALK_TEMPLATE.format("Lee", 9, "km", "Lee", 4, "km", "Lee", "Lee"),
        9: WALK_TEMPLATE.format("Priya", 9, "km", "Lee", 4, "hours", "Priya", "Lee"),
        10: "Tom walks 3 miles to the shop, and Ann walks home.",
        11: " ".join(map(str, range(40))),
        12: "Too short",
    }
    docs_df = documents(
        cluster, [(n, embed_in_random_text(passage)) for n, passage in passages.items()]
    )
    matches_df = find_contamination(docs_df, benchmark(cluster))
    assert rows(matches_df) == [
        (1, 1, 20, 22, False),
        (2, 1, 20, 22, False),
        (3, 1, 20, 22, True),
        (4, 2, 20, 6, True),
        (5, 3, 20, 14, False),
        (6, 4, 20, 15, False),
    ]
    assert_no_python_udfs(matches_df)


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = [(item_id, item.upper()) for item_id, item in load(sample_dir, "benchmark")]
    texts = (
        (doc_id, content.upper())
        for doc_id, content, *_ in load(sample_dir, "documents")
    )
    expected = [
        (doc_id, [n for n, item in items if item in content])
        for doc_id, content in texts
    ]
    flags_df = jobs.benchmark_contamination(spark, sample_dir).drop("matched_words")
    assert any(item_ids for _, item_ids in expected)
    assert rows(flags_df) == rows(
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in expected
    )


def test_boilerplate_phrase_alone_does_not_join_to_benchmark_items(spark):
    phrase = "which one of the following statements best describes the outcome".split()
    items_df = benchmark(
        spark, [(n, text(phrase, random_words(n, 20))) for n in range(200)]
    )
    records = [
        (n, text(phrase, random_words(1000 + n, 40), phrase)) for n in range(200)
    ]
    windows = decontamination._build_benchmark_windows(items_df)
    assert rows(decontamination._join_windows(documents(spark, records), windows)) == []

    # An item's prefix and suffix together count as contamination, even with the middle rewritten.
    records.append(
        (200, text(phrase, random_words(2000, 12), random_words(7, 20)[12:]))
    )
    assert rows(find_contamination(documents(spark, records), items_df)) == [
        (200, 7, 0, 18, False)
    ]


def test_handles_edge_case_rows(spark):
    long_words = random_words(3, 200_000)
    null_id_item = text(random_words(4, 15))
    records = [
        (1, None),
        (2, ""),
        (3, text(long_words)),
        (4, text(long_words, [BENCHMARK_ITEMS[0][1]])),
        (5, "1," * 100_000),
        (6, "a repeated row"),
        (6, "a repeated row"),
        (7, null_id_item),
        (None, "no id"),
    ]
    docs_df = documents(spark, records)
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (None, null_id_item)]),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_doc_ids(clean_df) == [1, 2, 3, 5, 6]


def test_handles_empty_input(spark):
    assert rows(flag_contaminated(documents(spark, []), benchmark(spark))) == []
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[0][1])])
    assert rows(flag_contaminated(docs_df, benchmark(spark, []))) == [(1, False, [], 0)]
