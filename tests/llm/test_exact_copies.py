import random
import re
from collections import defaultdict

from lendlake.llm import exact_copies as module
from lendlake.llm import jobs
from lendlake.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    collect_doc_ids,
    random_words,
    text,
)
from tests.support import max_partition_fraction, rows


def reference_exact_dedup(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, content in records:
        groups[re.sub("[ \t-\r]", "", content or "")].append(
            (-len(content or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(spark, jobs.exact_dedup, sample_dir)


def test_content_ids_stay_exact_with_hot_key_and_bucket_collisions(
    cluster, monkeypatch
):
    monkeypatch.setattr(module, "_BUCKETS", 3)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randint(0, 8))) for _ in range(400)]
    records = list(
        enumerate([*texts, *["aé aéa éaa"] * 200, "aéaéaé", "aéaéaéaaa", None], -50)
    )
    result_df = find_exact_duplicates(documents(cluster, records), block_bytes=3)
    assert rows(result_df) == reference_exact_dedup(records)


def test_content_id_assignment_spreads_hot_block_across_partitions(cluster):
    records = [
        (n, "the same text" if n % 2 else text(random_words(n, 3))) for n in range(1000)
    ]
    blocks_df = module._blocks(documents(cluster, records), 64)
    hot_keys = module.HotKeys.of(blocks_df, ["content"])
    assert (
        max_partition_fraction(
            module._assign_content_ids(
                blocks_df.withColumn("is_hot", hot_keys.is_hot())
            )
        )
        < 0.35
    )


def test_handles_edge_case_rows(spark):
    long_text = text(random_words(1, 150_000))
    records = [
        (1, None),
        (2, ""),
        (3, " \t\v\f\r\n"),
        (4, " "),
        (5, "a tie"),
        (6, "at ie"),
        (7, long_text),
        (8, long_text + "\n"),
        (9, long_text + "!"),
        (10, "repeated row"),
        (10, "repeated row"),
        (11, "a tie"),
        (11, "the longer version"),
        (None, "no id"),
    ]
    docs_df = documents(spark, records)
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=1 << 18)
    assert deduped_df.columns == docs_df.columns
    assert collect_doc_ids(deduped_df) == [3, 4, 5, 8, 9, 10, 11]


def test_handles_empty_input(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
