import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import cells, incidence, jaccard, jobs
from lendlake.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    collect_doc_ids,
    random_words,
    text,
)
from tests.support import rows


def ngrams(content: str | None, width: int) -> set[tuple]:
    words = (content or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_jaccard_clusters(
    records: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingles = {doc_id: ngrams(content, width) for doc_id, content in records}
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate edited copies above and below any threshold, plus texts sharing a common passage."""
    rng = random.Random(seed)
    passage = random_words(99, 30)
    texts = []
    for cluster_id, num_copies in enumerate((150, 40, 12, 5, 2, 2, 1, 1)):
        versions = [
            random_words(cluster_id, rng.randint(40, 90)) + passage * (cluster_id % 2)
        ]
        for _ in range(num_copies):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 3)):
                i = rng.randrange(len(words))
                words[i : i + rng.randint(0, 2)] = random_words(
                    rng.randint(100, 110), 1
                )
            versions.append(words)
        texts += versions
    texts += [passage + random_words(200 + n, n % 9) for n in range(40)]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts))]
    return list(zip(doc_ids, map(text, texts)))


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(spark, jobs.jaccard_join, sample_dir)


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [
        (5, Fraction(3, 4), True),
        (2, Fraction(9, 10), True),
        (4, Fraction(17, 20), False),
    ],
)
def test_finds_all_similar_pairs_with_small_blocks_and_hot_columns(
    cluster, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 32)
    monkeypatch.setattr(incidence, "HOT_COLUMN_DOCUMENTS", 128)
    records = make_near_duplicates(width)
    result_df = find_near_duplicates(
        documents(cluster, records), width, float(threshold), count_links
    )
    expected = reference_jaccard_clusters(records, width, threshold)
    assert rows(result_df) == [row if count_links else row[:3] for row in expected]


def test_finds_all_similar_pairs_with_many_blocks_per_partition(cluster, monkeypatch):
    monkeypatch.setattr(cells, "MAX_OWN_PARTITIONS", 1)
    monkeypatch.setattr(incidence, "TEXT_BYTES_PER_BLOCK", 4096)
    monkeypatch.setattr(incidence, "HOT_COLUMN_DOCUMENTS", 128)
    records = make_near_duplicates(7)
    result_df = find_near_duplicates(documents(cluster, records))
    assert rows(result_df) == reference_jaccard_clusters(records, 5, Fraction(3, 4))


def test_large_duplicate_cluster_needs_few_tiles_per_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 50)
    rng = random.Random(0)
    base_words = random_words(1, 300)
    multiply = jaccard._multiply
    tiles = []

    def spy(blocked, pairs_df, threshold):
        hashes_df = pairs_df.toDF("a", "b").selectExpr("a.hash AS a", "b.hash AS b")
        tiles.extend(set(map(frozenset, rows(hashes_df))))
        return multiply(blocked, pairs_df, threshold)

    def make_variant() -> str:
        edits = {rng.randrange(300): rng.choice("abc") for _ in range(2)}
        return text(edits.get(i, word) for i, word in enumerate(base_words))

    monkeypatch.setattr(jaccard, "_multiply", spy)
    assert collect_doc_ids(
        drop_near_duplicates(
            documents(spark, [(n, make_variant()) for n in range(3000)])
        )
    ) == [0]
    assert 60 < len(tiles) < 3 * 60


def test_templated_documents_collapse_to_one_matrix_row(spark):
    template = random_words(1, 80)
    records = [
        (n, text(template[:40], [f"serial{n}"], template[40:])) for n in range(3000)
    ]
    docs_df = documents(spark, records).select("doc_id", "text")
    matrix_df = incidence.build_incidence_rows(docs_df, 5, Fraction(3, 4))
    distinct_df = matrix_df.select("size", "columns", "weights").distinct()
    assert rows(distinct_df.drop("columns")) == [(77, [72])]


def test_handles_edge_case_rows(spark):
    long_words = random_words(1, 150_000)
    short_words = random_words(2, 8)
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "two wÖrds"),
        (7, "two wörds"),
        (8, text(long_words)),
        (9, text(random_words(3, 10_000), long_words)),
        (10, text(long_words[:100_000])),
        # Sharing 3 of 4 n-grams is exactly at the threshold; sharing 2 of 3 is below it.
        (11, text(short_words)),
        (12, text(short_words[:7])),
        (13, text(short_words[:6])),
        (14, "a repeated row"),
        (14, "a repeated row"),
        (None, "no id"),
    ]
    docs_df = documents(spark, records)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_doc_ids(deduped_df) == [1, 2, 3, 4, 6, 7, 8, 10, 11, 13, 14]


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_ngram_sets_do_not_depend_on_neighbouring_texts():
    texts = ["", "a", "a b c d e f", " ", "A b  c d e", "a a a a a a a", "a"]
    batched = incidence.hash_ngram_sets(pa.array(["before", *texts])[1:], 5)
    assert [len(hashes) for hashes in batched] == [
        len(ngrams(content, 5)) for content in texts
    ]
    for content, hashes in zip(texts, batched):
        assert (
            hashes.tolist()
            == incidence.hash_ngram_sets(pa.array([content]), 5)[0].tolist()
        )


def test_block_overlaps_match_matrix_product_with_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    densities = rng.choice([0.002, 0.02, 0.5], 2000)
    matrix = rng.random((260, 2000)) < densities
    weights = rng.integers(1, 100, 2000)

    def to_block(submatrix: np.ndarray) -> jaccard._Block:
        indices = map(np.flatnonzero, submatrix)
        return jaccard._Block(
            [jaccard._Row(0, 0, 0, 0, 0, 1, cols, weights[cols]) for cols in indices]
        )

    left, right = matrix[:100], matrix[100:]
    assert (
        jaccard._compute_overlaps(to_block(left), to_block(right))
        == (left * weights) @ right.T
    ).all()
