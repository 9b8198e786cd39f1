import random
import re

import numpy as np
import pyarrow as pa

from lendlake.llm import chunking, jobs, repeated_passages
from lendlake.llm.chunking import EDGE_WORDS, MAX_CHUNK_WORDS, find_chunk_boundaries
from lendlake.llm.repeated_passages import MIN_PASSAGE_WORDS, remove_repeated_passages
from tests.llm.corpora import documents, random_words, text
from tests.support import load, rows


def assert_dedup_invariants(records: list[tuple], result: list[tuple]) -> int:
    """Check the result against all word windows and count documents containing a long repeat."""
    min_passage = MIN_PASSAGE_WORDS
    min_removed = MIN_PASSAGE_WORDS - EDGE_WORDS
    seen, num_affected = set(), 0
    for (doc_id, content), (actual_id, remaining, num_removed, spans) in zip(
        sorted(records), result
    ):
        char_removed = np.zeros(len(content), bool)
        for span in spans:
            char_removed[span["start"] : span["end"]] = True
        assert (actual_id, num_removed) == (doc_id, char_removed.sum())
        assert remaining == "".join(
            c for c, removed in zip(content, char_removed) if not removed
        )

        word_spans = [match.span() for match in re.finditer("[^ \t-\r]+", content)]
        word_removed = np.array([char_removed[start] for start, _ in word_spans], bool)
        windows = {
            size: [
                content[a[0] : b[1]] for a, b in zip(word_spans, word_spans[size - 1 :])
            ]
            for size in (min_passage, min_removed)
        }
        repeat_starts = [
            i for i, window in enumerate(windows[min_passage]) if window in seen
        ]
        assert all(
            word_removed[i : i + min_passage].sum() >= min_removed
            for i in repeat_starts
        )
        for i in (i for i, window in enumerate(windows[min_removed]) if window in seen):
            word_removed[i : i + min_removed] = False
        assert not word_removed.any()
        seen.update(*windows.values())
        num_affected += bool(repeat_starts)
    assert len(result) == len(records)
    return num_affected


def test_unrolled_gear_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 50, np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 4) + int(chunking._GEAR_TABLE[byte])) % (
            1 << 32
        )
        expected.append(rolling_hash)
    assert chunking.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    words = random_words(1, 600)
    before = find_chunk_boundaries(text(words).encode())[1]
    after = find_chunk_boundaries(
        text(words[:300], ["three", "new", "words"], words[300:]).encode()
    )[1]
    changed = set(before) ^ set(np.where(after > 300, after - 3, after))
    assert np.diff(before).max() <= MAX_CHUNK_WORDS
    assert all(abs(boundary - 300) <= EDGE_WORDS for boundary in changed)


def test_removes_only_long_repeats_from_sample_corpus(spark, sample_dir):
    records = [row[:2] for row in load(sample_dir, "documents")]
    assert (
        assert_dedup_invariants(records, rows(jobs.substring_dedup(spark, sample_dir)))
        > 50
    )


def test_detects_all_repeated_passages_of_minimum_length(cluster):
    rng = random.Random(0)
    passages = [random_words(n, MIN_PASSAGE_WORDS) for n in range(150)]
    passages += [rng.choices("abcdefghij", k=MIN_PASSAGE_WORDS) for _ in range(150)]
    occurrences = [*passages, *passages, *[passages[0]] * 300]
    rng.shuffle(occurrences)
    records = [
        (
            n,
            text(
                random_words(1000 + n, n % 23), passage, random_words(3000 + n, n % 19)
            ),
        )
        for n, passage in enumerate(occurrences)
    ]
    result = rows(remove_repeated_passages(documents(cluster, records)))
    assert assert_dedup_invariants(records, result) == 600


def test_task_emits_hot_digest_once_and_one_span_per_duplicate():
    passage = text(random_words(1, 400))
    batches = [
        pa.record_batch({"doc_id": [n, n + 1], "text": [passage] * 2})
        for n in (0, 2, 4)
    ]
    emitted = pa.Table.from_batches(
        repeated_passages._compute_digests(31, batches)
    ).to_pylist()
    assert {row["doc_id"] for row in emitted if row["digest_tail"] is not None} == {0}
    duplicates = [
        (row["doc_id"], row["span"]) for row in emitted if row["digest_tail"] is None
    ]
    assert duplicates == [(n, len(passage.encode())) for n in range(1, 6)]


def test_handles_edge_case_rows(spark):
    long_text = text(random_words(1, 150_000))
    passage = random_words(2, 80)
    repeated = text(passage, passage)
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, repeated),
        (5, repeated),
        (None, repeated),
    ]
    assert rows(remove_repeated_passages(documents(spark, records))) == [
        (1, "", 0, []),
        (2, "", 0, []),
        (3, long_text, 0, []),
        (4, "", len(long_text), [{"start": 0, "end": len(long_text)}]),
        (5, repeated, 0, []),
    ]


def test_handles_empty_input(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
