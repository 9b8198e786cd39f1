"""Tests for PII detection and redaction. All addresses, numbers and names here are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

from lendlake.llm import jobs
from lendlake.llm.identifiers import PII_TYPES, find_identifiers
from lendlake.llm.sanitisation import sanitise
from tests.llm.corpora import documents, random_words, text
from tests.support import in_order, load, rows


def reference_regex_spans(content: str) -> list[tuple]:
    def get_digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        terms = (
            n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(reversed(digits))
        )
        return sum(terms) % 10 == 0

    detectors = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    )
    spans = sorted(
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, content)
        if is_valid(match[0])
    )
    return [(PII_TYPES[type_index], start, end) for start, type_index, end in spans]


def test_linear_time_patterns_match_reference_regexes():
    rng, type_counts = random.Random(0), Counter()
    parts = [
        *"a_@@..+- (é٣",
        "a@b.c",
        "1",
        "0",
        "007",
        "255",
        "256",
        "1.2.",
        "4111",
        "+49",
        "8",
    ]
    for _ in range(20_000):
        sample = "".join(rng.choices(parts[rng.choice([0, 8]) :], k=rng.randint(0, 25)))
        actual = [identifier[:3] for identifier in find_identifiers(sample)]
        assert actual == reference_regex_spans(sample)
        type_counts.update(pii_type for pii_type, _, _ in actual)
    assert all(type_counts[pii_type] > 20 for pii_type in PII_TYPES)


def test_reports_every_identifier_in_sample_corpus(spark, sample_dir):
    reported = {
        row[0]: row[1:] for row in rows(jobs.personal_data_spans(spark, sample_dir))
    }
    for doc_id, content, *_ in load(sample_dir, "documents"):
        expected = reference_regex_spans(content)
        serialised = [":".join(map(str, span)) for span in expected]
        *counts, digest, spans = reported.pop(doc_id)
        assert counts == [
            sum(span[0] == pii_type for span in expected) for pii_type in PII_TYPES
        ]
        assert digest == sha256(",".join(serialised).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(PII_TYPES)
        ] == serialised
        assert expected or not spans
    assert not reported


def test_generalises_or_removes_quasi_identifiers_and_keeps_common_terms(spark):
    pii_text = "«Zyxwell», the harpsichordist of the town: write to Zed@Example.org"
    clean_docs = [(n, f"write to the harbour of the town {n}") for n in range(3, 200)]
    low_support_doc = (200, "Quillon wrote to q@example.org")
    result = rows(
        sanitise(
            documents(spark, [*enumerate([pii_text] * 3), *clean_docs, low_support_doc])
        )
    )
    assert result[0][1] == "«[REMOVED]», the har* of the town: write to [EMAIL]"
    assert [tuple(span.values()) for span in result[0][2]] == [
        ("removed", 1, 8),
        ("generalised", 15, 29),
        ("email", 52, 67),
    ]
    assert result[3:200] == [(n, content, []) for n, content in clean_docs]
    assert result[200][1] == "Quillon wrote to [EMAIL]"


def test_sanitised_terms_match_brute_force_pmi(cluster):
    rng = random.Random(0)
    vocabulary = random_words(0, 120)
    emails = [f"user{n}@example.org" for n in range(12)]
    corpus = []
    for _ in range(400):
        user_ids = rng.sample(range(12), rng.choice([0, 0, 1, 2])) + [0] * rng.randint(
            0, 1
        )
        correlated = [
            vocabulary[n * 3 + k]
            for n in user_ids
            for k in range(3)
            if rng.random() < 0.8
        ]
        corpus.append(
            {*correlated, *rng.choices(vocabulary, k=6), *(emails[n] for n in user_ids)}
        )
    doc_freq = Counter(word for words in corpus for word in words)
    pair_freq = Counter(
        (a, b) for words in corpus for a in words if "@" in a for b in words
    )

    def discloses(term: str, entity: str) -> bool:
        information_content = math.log(len(corpus) / doc_freq[entity])
        pmi = math.log(
            len(corpus) * pair_freq[entity, term] / (doc_freq[entity] * doc_freq[term])
        )
        return pair_freq[entity, term] >= 4 and pmi > 0.7 * information_content

    records = [(n, text(sorted(words))) for n, words in enumerate(corpus)]
    result = rows(
        sanitise(documents(cluster, records), max_disclosure=0.7, min_support=4)
    )
    sanitised_terms = [
        {
            content[span["start"] : span["end"]]
            for span in spans
            if span["kind"] != "email"
        }
        for (_, content), (_, _, spans) in zip(records, result)
    ]
    assert any(sanitised_terms) and sanitised_terms == [
        {
            t
            for t in words
            if "@" not in t and any(discloses(t, e) for e in words if "@" in e)
        }
        for words in corpus
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"@ {'a' * 300_000} {'7' * 300_000} {text(random_words(1, 50_000))}"
    records = [(1, None), (2, ""), (3, f"{long_text} 10.0.0.1"), (4, "+4222222222222")]
    records += [(None, "a@b.co"), (5, "at 10.0.0.2"), (5, "at 10.0.0.2"), (5, "other")]
    result_df = sanitise(documents(spark, records))
    assert rows(result_df.drop("spans")) == [
        (None, "[EMAIL]"),
        (1, ""),
        (2, ""),
        (3, f"{long_text} [IP]"),
        (4, "[PHONE]"),
        # The duplicate rows count as two documents, and "at" occurs only alongside this IP.
        (5, "[REMOVED] [IP]"),
        (5, "[REMOVED] [IP]"),
        (5, "other"),
    ]
    assert in_order(result_df.filter("doc_id = 4").select("spans.kind")) == [
        (["phone", "card"],)
    ]


def test_handles_empty_input(spark):
    assert rows(sanitise(documents(spark, []))) == []
