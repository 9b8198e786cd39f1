"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.bloom import BlockedBloomFilter
from lendlake.llm.url_filter import Rule, classify_urls
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, rows

RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "block com/de/",
)


def pages(spark, records):
    return with_clashing_columns(make_df(spark, "page_id long, url string", records))


def make_blocklist(spark, urls):
    return with_clashing_columns(make_df(spark, "url string", [(url,) for url in urls]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr("string(id) AS id", "id < 10000 AS `on`")
    bloom = BlockedBloomFilter.of(keys.filter("on").select("id"))
    rates = (
        bloom.probe(keys, "id", "passes")
        .groupBy("on")
        .agg(F.avg(F.col("passes").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = rows(rates)
    assert true_positive_rate == 1 and 0 < false_positive_rate < 0.01


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(cluster):
    urls = [f"https://example.net/{n if n % 3 else 0}" for n in range(3000)]
    blocklist = {f"https://example.net/{n}" for n in range(0, 3000, 2)}
    classified = classify_urls(
        pages(cluster, enumerate(urls)),
        make_blocklist(cluster, blocklist),
        max_blocks=1,
    )
    expected = [
        (n, "block" if url in blocklist else "allow") for n, url in enumerate(urls)
    ]
    assert rows(classified.select("page_id", "verdict")) == expected


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "a/" * 200_000
    cases = {
        "HTTP://M.Example.ORG/es/1?x=/y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://listed.org/a": ("listed.org", "/a", "org/", "allow"),
        "http://listed.org?to=ftp://a.com/de/": ("listed.org", "", None, "allow"),
        "http://listed.org": ("listed.org", "", None, "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "https://me@www.Bad.net:443/x/?b=2&utm_source=s&a=1#f": (
            "me@www.bad.net:443",
            "/x/",
            None,
            "block",
        ),
        "https://bad.net/x?a=1": ("bad.net", "/x", None, "allow"),
        f"https://bad.net{long_path}": ("bad.net", long_path, None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://listed.org/a",
        "http://listed.org/",
        "http://bad.net/x?a=1&b=2",
        None,
        "",
    ]
    blocklist += ["http://listed.org/", "example.org/es/", f"http://bad.net{long_path}"]
    records = [*enumerate(cases), *[(None, "http://listed.org")] * 2]
    rules = [Rule.parse(rule) for rule in (*RULES, "allow com/de/")]
    classified = classify_urls(
        pages(spark, records), make_blocklist(spark, blocklist), rules
    )
    assert rows(classified) == rows((page_id, *cases[url]) for page_id, url in records)


def test_empty_tables(spark):
    assert (
        rows(classify_urls(pages(spark, []), make_blocklist(spark, ["http://a.net"])))
        == []
    )
    classified = classify_urls(
        pages(spark, [(1, "http://a.net")]), make_blocklist(spark, [])
    )
    assert rows(classified) == [(1, "a.net", "", None, "allow")]


def test_job_reads_blocklist_from_data_dir(spark, tmp_path):
    urls = ["http://a.org/x", "http://b.net/x", "http://c.net/x"]
    pages(spark, enumerate(urls)).write.parquet(str(tmp_path / "pages.parquet"))
    make_blocklist(spark, urls[:2]).write.parquet(
        str(tmp_path / "url_blocklist.parquet")
    )
    classified = jobs.url_verdicts(spark, str(tmp_path), ", ".join(RULES))
    assert [row[-1] for row in rows(classified)] == ["allow", "block", "allow"]


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="not a rule"):
        Rule.parse("deny example.org/")
