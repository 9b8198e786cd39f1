"""Allow or block pages by URL, applying a small rule set and then a blocklist of any size.

A Bloom filter built from the blocklist rules out most pages map-side. Only candidate matches are
joined to the blocklist itself, which removes the false positives.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as ``block example.org/private/``."""
        if not (match := re.fullmatch(rf"({ALLOW}|{BLOCK}) ([^/\s]+)(/\S*)?", line)):
            raise ValueError(f"not a rule: {line!r}")
        return cls(match[1], match[2].lower(), match[3] or "")


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each row.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a page is blocked when ``blocklist`` has a ``url`` with the same ``canonical_url``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Such URLs and
    duplicates are ignored in the blocklist. URLs are compared without truncation. Duplicate pages
    and null ids are preserved. Other columns are ignored. An empty blocklist blocks nothing.
    """
    blocked_urls = (
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(blocked_urls)
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    with_rules = parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id", "host", "path", "fit.*", canonical_url(url).alias("canonical")
    )
    probed = BlockedBloomFilter.of(blocked_urls, max_blocks).probe(
        with_rules, "canonical", "is_possible"
    )

    needs_lookup = F.col("is_possible") & F.col("rule").isNull()
    lookup = blocked_urls.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    checked = lookup_join(
        materialize(probed.filter(needs_lookup)), lookup, "canonical", "left"
    )
    verdict = F.coalesce("verdict", F.when(F.col("is_listed"), BLOCK).otherwise(ALLOW))
    combined = checked.unionByName(
        probed.filter(~needs_lookup), allowMissingColumns=True
    )
    return combined.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``; lowercase A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?$", "")
    path = F.rtrim(_extract_url_part(url, 2), F.lit("/"))
    parameters = F.filter(
        F.split(F.ltrim(_extract_url_part(url, 3), F.lit("?")), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        extract_host(url) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    by_precedence = sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule))
    for verdict, host, path in by_precedence:
        matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        match = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        best = F.when(matches_host & F.col("path").startswith(path), match).otherwise(
            best
        )
    return best
