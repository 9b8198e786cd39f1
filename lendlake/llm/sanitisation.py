"""Mask personal identifiers (PII) and the terms that could be used to re-identify them.

Each identifier is a protected entity. Its information content is -log p(entity), of which a term
discloses PMI(entity, term), with probabilities estimated over all documents (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016). In a document that
mentions the entity, a term above the disclosure threshold is generalised to a prefix, as is done
for postal codes, or removed if the prefix also exceeds the threshold.

Only documents that contain PII are shuffled. The rest only contribute to the term counts.
"""

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import distinct, to_object_array, split_batches, split_words
from lendlake.llm.corpus import to_valid_text
from lendlake.llm.identifiers import PII_PREFILTER_PATTERN, Identifier, find_identifiers
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 2
GENERALISED, REMOVED = "generalised", "removed"

_STEM_LENGTH = 3
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_PUNCTUATION = string.punctuation + "«»„“”‘’…–—¿¡"
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Batches = Iterator[pa.RecordBatch]


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the modified ``spans`` of the original text.

    A span's kind is a PII type, ``GENERALISED`` or ``REMOVED``; spans are code point offsets sorted
    by start. A term is redacted if its disclosure risk for an identifier in the same document
    exceeds ``max_disclosure`` and the two co-occur in at least ``min_support`` documents, since
    fewer co-occurrences are insufficient evidence.

    Null text becomes empty and long text is not truncated. Every row counts as a document,
    including duplicates and rows with a null id. Other columns are ignored; empty input returns no
    rows.
    """
    texts = docs.select("doc_id", to_valid_text())
    # Most texts cannot contain PII, so prefilter to avoid sending them to the Python UDF.
    candidate_text = F.when(
        F.col("text").rlike(PII_PREFILTER_PATTERN), F.col("text")
    ).otherwise("")
    annotated_docs = texts.withColumn(
        "entities", F.arrow_udf(_extract_entities, "array<string>")(candidate_text)
    )
    pii_docs = materialize(
        annotated_docs.filter(F.size("entities") > 0).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    risky_terms = _find_risky_terms(texts, pii_docs, max_disclosure, min_support)
    sanitise_udf = F.arrow_udf(_sanitise_batch, f"text string, spans {_SPANS_TYPE}")
    sanitised_docs = pii_docs.join(risky_terms, "row", "left").select(
        "doc_id", sanitise_udf("text", "terms").alias("result")
    )
    clean_docs = annotated_docs.filter(F.size("entities") == 0).select(
        "doc_id", "text", F.array().cast(_SPANS_TYPE)
    )
    return sanitised_docs.select("doc_id", "result.*").union(clean_docs)


def _find_risky_terms(
    texts: DataFrame, pii_docs: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return the ``terms`` in each ``row`` that exceed ``max_disclosure`` for any entity in it."""
    mentions = _find_entity_mentions(pii_docs, min_support)
    terms = F.explode(F.arrow_udf(_extract_terms, "array<string>")("text")).alias(
        "term"
    )
    cooccurrences = (
        pii_docs.join(mentions, "row", "semi")
        .select("row", terms)
        .join(mentions, "row")
    )
    cooccurrences = materialize(cooccurrences)
    pair_counts = cooccurrences.groupBy("entity", "entity_docs", "term").agg(
        F.count("*").alias("both_docs")
    )

    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, docs long"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("docs").alias("term_docs")
    )
    frequent_pairs = materialize(pair_counts.filter(F.col("both_docs") >= min_support))
    is_risky = _disclosure_risk(texts.count()) > max_disclosure
    risky_pairs = (
        lookup_join(frequent_pairs, doc_frequencies, "term")
        .filter(is_risky)
        .select("entity", "term")
    )
    risky_cooccurrences = lookup_join(
        cooccurrences, materialize(risky_pairs), ["entity", "term"], "semi"
    )
    return risky_cooccurrences.groupBy("row").agg(F.collect_set("term").alias("terms"))


def _disclosure_risk(total_docs: int) -> Column:
    """Return PMI divided by information content, or null if the entity is in every document."""
    information_content = F.log(total_docs / F.col("entity_docs"))
    return F.try_divide(
        F.log(F.col("both_docs") / F.col("term_docs")) + information_content,
        information_content,
    )


def _find_entity_mentions(pii_docs: DataFrame, min_support: int) -> DataFrame:
    """Return ``row``, ``entity`` and ``entity_docs`` for entities that meet ``min_support``.

    Entities that occur in exactly the same documents have identical statistics and share one key.
    This avoids joining a duplicated address directory to its terms once per address.
    """
    mentions = pii_docs.select("row", F.explode("entities").alias("value"))
    entities = mentions.groupBy("value").agg(
        F.bit_xor(F.xxhash64("row")).alias("entity"), F.count("*").alias("entity_docs")
    )
    frequent_entities = materialize(
        entities.filter(F.col("entity_docs") >= min_support)
    )
    return materialize(
        lookup_join(mentions, frequent_entities, "value").drop("value").distinct()
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    def get_entities(text: str) -> list[str]:
        return sorted(
            {
                f"{identifier.kind}:{identifier.value}"
                for identifier in find_identifiers(text)
            }
        )

    return pa.array(
        [get_entities(text) if text else [] for text in to_object_array(texts)],
        pa.list_(pa.string()),
    )


def _normalise_term(word: str) -> str:
    return word.strip(_PUNCTUATION).lower()


def _stem(term: str) -> str:
    """Generalise a term to its prefix. Stems are counted with terms; ``*`` prevents collisions."""
    return f"{term[:_STEM_LENGTH]}*"


def _count_terms(batches: Batches) -> Batches:
    """Yield the document frequency of each term and stem within each batch slice."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        vocabulary = words.vocabulary
        codes = words.codes
        doc_indices = words.owners
        for generalise in (_normalise_term, _stem):
            dict_encoded = pa.array(
                map(generalise, to_object_array(vocabulary)), pa.string()
            ).dictionary_encode()
            vocabulary = dict_encoded.dictionary
            doc_term_pairs = distinct(
                doc_indices << 32 | dict_encoded.indices.to_numpy()[codes]
            )
            doc_indices = doc_term_pairs >> 32
            codes = doc_term_pairs.astype(np.int32)
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "docs": np.bincount(codes, minlength=len(vocabulary)),
                }
            )


def _non_identifier_terms(
    text: str, identifiers: list[Identifier]
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(term, start, end)`` for each term that does not overlap an identifier."""
    is_masked = bytearray(len(text))
    for _, start, end, _ in identifiers:
        is_masked[start:end] = b"\1" * (end - start)
    for word in _WORD_PATTERN.finditer(text):
        start = word.end() - len(word[0].lstrip(_PUNCTUATION))
        end = word.start() + len(word[0].rstrip(_PUNCTUATION))
        if start < end and is_masked.find(1, start, end) < 0:
            yield _normalise_term(word[0]), start, end


def _extract_terms(texts: pa.Array) -> pa.Array:
    def get_terms_and_stems(text: str) -> list[str]:
        terms = {
            term for term, _, _ in _non_identifier_terms(text, find_identifiers(text))
        }
        return sorted(terms | set(map(_stem, terms)))

    return pa.array(
        map(get_terms_and_stems, to_object_array(texts)), pa.list_(pa.string())
    )


def _sanitise_batch(texts: pa.Array, risky: pa.Array) -> pa.Array:
    results = [
        _sanitise_text(text.as_py(), terms.as_py() or ())
        for text, terms in zip(texts, risky)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
    )


def _sanitise_text(
    text: str, risky_terms: Iterable[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the sanitised text and the modified spans. Overlapping identifiers share one mask."""
    identifiers = find_identifiers(text)
    risky_set = set(risky_terms)
    edits = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in identifiers
    ]
    for term, start, end in (
        _non_identifier_terms(text, identifiers) if risky_set else ()
    ):
        if term not in risky_set:
            continue
        if len(term) > _STEM_LENGTH and _stem(term) not in risky_set:
            edits.append((GENERALISED, start, end, _stem(term)))
        else:
            edits.append((REMOVED, start, end, "[REMOVED]"))
    edits.sort(key=lambda edit: edit[1])

    parts, offset = [], 0
    for _, start, end, replacement in edits:
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]), [edit[:3] for edit in edits]
