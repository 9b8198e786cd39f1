"""Score document quality using attention over passages.

A document is a bag of passages. Passage features cover word shape, endings and repetition, which
generalise across languages, plus a hashed bag of words. The network in ``attention`` learns which
passages matter from document-level labels. It is trained on a bounded sample; scoring reads every
passage of every document and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    to_list_array,
    distinct,
    hash_strings,
    to_object_array,
    offsets,
    indices_within_groups,
    iter_text_slices,
    split_words,
)
from lendlake.llm.attention import Bags, Weights, fit, forward
from lendlake.llm.corpus import to_valid_text

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_PASSAGES = 24
MIN_SCORE = 0.3

_CASE_PREDICATES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
_MAX_WORD_LENGTH = 15
_TRAILING_PUNCTUATION = string.punctuation
_WORD_BUCKETS = 32
# Cardinality of each property returned by ``_extract_word_properties``.
_PROPERTY_SIZES = (
    1 << len(_CASE_PREDICATES),
    _MAX_WORD_LENGTH + 1,
    len(_TRAILING_PUNCTUATION) + 3,
    _WORD_BUCKETS,
)
_NUM_FEATURES = sum(_PROPERTY_SIZES) + 4


@dataclass(frozen=True)
class QualityModel:
    """A trained network whose few thousand parameters are serialised with each task."""

    weights: Weights

    def assess(self, text: Column) -> Column:
        """Return the ``score`` and per-passage ``attention`` weights for a non-null text column."""
        weights = self.weights

        def assess_slice(texts: pa.Array) -> pa.Array:
            bags = encode_passages(texts)
            result = forward(weights, bags)
            fields = [
                pa.array(result.probability),
                to_list_array(result.attention[:, 0], bags.sizes),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "attention"])

        @F.arrow_udf("score double, attention array<double>")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    assess_slice(texts[text_slice])
                    for text_slice in iter_text_slices(texts)
                ]
            )

        return assess(text)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from text, excluding held-out documents.

    Samples up to ``max_documents`` by id hash, and up to ``max_passages`` evenly spaced passages
    from each. Labels other than 0 and 1, null ids, and ids with conflicting labels are ignored.
    Duplicate ids count once, using the lexicographically greatest text. If no training data
    remains, every score is 0.5.
    """
    training_labels = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out())
    sampled_labels = (
        training_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def sample_passage_features(texts: pa.Array) -> pa.Array:
        instances, bag_sizes = encode_passages(texts)
        sample_sizes = np.minimum(bag_sizes, max_passages)
        passage_indices = (
            indices_within_groups(sample_sizes)
            * np.repeat(bag_sizes, sample_sizes)
            // np.repeat(sample_sizes, sample_sizes)
        )
        row_indices = np.repeat(offsets(bag_sizes)[:-1], sample_sizes) + passage_indices
        return to_list_array(
            instances[row_indices].ravel(), sample_sizes * _NUM_FEATURES
        )

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sample_passage_features(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    labelled_docs = docs.select("doc_id", to_valid_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = texts.select(
        "doc_id", "label", extract_features("text").alias("bag")
    ).toArrow()
    sample = sample.sort_by("doc_id")
    instances = pc.list_flatten(sample["bag"]).to_numpy().reshape(-1, _NUM_FEATURES)
    bag_sizes = pc.list_value_length(sample["bag"]).to_numpy() // _NUM_FEATURES
    return QualityModel(fit(Bags(instances, bag_sizes), sample["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and per-passage ``attention`` for each row.

    The full text is the only model input. A null, empty or blank text counts as one empty passage.
    Rows are independent, so duplicate rows and null ids are preserved, and identical texts get the
    same score. Other columns are ignored; empty input returns no rows.
    """
    return docs.select("doc_id", model.assess(to_valid_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return docs.filter(model.assess(to_valid_text())["score"] >= min_score)


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and featurise them."""
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    doc_indices = words.owners
    num_passages = bag_sizes.sum()
    local_passage_ids = (
        indices_within_groups(words.counts)
        * bag_sizes[doc_indices]
        // words.counts[doc_indices]
    )
    passage_ids = offsets(bag_sizes)[doc_indices] + local_passage_ids
    word_counts = np.bincount(passage_ids, minlength=num_passages)

    feature_counts = [
        np.bincount(
            passage_ids * size + values[words.codes], minlength=num_passages * size
        ).reshape(-1, size)
        for values, size in zip(
            _extract_word_properties(words.vocabulary), _PROPERTY_SIZES
        )
    ]
    is_adjacent_repeat = (np.diff(words.codes) == 0) & (np.diff(passage_ids) == 0)
    feature_counts.append(
        np.bincount(passage_ids[1:][is_adjacent_repeat], minlength=num_passages)
    )
    distinct_counts = np.bincount(
        distinct(passage_ids << 32 | words.codes) >> 32, minlength=num_passages
    )
    feature_counts.append(word_counts - distinct_counts)

    frequencies = np.column_stack(feature_counts) / np.maximum(word_counts, 1)[:, None]
    scaled_lengths = np.log1p(word_counts) / np.log1p(PASSAGE_WORDS)
    features = np.column_stack([np.sqrt(frequencies), scaled_lengths, word_counts == 0])
    return Bags(features.astype(np.float32), bag_sizes)


def _extract_word_properties(vocabulary: pa.Array) -> list[np.ndarray]:
    """Encode each word's case, length, last-character class and hash bucket as small integers."""
    case_flags = sum(
        to_object_array(predicate(vocabulary)) << bit
        for bit, predicate in enumerate(_CASE_PREDICATES)
    )
    length = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _MAX_WORD_LENGTH)
    last_char = pc.utf8_slice_codeunits(vocabulary, -1)
    punct_class = (
        pc.index_in(last_char, pa.array(list(_TRAILING_PUNCTUATION), last_char.type))
        .fill_null(-1)
        .to_numpy()
    )
    fallback_class = (
        len(_TRAILING_PUNCTUATION)
        + to_object_array(pc.utf8_is_alpha(last_char))
        + 2 * to_object_array(pc.utf8_is_decimal(last_char))
    )
    bucket = (hash_strings(vocabulary) % _WORD_BUCKETS).astype(np.int64)
    return [
        case_flags,
        length,
        np.where(punct_class < 0, fallback_class, punct_class),
        bucket,
    ]
