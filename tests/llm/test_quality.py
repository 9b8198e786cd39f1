from zlib import crc32

import numpy as np
import pytest

from lendlake.llm import attention, jobs
from lendlake.llm.quality import (
    PASSAGE_WORDS,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    documents,
    collect_doc_ids,
    random_words,
    text,
    with_clashing_columns,
)
from tests.support import make_df, load, rows


def labels(spark, records):
    return with_clashing_columns(make_df(spark, "doc_id long, quality int", records))


def make_corrupted_text(seed: int, num_passages: int, corrupt_index: int | None) -> str:
    """Generate synthetic text, deliberately corrupting the passage at `corrupt_index`, if any."""
    words = random_words(seed, num_passages * PASSAGE_WORDS)
    return text(
        f"{w}###" if i // PASSAGE_WORDS == corrupt_index else w
        for i, w in enumerate(words)
    )


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


TRAINING = [
    (n, make_corrupted_text(n, 3 + n % 7, None if n % 2 else n % 3)) for n in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        documents(spark, TRAINING), labels(spark, [(n, n % 2) for n in range(300)])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = attention.Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    targets = np.array([1, 0, 1])
    initial_weights = attention.init_weights(4, 0.5)
    weights = {
        name: rng.normal(0, 0.5, layer.shape) for name, layer in initial_weights.items()
    }

    def loss(overrides: dict) -> float:
        probability = attention.forward(weights | overrides, bags).probability
        return -np.log(np.where(targets, probability, 1 - probability)).mean()

    for name, gradient in attention.compute_gradients(weights, bags, targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = rows(jobs.quality_scores(spark, sample_dir))
    assert [row[0] for row in scored] == sorted(
        row[0] for row in load(sample_dir, "documents")
    )
    for doc_id, held_out, score, predicted in scored:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    true_labels = {doc_id: quality for doc_id, quality, _ in load(sample_dir, "labels")}
    for label in (0, 1):
        correct = [
            row[3] == label
            for row in scored
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(correct) >= 0.8


def test_attention_peaks_on_corrupted_passage(spark, model):
    unseen = [(i, make_corrupted_text(1000 + i, 12, i)) for i in range(12)]
    for i, score, weights in rows(score_quality(documents(spark, unseen), model)):
        assert (
            score < 0.3 and np.argmax(weights) == i and sum(weights) == pytest.approx(1)
        )


def test_held_out_and_invalid_labels_do_not_affect_model(spark, model):
    records = [(n, 1 - n % 2 if is_held_out(n) else n % 2) for n in range(300)]
    records += [(None, 1), (1, 1), (301, None), (302, 7), (303, 0), (303, 1), (999, 0)]
    docs_df = documents(
        spark, [*TRAINING, *TRAINING[:9], (301, "a"), (302, "b"), (303, "c")]
    )
    refit = fit_quality(docs_df, labels(spark, records))
    assert all(
        np.array_equal(refit.weights[name], layer)
        for name, layer in model.weights.items()
    )


def test_handles_edge_case_rows(spark, model):
    clean_text = make_corrupted_text(1, 3, None)
    long_text = make_corrupted_text(2, 2000, 1999)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " "),
            (4, clean_text),
            (4, clean_text),
            (None, clean_text),
        ],
    )
    scores = rows(
        score_quality(docs_df.union(documents(spark, [(5, long_text)])), model)
    )
    assert [row[0] for row in scores] == [None, 1, 2, 3, 4, 4, 5]
    assert [row[1] for row in scores[1:4]] == pytest.approx([scores[1][1]] * 3)
    assert [row[1] for row in scores[4:6]] == pytest.approx([scores[0][1]] * 2)
    assert np.argmax(scores[-1][2]) == 1999

    filtered_df = drop_low_quality(docs_df.filter("length(text) > 1"), model)
    assert filtered_df.columns == docs_df.columns and collect_doc_ids(filtered_df) == [
        None,
        4,
        4,
    ]


def test_score_defaults_to_one_half_without_training_data(spark):
    untrained = fit_quality(documents(spark, []), labels(spark, []))
    assert rows(score_quality(documents(spark, []), untrained)) == []
    assert rows(score_quality(documents(spark, [(1, "any")]), untrained)) == [
        (1, 0.5, [1.0])
    ]
