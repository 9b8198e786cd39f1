"""Training for the classifier that labels page blocks as content or boilerplate.

Pages with ground-truth main text are the best training data, but a crawl also provides weak labels:
a page that marks its article with semantic tags or class names can be labelled from that markup.
Each page is also included with the markup stripped, so that the classifier generalizes to pages
that have none.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.block_features import extract_block_features
from lendlake.llm.corpus import to_valid_text
from lendlake.llm.html_blocks import SEMANTIC_ATTRIBUTES, SEMANTIC_TAGS, read_blocks
from lendlake.llm.main_text import WEIGHTS, extract_content_blocks
from lendlake.session import shuffle_partitions

MAX_TRAINING_PAGES = 256
MAX_TRAINING_BLOCKS = 128
# Precision of each weight's Gaussian prior, relative to the loss averaged over pages and blocks.
PRIOR_STRENGTH = 0.02
_RARE_FEATURE_THRESHOLD = 0.05
_CONVERGENCE_TOLERANCE = 1e-4

_SEMANTIC_TAG_PATTERN = re.compile(
    rf"(</?)(?:{'|'.join(sorted(SEMANTIC_TAGS))})(?=[\s/>])", re.IGNORECASE
)
_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    rf"(?<=\s)(?={'=|'.join(SEMANTIC_ATTRIBUTES)}=)", re.IGNORECASE
)
_START_TAG_PATTERN = re.compile("<[a-zA-Z][^<>]*")


def fit_weights(
    pages: DataFrame,
    truth: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    prior_strength: float = PRIOR_STRENGTH,
) -> dict[str, float]:
    """Fit logistic regression weights for ``extract_main_text``, using ``WEIGHTS`` as the prior.

    ``truth`` names a column with each page's ground-truth main text, one block per line. If it is
    omitted or its value is null, a page is used only if its markup identifies the content. Up to
    ``max_pages`` distinct pages are sampled by hash, with at most ``max_blocks`` evenly spaced
    blocks from each variant of a page (original and stripped).

    Null and empty pages yield no examples, and duplicates count once. Other columns are ignored.
    If there are no training examples, as with an empty table, the prior weights are returned.
    """
    truth_col = (F.col(truth) if truth else F.lit(None)).cast("string").alias("truth")
    training_pages = pages.select(to_valid_text("html"), truth_col)
    sample_hash = F.xxhash64("html", "truth")
    # Downsample during the scan; otherwise every partition would contribute a full-size sample.
    candidates = training_pages.filter(
        F.pmod(sample_hash, max(pages.count(), 1)) < 2 * max_pages
    ).distinct()
    sample = candidates.orderBy(sample_hash).limit(max_pages)

    @F.arrow_udf("array<double>")
    def featurize(htmls: pa.Array, truths: pa.Array) -> pa.Array:
        pairs = zip(htmls.to_pylist(), truths.to_pylist())
        page_examples = [
            np.ravel(list(_build_training_examples(*pair, max_blocks)))
            for pair in pairs
        ]
        return pa.array(page_examples, pa.list_(pa.float64()))

    num_partitions = max(
        min(shuffle_partitions(pages.sparkSession), max_pages // 32), 1
    )
    featurized = sample.repartition(num_partitions, sample_hash).select(
        sample_hash, featurize("html", "truth")
    )
    table = featurized.toDF("draw", "lessons").toArrow().sort_by("draw")
    examples = (
        pc.list_flatten(table["lessons"]).to_numpy().reshape(-1, len(WEIGHTS) + 2)
    )
    prior = np.array(list(WEIGHTS.values()))
    return dict(
        zip(WEIGHTS, _fit_logistic_regression(examples, prior, prior_strength).tolist())
    )


def strip_semantic_markup(html: str) -> str:
    """Replace semantic tags with ``div`` and prefix class, id and role attributes with ``data-``."""
    stripped_html = _SEMANTIC_TAG_PATTERN.sub(r"\1div", html)
    return _START_TAG_PATTERN.sub(
        lambda tag: _SEMANTIC_ATTRIBUTE_PATTERN.sub("data-", tag[0]), stripped_html
    )


def _build_training_examples(
    html: str, truth: str | None, max_blocks: int
) -> Iterator[list[float]]:
    """Yield each sampled block's label, weight and features, with and without semantic markup."""
    if truth is None and not any(
        block.element.in_content for block in read_blocks(html)
    ):
        return
    content = set(extract_content_blocks(html) if truth is None else truth.split("\n"))
    for blocks in map(read_blocks, (html, strip_semantic_markup(html))):
        sampled_blocks = list(zip(blocks, extract_block_features(blocks)))[
            :: len(blocks) // max_blocks + 1
        ]
        for block, features in sampled_blocks:
            yield [
                block.text in content,
                1 / len(sampled_blocks),
                *(features[name] for name in WEIGHTS),
            ]


def _fit_logistic_regression(
    examples: np.ndarray, prior: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Estimate the MAP weights using Newton steps with a Hessian bound that ensures convergence.

    Boilerplate features that rarely occur on content cannot be estimated reliably from the sample.
    Their weights are lowered by the amount the fit raised the log-odds of typical content, so that
    they still outweigh the content features as they did under the prior.
    """
    labels = examples[:, 0]
    sample_weights = examples[:, 1]
    features = examples[:, 2:]
    weighted_features = features.T * sample_weights / max(sample_weights.sum(), 1)
    inverse_hessian_bound = np.linalg.inv(
        weighted_features @ features / 4 + prior_strength * np.eye(len(prior))
    )
    weights, step = prior, np.inf
    while np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        step = inverse_hessian_bound @ (
            weighted_features @ errors + prior_strength * (weights - prior)
        )
        weights = weights - step
    mean_content_features = features.T @ labels / max(labels.sum(), 1)
    is_boilerplate_feature = (prior < 0) & (
        mean_content_features < _RARE_FEATURE_THRESHOLD
    )
    return weights - is_boilerplate_feature * max(
        mean_content_features @ (weights - prior), 0
    )
