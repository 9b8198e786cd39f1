"""Extract the main text of a web page using a minimum cut.

A linear classifier scores each text block with its log-odds of being content, which is the cost of
mislabelling it. Blocks that are adjacent or close in the DOM add a pairwise penalty if their labels
differ. The minimum-cost labelling keeps a short line in an article and drops a long one in a menu,
which a per-block threshold cannot do. Pages are independent, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.block_features import extract_block_features
from lendlake.llm.corpus import to_valid_text
from lendlake.llm.html_blocks import Block, Element, read_blocks
from lendlake.llm.min_cut import find_min_cut_labels

# Log-odds weight of each feature from ``extract_block_features``; also initialises ``fit_weights``.
WEIGHTS = {
    "bias": -2.5,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "is_paragraph": 0.7,
    "is_heading": 1.2,
    "is_title": 1.8,
    "link_share": -5.0,
    "is_notice": -3.5,
    "is_furniture": -14.0,
    "follows_article": -10.0,
    "in_content": 1.0,
    "in_body": 2.0,
    "outside_body": -6.0,
}
_NEIGHBOUR_COST = 0.3
# Label disagreement penalties for two blocks that share an element, a parent or a grandparent.
_SHARED_ANCESTOR_COSTS = (0.5, 1.0, 0.2)
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, with one block per line.

    The full ``html`` is parsed regardless of length or depth. If it is null or has no content, the
    text is empty. A block is dropped when both labels cost the same. Rows are independent, so
    duplicate rows and null ids or URLs are preserved. Other columns are ignored; empty input
    returns no rows.
    """
    return pages.select(
        "page_id", "url", main_text(to_valid_text("html"), weights).alias("text")
    )


def main_text(html: Column, weights: Mapping[str, float] = WEIGHTS) -> Column:
    """Extract the main text from a non-null HTML column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            "\n".join(extract_content_blocks(page.as_py(), weights)) for page in pages
        )
        return pa.array(texts, pa.string())

    return extract(html)


def extract_content_blocks(
    html: str, weights: Mapping[str, float] = WEIGHTS
) -> list[str]:
    """Return the text of each block that the page's minimum cut labels as content."""
    blocks = read_blocks(html)
    log_odds = (
        sum(weights[name] * value for name, value in features.items())
        for features in extract_block_features(blocks)
    )
    edges = ((a, b, _to_capacity(cost)) for a, b, cost in _smoothness(blocks))
    labels = find_min_cut_labels([_to_capacity(value) for value in log_odds], edges)
    return [block.text for block, is_content in zip(blocks, labels) if is_content]


def _smoothness(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to its predecessor and the last block at each nearby ancestor."""
    for prev_index, index in pairwise(range(len(blocks))):
        yield prev_index, index, _NEIGHBOUR_COST
    last_index_by_ancestor: dict[tuple[Element, int], int] = {}
    for index, block in enumerate(blocks):
        ancestor = block.element
        for height, cost in enumerate(_SHARED_ANCESTOR_COSTS):
            if (ancestor, height) in last_index_by_ancestor:
                yield last_index_by_ancestor[ancestor, height], index, cost
            last_index_by_ancestor[ancestor, height] = index
            if not (ancestor := ancestor.parent):
                break


def _to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_SCALE)
