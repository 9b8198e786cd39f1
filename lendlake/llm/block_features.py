"""Text and layout feature extraction for the blocks of an HTML page."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from lendlake.llm.html_blocks import Block, Element

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PARAGRAPH_TAGS = ("p", "blockquote", "pre")
# Phrases that identify notices, adverts and the headings that follow an article.
_NOTICE_PATTERN = re.compile(
    r"©|\b(rights reserved|uses? cookies|privacy policy|terms of|newsletter|subscribe|sign up"
    r"|advertisement|sponsored)\b"
)
_ARTICLE_END_PATTERN = re.compile(
    r"\W*\d*\W*((reader )?comments?|commentaires|comentarios|kommentare|replies|responses"
    r"|leave a (comment|reply)|related (articles|posts|stories))\W*\d*\W*"
)
_LONGEST_NOTICE, _LONGEST_CLOSING = 200, 30


def extract_block_features(blocks: list[Block]) -> Iterator[dict[str, float]]:
    """Yield the classifier's input features for each block."""
    layout, follows_article = _Layout(blocks), False
    for index, block in enumerate(blocks):
        text, element = block.text, block.element
        in_body = layout.body is not None and _contains_block(layout.body, index)
        if (
            element.tag in _HEADING_TAGS
            and len(text) <= _LONGEST_CLOSING
            and layout.has_begun(index)
        ):
            follows_article |= (
                bool(_ARTICLE_END_PATTERN.fullmatch(text.lower()))
                and not layout.is_furniture[index]
            )
        # Estimate the word count from the text length for scripts that do not use spaces.
        word_count = max(text.count(" ") + 1, len(text) / 12)
        yield {
            "bias": 1,
            "log_words": math.log(min(word_count, 100)),
            "ends_sentence": text.rstrip("\"'”’»)").endswith((".", "!", "?", "。")),
            "is_paragraph": element.tag in _PARAGRAPH_TAGS,
            "is_heading": element.tag in _HEADING_TAGS,
            "is_title": index == layout.title,
            "link_share": block.link_share,
            "is_notice": len(text) <= _LONGEST_NOTICE
            and bool(_NOTICE_PATTERN.search(text.lower())),
            "is_furniture": layout.is_furniture[index],
            "follows_article": follows_article,
            "in_content": element.in_content,
            "in_body": in_body,
            "outside_body": layout.body is not None
            and not in_body
            and index != layout.title,
        }


class _Layout:
    """Page layout: the index of the ``title`` block and the article's ``body`` element."""

    def __init__(self, blocks: list[Block]):
        self._blocks = blocks
        non_link_lengths = [
            len(block.text) * (1 - block.link_share) for block in blocks
        ]
        title_indices = [
            index for index, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        self._before = list(accumulate(non_link_lengths, initial=0))
        self.is_furniture = [
            self._is_furniture(block.furniture, title_indices[-1:]) for block in blocks
        ]

        self._prose = [
            0 if is_boilerplate else length
            for length, is_boilerplate in zip(non_link_lengths, self.is_furniture)
        ]
        self._before = list(accumulate(self._prose, initial=0))
        title_indices = [
            index for index in title_indices if not self.is_furniture[index]
        ]
        self.title = max(
            title_indices,
            key=lambda index: blocks[index].element.in_content,
            default=None,
        )
        self.body = self._around_title() or self._densest()

    def has_begun(self, index: int) -> bool:
        """Return whether the article starts before the block at ``index``."""
        return index > max(self.title or 0, self.body.start if self.body else 0)

    def _is_furniture(
        self, candidate: Element | None, title_indices: list[int]
    ) -> bool:
        """Check for boilerplate, excluding wrappers (e.g. forms) with the title and most text."""
        if candidate is None:
            return False
        return not (
            any(_contains_block(candidate, index) for index in title_indices)
            and self._share(candidate) > 0.8
        )

    def _around_title(self) -> Element | None:
        """Find the body from the title's nearest ancestor that is an article or has enough text."""
        element = None if self.title is None else self._blocks[self.title].element
        while not _is_page_root(element):
            extends_past_title = min(element.stop, len(self._blocks)) > self.title + 1
            if (
                element.tag == "article"
                or extends_past_title
                and self._share(element) >= 0.25
            ):
                return self._as_body(element)
            element = element.parent
        return None

    def _densest(self) -> Element | None:
        """Find the body by scoring each element's own paragraph text plus half its children's."""
        scores = Counter()
        for block, length in zip(self._blocks, self._prose):
            is_leaf = block.element.tag in _PARAGRAPH_TAGS + _HEADING_TAGS
            container = block.element.parent if is_leaf else block.element
            for element, weight in ((container, 1), (container.parent, 0.5)):
                if length and element:
                    scores[element] += length * weight
        best = max(
            scores,
            key=lambda element: (element.in_content, scores[element]),
            default=None,
        )
        if best and best.tag == "section":
            best = best.parent
        return None if _is_page_root(best) else self._as_body(best)

    def _as_body(self, element: Element) -> Element | None:
        """Return the enclosing article if any, else ``element``, or None for a page wrapper."""
        article = element
        while article and article.tag != "article":
            article = article.parent
        return article or (
            element if element.in_content or self._share(element) < 1 else None
        )

    def _share(self, element: Element) -> float:
        text_length = (
            self._before[min(element.stop, len(self._blocks))]
            - self._before[element.start]
        )
        return text_length / (self._before[-1] or 1)


def _contains_block(element: Element, index: int) -> bool:
    return element.start <= index < element.stop


def _is_page_root(element: Element | None) -> bool:
    return element is None or element.tag in ("", "html", "body")
