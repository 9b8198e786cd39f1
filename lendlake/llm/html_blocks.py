"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories: void elements, inline elements, and elements ignored because they hold
# no readable text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Elements whose end tag may be omitted before one of these siblings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as content or boilerplate.
_CONTENT_TAGS = {"article", "main"}
_CONTENT_KEYWORDS = set("article content entry main post story".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
SEMANTIC_TAGS = _CONTENT_TAGS | _BOILERPLATE_TAGS
SEMANTIC_ATTRIBUTES = ("class", "id", "role")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with flags derived from its own markup and that of its ancestors.

    ``furniture`` is the nearest element, itself included, marked as boilerplate (menu, advert,
    etc.). The element spans blocks ``start`` to ``stop`` (exclusive), or to the end if unclosed.
    """

    tag: str
    parent: "Element | None" = None
    furniture: "Element | None" = None
    in_content: bool = False
    in_link: bool = False
    is_unseen: bool = False
    start: int = 0
    stop: int = sys.maxsize


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``element`` is its nearest non-inline container.

    ``furniture`` is the block's first boilerplate element, set if most of the text is boilerplate.
    """

    text: str
    element: Element
    link_share: float
    furniture: Element | None


def read_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can raise on "<![" (a comment in browsers) and on overlong numeric references.
    parser.feed(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while _is_implicitly_closed_by(current_tag := self._container().tag, tag):
                self.handle_endtag(current_tag)
            if not self._open[-1].is_unseen:
                self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append(
                _build_element(tag, dict(attrs), self._open[-1], self._container())
            )
            self._open[-1].start = len(self.blocks)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open[-1].is_unseen
        ):
            self._end_block()
        closed_tag = None
        while closed_tag != tag:
            self._open[-1].stop = len(self.blocks)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._runs.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _container(self) -> Element:
        return _get_block_container(self._open[-1])

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        sizes = [(len(data.strip()), element) for data, element in runs]
        if total := sum(size for size, _ in sizes):
            words = "".join(data for data, _ in runs).encode().split()
            link_chars = sum(size for size, element in sizes if element.in_link)
            flagged = [
                (size, element.furniture)
                for size, element in sizes
                if element.furniture
            ]
            boilerplate = (
                flagged[0][1] if 2 * sum(size for size, _ in flagged) > total else None
            )
            text = b" ".join(words).decode()
            container = _get_block_container(runs[0][1])
            self.blocks.append(Block(text, container, link_chars / total, boilerplate))


def _is_implicitly_closed_by(tag: str, next_tag: str) -> bool:
    return (
        next_tag != "br"
        if tag == "p"
        else next_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
    )


def _get_block_container(element: Element) -> Element:
    return element.parent if element.tag in _INLINE_TAGS else element


def _build_element(
    tag: str, attrs: dict, enclosing: Element, container: Element
) -> Element:
    """Build an element nested in ``enclosing``. Its parent is the nearest non-inline ancestor."""
    attr_text = " ".join(attrs.get(name) or "" for name in SEMANTIC_ATTRIBUTES)
    # Classes on the body and the article describe the overall layout, e.g. "has-sidebar".
    is_layout = tag in ("html", "body", "main") or (
        tag == "article" and "comment" not in attr_text
    )
    words = (
        set()
        if is_layout
        else {part.lower() for part in _NAME_PART_PATTERN.findall(attr_text)}
    )
    if not words.isdisjoint(("has", "no", "with")):
        words &= _CONTENT_KEYWORDS

    is_content = tag in _CONTENT_TAGS or not words.isdisjoint(_CONTENT_KEYWORDS)
    boilerplate_markers = (words & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    if enclosing.in_content:
        # A header inside an article holds the article's title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    )
    element = Element(
        tag,
        container,
        in_content=enclosing.in_content or is_content,
        in_link=enclosing.in_link or (tag == "a" and "href" in attrs),
        is_unseen=enclosing.is_unseen or is_hidden or tag in _IGNORED_TAGS,
    )
    if tag != "main":
        element.furniture = element if boilerplate_markers else enclosing.furniture
    return element
