"""Tests for main text extraction from HTML. The pages defined here are synthetic."""

import html
import random
import re
from itertools import combinations, product

import pytest

from lendlake.llm import jobs, main_text
from lendlake.llm.block_training import fit_weights, strip_semantic_markup
from lendlake.llm.corpus import read_corpus
from lendlake.llm.main_text import WEIGHTS, extract_content_blocks, extract_main_text
from lendlake.llm.min_cut import find_min_cut_labels
from tests.llm.corpora import random_words, text, with_clashing_columns
from tests.support import make_df, load, rows

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower town stood in water up to its sills."
SECOND_PARAGRAPH = (
    "Nobody was hurt, though the library lost most of what it had kept in its cellar."
)
USER_COMMENT = (
    "I was there that morning and I can tell you that it was much worse than this says."
)
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "Sport")
)


@pytest.fixture(scope="module")
def sample_weights(spark, sample_dir) -> dict[str, float]:
    """Fit weights on the sample pages with even IDs."""
    return fit_weights(
        read_corpus(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        scores = [rng.randint(-9, 9) for _ in range(rng.randint(0, 8))]
        pairs = combinations(range(len(scores)), 2)
        edges = [(a, b, rng.randint(0, 6)) for a, b in pairs if rng.random() < 0.4]

        def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
            unary_cost = sum(
                abs(s) for s, label in zip(scores, labels) if (s > 0) != label
            )
            return unary_cost + sum(
                w for a, b, w in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product([False, True], repeat=len(scores)), key=compute_cost)
        assert find_min_cut_labels(scores, edges) == list(expected)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_id: int, url: str, page: str) -> tuple:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        content = "\n".join(filter(None, lines))
        return page_id, url, content, len(content)

    expected = [extract_article(*row) for row in load(sample_dir, "pages")]
    assert rows(jobs.html_extraction(spark, sample_dir)) == rows(expected)


@pytest.mark.parametrize(
    "page",
    [
        f"""<head><title>Flood</title><script>s = "<p>{USER_COMMENT}</p>"</script></head>
        <body class="has-sidebar"><header><h1>The Courier</h1><nav><ul>{MENU}</ul></nav></header>
        <div id="cookieNotice"><p>{USER_COMMENT}</p></div>
        <main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{USER_COMMENT}</div>
        <p hidden>{USER_COMMENT}<p>{SECOND_PARAGRAPH}<footer>Filed under weather.</footer></article>
        <section id="comments"><article><p>{USER_COMMENT}</p></article></section></main>
        <aside><p>{USER_COMMENT}</p></aside>
        <form><label>{USER_COMMENT}</label><button>Send</button></form>""",
        f"""<div class="menu"><ul>{MENU}</ul></div><div class="post-content"><h1>Flood</h1>
        {FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div><div class="comment"><p>{USER_COMMENT}</p></div>""",
        f"""<table><tr><td><ul>{MENU}</ul><td><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <tr><td>&copy; 2020 The Courier. All rights reserved.</table>""",
        f"""<div class=a><div class=b><p>{USER_COMMENT}</div><div class=c><ul>{MENU}</ul></div>
        <div class=d><h1>Flood</h1><div class=e><p>{FIRST_PARAGRAPH}</div><div class=e><p>{SECOND_PARAGRAPH}</div></div>
        <div class=f>{f"<div class=g><b>Sam</b><p>{USER_COMMENT}</div>" * 4}</div></div>""",
        f"""<form><p>We use cookies to count our readers.<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <h2>2 Comments</h2><p>{USER_COMMENT}<p>{USER_COMMENT}</form>""",
    ],
    ids=[
        "semantic tags",
        "class names",
        "table",
        "meaningless names",
        "flat within a form",
    ],
)
def test_removes_boilerplate_across_markup_styles(page, sample_weights):
    assert extract_content_blocks(page) == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    assert extract_content_blocks(page, sample_weights) == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_fitted_weights_generalise_to_held_out_pages_without_semantic_markup(
    sample_dir, sample_weights
):
    pages = [page for page_id, _, page in load(sample_dir, "pages") if page_id % 2]

    def count_exact_matches(weights: dict[str, float]) -> int:
        extracted = (
            extract_content_blocks(strip_semantic_markup(page), weights)
            for page in pages
        )
        return sum(
            blocks == extract_content_blocks(page)
            for blocks, page in zip(extracted, pages)
        )

    assert sample_weights != WEIGHTS
    assert count_exact_matches(sample_weights) >= max(
        count_exact_matches(WEIGHTS), 0.99 * len(pages)
    )


def test_training_on_ground_truth_corrects_prior_weights(spark):
    def make_poem_page(seed: int) -> tuple[str, str]:
        lines = [text(random_words(10 * seed + line, 2)) for line in range(6)]
        return f"<ul>{MENU}</ul>" + "<br>".join(lines), "\n".join(lines)

    train_df = make_df(
        spark, "html string, poem string", [make_poem_page(seed) for seed in range(60)]
    )
    weights = fit_weights(train_df, truth="poem", max_pages=20, prior_strength=0.002)
    page, poem = make_poem_page(60)
    assert extract_content_blocks(page) == []
    assert "\n".join(extract_content_blocks(page, weights)) == poem


def test_edge_case_rows_do_not_affect_fitted_weights(spark):
    def fit_on(*pages: str | None) -> dict[str, float]:
        pages_df = make_df(
            spark, "html string, truth string", [(page, "mine") for page in pages]
        )
        return fit_weights(with_clashing_columns(pages_df))

    page = (
        f"<nav><ul>{MENU}</ul></nav><article>"
        + f"<p>{FIRST_PARAGRAPH}<div>And then</div>" * 5000
    )
    assert fit_on() == fit_on(None, "", f"<p>{FIRST_PARAGRAPH}") == WEIGHTS
    assert fit_on(page) == fit_on(None, page, "", page) != WEIGHTS


def test_strip_semantic_markup_preserves_other_content():
    page = (
        '<NAV id=a>x</NAV><main-menu><p title="b" class="post">the class="post" stays'
    )
    expected = '<div data-id=a>x</div><main-menu><p title="b" data-class="post">the class="post" stays'
    assert strip_semantic_markup(page) == expected


def test_smoothness_keeps_low_scoring_block_between_content_blocks(monkeypatch):
    page = f"<body><p>{FIRST_PARAGRAPH}<p>And then<p>{SECOND_PARAGRAPH}</body>"
    assert extract_content_blocks(page) == [
        FIRST_PARAGRAPH,
        "And then",
        SECOND_PARAGRAPH,
    ]
    monkeypatch.setattr(main_text, "_smoothness", lambda blocks: [])
    assert extract_content_blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_html_entities_are_decoded_once_and_inline_tags_do_not_split_text():
    page = "<article><p> Fish &amp;amp; ch<b>ip</b>s,\n\t<a href=x>caf&eacute;</a>"
    page += " &#x1F41F; 1 < 2 &amp"
    assert extract_content_blocks(page) == ["Fish &amp; chips, café 🐟 1 < 2 &"]


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    tags = "a article b body br div form h1 h2 header li main nav p script section svg td".split()
    parts = [
        fmt.format(tag) for tag in tags for fmt in ("<{}>", "</{}>", "<{} class=post>")
    ]
    parts += [
        FIRST_PARAGRAPH,
        "Comments",
        "<![x",
        "<!--",
        "-->",
        "<",
        "&#xD800;",
        "&#" + "9" * 5000,
        "\0",
    ]
    for _ in range(3000):
        page = "".join(
            rng.choices(parts + [FIRST_PARAGRAPH] * 15, k=rng.randint(0, 40))
        )
        assert all(
            block == block.strip(" ") != "" for block in extract_content_blocks(page)
        )


def test_handles_edge_case_rows(spark):
    page = f"<p>{FIRST_PARAGRAPH}"
    records = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "</p><![x <<a <!-- "),
        (None, "u", page),
    ]
    records += [
        (4, "u", page),
        (4, "u", page),
        (5, "u", f"{page}<p>And then" * 20_000 + page),
    ]
    records += [(6, "u", "<div><b>" * 30_000 + page + "</i>" * 30_000)]
    pages_df = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", records)
    )
    assert rows(extract_main_text(pages_df)) == [
        (None, "u", FIRST_PARAGRAPH),
        (1, None, ""),
        (2, "u", ""),
        (3, "u", ""),
        (4, "u", FIRST_PARAGRAPH),
        (4, "u", FIRST_PARAGRAPH),
        (5, "u", f"{FIRST_PARAGRAPH}\nAnd then\n" * 20_000 + FIRST_PARAGRAPH),
        (6, "u", FIRST_PARAGRAPH),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []
