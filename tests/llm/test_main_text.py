import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import main_text as extraction
from spendcast.llm.main_text import (
    LineBlocks,
    extract_main_text,
    extract_page_text,
    surges_and_dives,
)
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE, TWO, THREE = (generate_text(seed, 40) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 8)}</a>" for i in range(6))
    + "</ul>"
)


def test_text_regions_span_from_density_rise_to_next_drop():
    lengths = [9, 0, 0, 0, 4, 3, 2, 60, 40, 0, 0, 5, 0, 0, 0, 30, 0, 0, 0, 90]
    assert list(surges_and_dives(lengths, LineBlocks(window=3, surge=86))) == [
        (4, 12),
        (19, 20),
    ]


def test_text_density_finds_article_without_semantic_markup():
    body = f"<div><h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div>"
    page = f"<div>{MENU}</div><div>Buy now</div>{body}<div>{MENU}</div><div>All rights reserved</div>"
    assert extract_page_text(page) == f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"


def baseline_line_block_extract(page: str, window: int = 3, threshold: int = 86) -> str:
    """Run the standard line-block algorithm on HTML source lines, ignoring semantic tags, classes, IDs and nesting."""
    texts = [re.sub("<[^>]*>", "", line) for line in page.split("\n")]
    lengths = [
        len(re.sub("<a .*?</a>|<[^>]*>| ", "", line)) for line in page.split("\n")
    ]
    window_sums = [
        sum(lengths[start : start + window]) for start in range(len(lengths) + 1)
    ]
    blocks, start = [], 0
    for end in (line for line, total in enumerate(window_sums) if not total):
        if max(window_sums[start : end + 1]) >= threshold:
            blocks += [
                text
                for text, length in zip(texts[start:end], lengths[start:end])
                if length
            ]
        start = end
    return "\n\n".join(blocks)


def unmarked_layout(seed: int) -> str:
    """Generate a page of menus, short notices and article sections in plain divs separated by blank source lines."""
    rng = random.Random(seed)

    def make_boilerplate() -> list[str]:
        links = [
            f"<p><a href='/'>{generate_text(rng.random(), 9)}</a></p>"
            for _ in range(rng.randint(2, 9))
        ]
        return rng.choice(
            [
                links,
                [
                    f"<p>{generate_text(rng.random(), 3)}</p>"
                    for _ in range(rng.randint(2, 5))
                ],
            ]
        )

    def make_section() -> list[str]:
        sizes = [40, *rng.choices([1, 4, 25, 200], k=rng.randint(1, 6))]
        return [
            f"<p>{generate_text(rng.random(), size)}</p>"
            for size in rng.sample(sizes, len(sizes))
        ]

    divs = [
        make()
        for make in (make_boilerplate, make_section, make_boilerplate)
        for _ in range(rng.randint(1, 3))
    ]
    return "\n\n".join("\n".join(["<div>", *div, "</div>"]) for div in divs)


def test_matches_baseline_on_pages_without_semantic_markup():
    for page in map(unmarked_layout, range(300)):
        assert extract_page_text(page) == baseline_line_block_extract(page) != ""


def test_disabling_region_detection_changes_every_result(monkeypatch):
    semantic_page = f"<nav>{MENU}</nav><div class='ad'>Buy</div><article><h1>Title</h1><p>{ONE}</article><footer>End</footer>"
    expected = {
        page: extract_page_text(page)
        for page in (semantic_page, *map(unmarked_layout, range(50)))
    }
    monkeypatch.setattr(
        extraction, "surges_and_dives", lambda lengths, settings: [(0, len(lengths))]
    )
    assert all(extract_page_text(page) != text for page, text in expected.items())


LINKS = "".join(
    f"<p><a href='/{word}'>{word}</a></p>" for word in ("one", "two", "three")
)


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "story, blocks",
    [
        (
            f"<p>{ONE} at <span class='share-price'>42</span> <b class='ad'>today</b>.",
            [f"{ONE} at 42 today."],
        ),
        (
            f"<p>{ONE}<section id='related-work'><h2>Work</h2><p>{TWO}</section>",
            [ONE, "Work", TWO],
        ),
        (
            f"<h1>Title</h1><section id='social-history'><p>{ONE}</section>",
            ["Title", ONE],
        ),
        (
            f"<p>{ONE}<section id='market-share'>Half.</section><div class='share-price'>9</div>",
            [ONE, "Half.", "9"],
        ),
        (
            f"<h1>Title</h1><p>Lead.</p>{LINKS}<p>{ONE}",
            ["Title", "Lead.", "one", "two", "three", ONE],
        ),
        (f"<p>{ONE}</p>{LINKS}<p>End.", [ONE, "one", "two", "three", "End."]),
        (
            f"<header><h1>Title</h1><p>By us</p></header><p>{ONE}",
            ["Title", "By us", ONE],
        ),
        (
            f"<header><h2>Title</h2></header><div><p>{ONE}<p>{TWO}</div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<div class='entry-header'><h1>Title</h1></div><div><p>{ONE}<p>{TWO}</div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<h1 class='page-header'>Title</h1><p>{ONE}<table><tr class='header'><th>Top</table>",
            ["Title", ONE, "Top"],
        ),
        (
            f"<p>{ONE}<section><header><h2>Next</h2></header><p>{TWO}</section>",
            [ONE, "Next", TWO],
        ),
        (f"<p>{ONE}<aside><header><h2>More</h2></header></aside><p>{TWO}", [ONE, TWO]),
    ],
    ids=range(12),
)
def test_preserves_all_article_content(box, story, blocks):
    page = f"<div>{MENU}</div><{box} class='post'>{story}</{box}><div><p>Imprint<p>Contact</div>"
    assert extract_page_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("words", [3, 40, 4000])
@pytest.mark.parametrize(
    "layout",
    [
        "<article class='page'><article class='post'><h1>Title</h1><p>Lead.<p>{story}</article></article>",
        "<article class='page'><h1>Title</h1><article class='post'><p>Lead.<p>{story}</article></article>",
        "<main><h1>Title</h1><p>Lead.</p><article><p>{story}</article></main>",
        "<main><header><h1>Title</h1></header><div><p>Lead.</div><article><p>{story}</article></main>",
        "<div><h1>Title</h1><p>Lead.</p><article><p>{story}</article></div>",
    ],
    ids=["nested", "nested under its title", "main", "main with boxes", "div"],
)
def test_preserves_title_and_lead_for_any_article_length(layout, words):
    body = generate_text(7, words)
    assert (
        extract_page_text(f"<div>{MENU}</div>{layout.format(story=body)}")
        == f"Title\n\nLead.\n\n{body}"
    )


@pytest.mark.parametrize(
    "lead_words, story_words", [(25, 40), (40, 100), (60, 60), (40, 2000)]
)
def test_article_after_long_lead_is_not_classified_as_teaser(lead_words, story_words):
    lead = generate_text(8, lead_words)
    body = generate_text(7, story_words)
    page = f"<main><h1>Title</h1><p>{lead}</p><article><p>{body}</p><p>{ONE}</p></article></main>"
    assert extract_page_text(page) == f"Title\n\n{lead}\n\n{body}\n\n{ONE}"


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "name",
    [
        "id='commentsSection'",
        "class='commentList'",
        "id='header'",
        "class='cookieBanner'",
        "id='cookie-law-info'",
    ],
)
def test_removes_boilerplate_by_class_or_id_even_when_longer_than_article(box, name):
    boilerplate = (
        f"<div {name}><h2>More</h2><p>{generate_text(7, 900)}</p><p>{TWO}</p></div>"
    )
    assert (
        extract_page_text(
            f"{boilerplate}<{box}><h1>Title</h1><p>{ONE}</p></{box}>{boilerplate}"
        )
        == f"Title\n\n{ONE}"
    )


def test_removes_comments_in_plain_divs_even_when_longer_than_article():
    comments = "".join(
        f"<div><p>Reader {i}</p><p>{generate_text(i, 150)}</p></div>" for i in range(30)
    )
    assert (
        extract_page_text(
            f"<article><h1>Title</h1><p>{ONE}</p></article><div>{comments}</div>"
        )
        == f"Title\n\n{ONE}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><header><h1>Site</h1></header><nav>{MENU}</nav><div><p>{ONE}<p>{TWO}</div></div>",
        f"<div><header><h1>Site</h1></header><article><p>{ONE}<p>{TWO}</article></div>",
        f"<div><div id='header'><h1>Site</h1></div><p>{ONE}<p>{TWO}</div>",
        f"<div><h1>Site</h1></div><div>{MENU}</div><div><p>{ONE}<p>{TWO}</div>",
    ],
    ids=["before a menu", "before an article", "named", "unnamed"],
)
def test_site_name_is_not_used_as_article_title(page):
    assert extract_page_text(page) == f"{ONE}\n\n{TWO}"


@pytest.mark.parametrize("words", [600, 20_000])
@pytest.mark.parametrize(
    "outer, inner", [("div", "div"), ("div", "section"), ("body", "section")]
)
def test_preserves_short_sections_next_to_long_section(outer, inner, words):
    long_text = generate_text(7, words)
    advert = f"<div class='ad'><div><p>{THREE}</p></div></div>"
    sections = [("Start", ONE), ("Middle", long_text), ("End", TWO)]
    body = advert.join(
        f"<{inner}><h2>{title}</h2><p>{text}</p></{inner}>" for title, text in sections
    )
    page = f"<div>{MENU}</div><{outer}>{body}</{outer}><div>All rights reserved</div>"
    assert extract_page_text(page) == "\n\n".join(
        block for section in sections for block in section
    )


def test_preserves_short_final_paragraph_after_advert():
    page = f"<div><p>{ONE}</p><div class='ad'><div><div>{THREE}</div></div></div><p>The end.</p></div>"
    assert extract_page_text(page) == f"{ONE}\n\nThe end."


def test_removes_boilerplate_regardless_of_length_or_position():
    page = f"""<html><head><title>{THREE}</title><style>p {{}}</style><script>x = "</p>";</script></head>
    <body class="nav-open"><header>{THREE}</header><div id="cookie-notice"><p>{THREE}</div>
    <div class="page has-sidebar"><article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{THREE}</div>
    <!-- <p>{THREE}</p> --><form><p>{THREE}</p></form><p hidden>{THREE}<p>{TWO}</article>
    <section class="comments"><article><p>{THREE}</p></article></section><aside>{THREE}</aside></div>
    <footer>{THREE}"""
    assert extract_page_text(page) == f"Title\n\n{ONE}\n\n{TWO}"


def test_removes_teasers_and_comments_around_article_element():
    article = f"<article><p>{ONE}</p><article><p>{THREE}</p></article><section><p>{TWO}</p><p>End.</section></article>"
    page = f"<main><div><p>{THREE}</div>{article}<article><p>{THREE[:120]}</article></main>"
    assert extract_page_text(page) == f"{ONE}\n\n{TWO}\n\nEnd."


def test_restricts_to_main_element_only_when_it_contains_largest_text_region():
    assert (
        extract_page_text(f"<div>{ONE}</div><main><p>Short.</main>")
        == f"{ONE}\n\nShort."
    )
    assert (
        extract_page_text(f"<div>{THREE}</div><main><p>{ONE}<p>{TWO}</main>")
        == f"{ONE}\n\n{TWO}"
    )


@pytest.mark.parametrize("teaser", [THREE[:60], THREE[:150]], ids=["short", "surging"])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{story}</main><div class='more'>{card}</div>",
        "{card}<div>{story}</div>",
        "<main>{story}{card}</main>",
    ],
    ids=["main", "div", "inside"],
)
def test_teaser_card_is_not_selected_as_main_content(layout, teaser):
    body = generate_text(7, 800)
    page = layout.format(
        story=f"<h1>Title</h1><p>{body}</p>", card=f"<article><p>{teaser}</p></article>"
    )
    assert extract_page_text(page) == f"Title\n\n{body}"


def test_preserves_main_element_alongside_longer_article():
    assert (
        extract_page_text(f"<main><p>{ONE}</main><article><p>{TWO}<p>{THREE}</article>")
        == f"{ONE}\n\n{TWO}\n\n{THREE}"
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_preserves_semantic_elements_below_density_threshold(tag):
    assert (
        extract_page_text(
            f"<div>All rights reserved by the owner</div><{tag}><p>Short.</{tag}>"
        )
        == "Short."
    )
    verses = [f"Verse {i}" for i in range(100)]
    assert extract_page_text(
        f"<div>{ONE}</div><{tag}>{'<p>'.join(verses)}</{tag}>"
    ) == "\n\n".join(verses)


@pytest.mark.parametrize(
    "layout",
    [
        "<form id='page'><div>{story}</div><div class='ad'>{other}</div></form>",
        "<div class='page sidebar-left'><article>{story}</article><div class='sidebar'>{other}</div></div>",
        "<form><div id='menu-offset'><div>{story}</div><form>{other}</form></div></form>",
        "<article class='post category-social tag-comments'>{story}</article><div>{other}</div>",
        "<nav><a>Home</a><article>{story}</article><footer>{other}</footer>",
    ],
    ids=["form", "layout", "nested", "topics", "unclosed"],
)
def test_finds_article_inside_boilerplate_like_wrapper(layout):
    page = layout.format(
        story=f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>", other=f"<p>{THREE}</p>"
    )
    assert (
        extract_page_text(f"<body><div><a>Skip to content</a></div>{page}</body>")
        == f"Title\n\n{ONE}\n\n{TWO}"
    )


@pytest.mark.parametrize(
    "content, expected", [("", ""), ("<div><p>Short.</p></div>", "Short.")]
)
@pytest.mark.parametrize(
    "furniture",
    [
        "<div class='masthead'><h1>Site</h1></div>",
        f"<header><h1>Site</h1><p>{THREE}</p></header>",
        f"<div class='sidebar'><h2>About</h2><p>{THREE}</p></div>",
        f"<aside><article><p>{THREE}</p></article></aside>",
        f"<section id='comments'><article><p>{THREE}</p></article></section>",
        f"<form hidden><h1>Sign in</h1><p>{THREE}</p></form>",
    ],
    ids=["masthead", "header", "sidebar", "teaser", "comments", "hidden"],
)
def test_does_not_fall_back_to_boilerplate_for_short_or_missing_article(
    furniture, content, expected
):
    assert extract_page_text(furniture + content) == expected


def test_titles_headings_and_code_blocks_are_not_classified_as_boilerplate():
    code_block = "<pre><code>x = 1 <span class='comment'># one</span></code></pre>"
    body = f"<p>{ONE}</p><h2 id='related-work'>Related work</h2><div role='dialog'>Sign up</div>{code_block}"
    page = f"<main><header><h1>Title</h1></header>{body}</main>"
    assert extract_page_text(page) == f"Title\n\n{ONE}\n\nRelated work\n\nx = 1 # one"


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p> a &amp;lt;\n\t b&nbsp;&eacute;&#x1F600; </p>", "a &lt; b é😀"),
        (
            "<P>un<B>closed<BR><p>next<br>line<br> <br>block",
            "unclosed\n\nnext line\n\nblock",
        ),
        ("<p title='a > b'>1 < 2, see <a href=x>this</a>.</p>", "1 < 2, see this."),
        ("<p>cut off <a href='", "cut off"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><article></article><footer>{ONE}</footer>", ""),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "� A"),
    ],
    ids=range(7),
)
def test_handles_markup_entities_and_whitespace(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        '<a x="',
        "<!--",
        "<",
        "</b>",
        "<p><b>a",
        "<li>a ",
        "&#0",
        "<a b  ",
        "<form><h1>a",
    ],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;=\"' a",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<article>",
                "<a>",
                "<br>",
            ]
        )
    )
)
@settings(deadline=None)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_full_text_for_every_row(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(3000)]
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "v", "<p>é😀"),
        (3, "w", "<p>a"),
        (3, "w", "<p>a"),
    ]
    result_df = extract_main_text(
        table(spark, [*rows, (4, "x", "<p>".join(paragraphs))], PAGES_SCHEMA)
    )
    full_text = "\n\n".join(paragraphs)
    expected = [
        (1, "u", "", 0),
        (2, None, "", 0),
        (None, "v", "é😀", 2),
        (3, "w", "a", 1),
        (3, "w", "a", 1),
    ]
    assert [tuple(row) for row in result_df.collect()] == [
        *expected,
        (4, "x", full_text, len(full_text)),
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
