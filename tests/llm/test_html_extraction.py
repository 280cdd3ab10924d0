"""Tests for main-text extraction on synthetic pages with varied layouts and known article text."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.html_extraction import extract_main_text, extract_page_text
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, random_text
from tests.llm.pages import random_page

PAGES_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Site</a></h1><p>{note}</p></header><nav>{menu}</nav><main>
        <article><header><h1>{title}</h1><p class=byline>By Someone</p></header>{first}
        <aside>{note}</aside>{rest}</article><section id=comments>{comments}</section></main>
        <form><p>{note}</p><input name=q></form><footer>{note}</footer>""",
    "named boxes": """<div class="page has-sidebar"><div id=topMenu>{menu}</div>
        <div class=cookie-bar><p>{note}</p></div><div class=post><h2>{title}</h2>
        <div class=entry>{first}<div class="ad slot-1">{note}</div>{rest}</div></div>
        <div class=sidebar><p>{note}</p></div><div class=comments>{comments}</div></div>""",
    "meaningless names": """<div class=xq>{menu}</div><div class=zk>{note}</div>
        <div class=wb><h1>{title}</h1>{first}{rest}{menu}</div><div class=vv>{comments}</div>
        <div class=jj><p>{note}</p></div>""",
    "no names": """<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>More</h3><p>{note}</p></div></div><div>{comments}</div><div>{note}</div>""",
    "table": """<table><tr><td colspan=2>{note}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <tr><td colspan=2>{note}</table>""",
    "one form": """<form id=page><div>{menu}</div><div><h1>{title}</h1><section>{first}</section>
        <section>{rest}</section></div><div id=footer>{note}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)
    blocks = [
        random_text(rng, n) for n in (6, rng.randrange(5, 90), 2, 3, 4, 4, 20, 70)
    ]
    html = "<title>{title} | Site</title>" + LAYOUTS[layout]
    html = html.format(
        title=blocks[0],
        first=f"<p>{blocks[1]}<p><b>{blocks[2]}</p>",
        rest="<h2>{}</h2><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><p>{}</p>".format(
            *blocks[3:]
        ),
        note=random_text(rng, 18),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{random_text(rng, 3)}</a>" for n in range(9))
        + "</ul>",
        comments="".join(
            f"<div><div>Reader {n}</div><p>{random_text(rng, 40)}</p></div>"
            for n in range(8)
        ),
    )
    assert extract_page_text(html) == "\n".join(blocks)


def test_precision_and_recall_on_mixed_style_pages():
    n_correct = n_extracted = n_expected = n_exact_pages = 0
    for html, article_blocks in map(random_page, range(1000, 1400)):
        text = extract_page_text(html)
        extracted = Counter(text.split())
        expected = Counter(" ".join(article_blocks).split())
        n_correct += (extracted & expected).total()
        n_exact_pages += text == "\n".join(article_blocks)
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
    assert n_correct > 0.98 * max(n_extracted, n_expected) and n_exact_pages > 350


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>Fish &amp;\n\t chips&#33; &lt;b&gt; &eacute;&#x41;</p>",
            "Fish & chips! <b> éA",
        ),
        (
            "<p>un<i>broken</i> <a href='a>b'>link</a> and more.</p>",
            "unbroken link and more.",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><P>Yes.',
            "Yes.",
        ),
        ("<p>One.<br>Two.<span hidden>No.</span><button>No.</button>", "One.\nTwo."),
        ("1 < 2, and no markup", "1 < 2, and no markup"),
        ("<nav>Home, news.</nav><article></article><footer>Ours.</footer>", ""),
        (
            "<div class=ad>Buy, buy, buy it now!</div><article><h1>A</h1><p>B</article>",
            "A\nB",
        ),
        (
            "<h1>A</h1><div class='text with-ads'><p>B.</div><div class=ads>No.</div>",
            "A\nB.",
        ),
        ("<div class='post hasComments category-social'><p>Ours.</div>", "Ours."),
        (
            "<form><nav>Home</nav><main><p>Text without a title.</form>",
            "Text without a title.",
        ),
        (
            "<div><p>Ours.</div><div id=comments><article>A reader's long reply.</div>",
            "Ours.",
        ),
        (
            "<div><p>Same.<p>Size.</div><div><p>Also.<p>Ties.</div>",
            "Same.\nSize.\nAlso.\nTies.",
        ),
    ],
)
def test_handles_markup_and_character_references(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> </h1> <li> <td> <tr> <article> <nav> <button>"
            ' <a\thref> </a> <!-- --> <title> </title> < > " = &# word. \n'.split(" ")
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_very_large_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>é."),
        *[(3, "u", "<p>Twice.")] * 2,
    ]
    rows += [(4, "u", "<div>" * 20_000 + "Deep."), (5, "u", "<p>Many words." * 30_000)]
    assert collect_sorted(extract_main_text(documents(spark, rows, PAGES_SCHEMA))) == [
        (None, "u", "é.", 2),
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", "Twice.", 6)] * 2,
        (4, "u", "Deep.", 5),
        (5, "u", "\n".join(["Many words."] * 30_000), 359_999),
    ]
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
