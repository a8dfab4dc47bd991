"""Tests for main-text extraction. All sites, pages and reader comments are synthetic."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comove.llm import style_tree
from comove.llm.html_tree import Page
from comove.llm.style_tree import (
    extract_main_text,
    select_main_blocks,
    build_site_style_trees,
)
from tests.llm.support import pages, generate_text, split_words
from tests.support import collect_sorted_rows

LONG_LINE = " ".join(split_words(generate_text(0, 100)))


def generate_line(seed, n_words=15):
    return " ".join(split_words(generate_text(seed, n_words)))


def extract_text_by_markup(html):
    return "\n".join(
        block.text for block in select_main_blocks(Page(html), frozenset())
    )


def make_unlabelled_page(page_id):
    """Return the HTML and article text of a page with no semantic markup separating the article from boilerplate."""
    article = [
        f"Story {page_id}",
        *(generate_line(10 * page_id + i) for i in range(1 + page_id % 3)),
        "The end.",
    ]
    html = f"""
        <div id="a"><div>The Daily Invention</div><div><a href="/">Home</a> | <a href="/{page_id}">Next</a></div></div>
        <table><tr><td>{generate_line(-1)}<td><h1>{article[0]}</h1>
          <div class="c">{"".join(f"<p>{text}" for text in article[1:])}<div>Tell your friends about us</div></div>
        </table>
        <div><p>{generate_line(-2, 60)}</p><div>Served in {page_id} ms</div></div>"""
    return html, "\n".join(article)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "a &amp;lt; b&nbsp;&#233;&#xE9; &bogus; 1 < 2 &amp",
            "a &lt; b éé &bogus; 1 < 2 &",
        ),
        (
            "<P> un<B>closed\n\t bold<BR><p>next</p></p></i>tail",
            "unclosed bold\nnext\ntail",
        ),
        (
            "<title>t</title><style>p{}</style><script>s='</p><!--'</script><!-- <p>c -->x<script>y",
            "x",
        ),
        (
            '<p title="a > b" class=it\'s>x<img alt=">">y<p hidden>z<p style="display: none">z<p>w',
            "xy\nw",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<header>h</header><nav>n</nav>x<aside>s</aside><form><label>l</form><footer>f",
            "x",
        ),
        (
            '<div class="has-sidebar"><div id="cookieBanner">c</div><p>x <span class="ad">buy</span>y</div>',
            "x y",
        ),
        (
            "<p>menu<article><header><h1>T</h1><p>by me</header><p>x <a href=u>y</a><footer>f</article>z",
            "T\nx y",
        ),
        (
            '<main><h1>T</h1><article>x</article><div class="comments"><article>first!</article></div></main>',
            "T\nx",
        ),
        (
            '<article class="tag-social"><p><a href=u>link</a><p>same<p>same<button>Like</button>',
            "link\nsame\nsame",
        ),
        ("<div><a href=u>Home</a> <a href=v>About</a></div><p>x", "x"),
        (
            "<div id=a><div class=post-header><h1>T</h1>by me</div><p>long text</div><div id=b>hi!</div>",
            "T\nlong text",
        ),
        (
            "<section><h1>T</h1><p>long text</section><section>more</section>",
            "T\nlong text\nmore",
        ),
        ("<div id=a><h1>A long title</h1></div><div id=b>x</div>", "A long title\nx"),
        ("<form><nav>n</nav><article>x</article></form>", "x"),
        (f"<form><div>{LONG_LINE}</div><footer>f</footer></form>", LONG_LINE),
        (f"<article></article><footer>{LONG_LINE}</footer>", ""),
        (
            '<article></article><div class="comments"><article>first!</article></div>',
            "",
        ),
        ("<svg/><p>x<svg><text>y</text></svg><p>cut off <a href='", "x\ncut off"),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A\ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:25],
)
def test_extracts_visible_main_text_from_markup(html, expected):
    assert extract_text_by_markup(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<article><h1>T</h1><p>x<article>first!</article><p>y</article>", "T\nx\ny"),
        (
            "<article><h1>T</h1><p>x</article><div><article><h2>Other story</h2>teaser</article></div>",
            "T\nx",
        ),
        (
            "<h1>T</h1><article>x</article><section><h2>2 Comments</h2><article>first!</article></section>",
            "T\nx",
        ),
        (
            "<div><p>x</div><div><h3 class=title>Kommentare (1)</h3><div>Erster!</div></div><div>y</div>",
            "x\ny",
        ),
        (
            "<article><h1>T</h1><p>x</article><article>part two</article>",
            "T\nx\npart two",
        ),
        ("<article><h1>T</h1><article>x</article></article>", "T\nx"),
        (
            f"<article><h1>T</h1><p>lead<article>{LONG_LINE}</article></article>",
            f"T\nlead\n{LONG_LINE}",
        ),
        (
            "<article><h1>T</h1><p>lead<div itemprop=articleBody>x</div></article>",
            "T\nlead\nx",
        ),
        (
            "<article><h1>T</h1><section><h2>Comments</h2>begin with #</section></article>",
            "T\nComments\nbegin with #",
        ),
        (
            "<div><p>x<h2>Comments</h2><p>begin with #</div>",
            "x\nComments\nbegin with #",
        ),
    ],
    ids=lambda value: value[-25:],
)
def test_removes_unlabelled_comments_and_teasers_but_keeps_article_sections(
    html, expected
):
    assert extract_text_by_markup(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<h2 id=related-work>Related work</h2><h2 class=related>See also</h2>x",
            "Related work\nx",
        ),
        (
            "<pre>a = 1 <span class=comment># one</span></pre><span class=comment>first!</span>",
            "a = 1 # one",
        ),
        ("<table><tr class=header><th>A<th>B<tr><td>1<td>2</table>", "A\nB\n1\n2"),
        ("<p>x<svg><title/><style/></svg><p>y", "x\ny"),
    ],
)
def test_keeps_content_that_resembles_boilerplate(html, expected):
    assert extract_text_by_markup(f"<article>{html}</article>") == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-=\"' x&",
                "<p>",
                "<td>",
                "</div>",
                "<div",
                "<svg>",
                " hidden",
                "<li>",
                "<b",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in Page("".join(fragments)).blocks
    )


def test_entropy_removes_unlabelled_boilerplate(spark):
    large_site = [
        (page_id, f"https://News.example:80/{page_id}", *make_unlabelled_page(page_id))
        for page_id in range(60)
    ]
    small_site = [
        (
            page_id,
            f"http://user@small.example?{page_id}",
            *make_unlabelled_page(page_id),
        )
        for page_id in (60, 61)
    ]
    long_text = " ".join(split_words(generate_text(1, 200_000)))
    header_html = "<div>The Daily Invention</div>"
    edge_cases = [
        *[
            (
                70,
                "http://copies.example/",
                f"<div>{generate_line(7)}</div>",
                generate_line(7),
            )
        ]
        * 3,
        (71, "http://alone.example/", header_html, "The Daily Invention"),
        (72, None, header_html, "The Daily Invention"),
        (None, "not a url", f"{header_html}more", "The Daily Invention\nmore"),
        (73, "https://news.example/none", None, ""),
        (74, "https://news.example/empty", "", ""),
        (75, "https://news.example/long", f"<section>{long_text}</section>", long_text),
    ]
    rows = large_site + small_site + edge_cases
    extracted_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert Counter(collect_sorted_rows(extracted_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert "Tell your friends" in extract_text_by_markup(large_site[0][2])


def test_removes_boilerplate_from_rare_template_on_large_host(spark):
    common_pages = [
        (f"<section>{generate_line(1000 + i)}</section>", generate_line(1000 + i))
        for i in range(2500)
    ]
    rare_pages = [make_unlabelled_page(i) for i in range(12)]
    rows = [
        (page_id, f"http://large.example/{page_id}", *page)
        for page_id, page in enumerate([*common_pages, *rare_pages, rare_pages[0]])
    ]
    extracted_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert Counter(collect_sorted_rows(extracted_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_tiered_scoring_matches_whole_tree_scoring(spark, monkeypatch):
    def make_html(i):
        stamp = f"<div class=stamp><div><div><div>no. {i}</div></div></div></div>" * (
            i < 3
        )
        offer = f"<div class=offer>{generate_line(-4)}{stamp}</div>" * (i < 12)
        extra = f"<div class=extra><div>{generate_line(100 + i)}</div></div>" * (i < 2)
        return f"<div id=a>{generate_line(-3)}{offer}</div><div id=b>{generate_line(-5)}{extra}</div><div id=c>{generate_line(i)}</div>"

    pages_df = pages(
        spark, [(i, "http://site.example/", make_html(i)) for i in range(40)]
    )
    expected = {
        row.node: row.asDict() for row in build_site_style_trees(pages_df).collect()
    }
    monkeypatch.setattr(style_tree, "TIER_RATIO", 3)
    tiered_rows = build_site_style_trees(pages_df).collect()
    assert sorted(row.node for row in tiered_rows) == sorted(expected)
    assert all(row.asDict() == pytest.approx(expected[row.node]) for row in tiered_rows)
    assert {(row.n_pages, row.is_noise) for row in tiered_rows if row.n_pages < 40} == {
        (12, True),
        (3, True),
        (2, False),
    }


def test_node_importance_matches_entropy_formulas(spark):
    layouts = ["<div class=x></div>", "<div class=x></div>", "<div class=y></div>"]
    rows = [
        (
            page_id,
            "http://site.example/",
            f"<div id=same>fixed</div><div id=own>{generate_line(page_id)}{layout}</div>",
        )
        for page_id, layout in enumerate(layouts)
    ]
    tree = {
        node.label: node
        for node in build_site_style_trees(pages(spark, rows)).collect()
    }
    static_node = tree["div.same[1]"]
    varying_node = tree["div.own[1]"]
    presentation = -(2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4))
    assert (
        static_node.n_pages,
        static_node.presentation,
        static_node.is_noise,
        varying_node.content,
        varying_node.is_noise,
    ) == (3, 0, True, 1, False)
    assert static_node.content == pytest.approx(1 - math.log(3, 4))
    assert varying_node.presentation == pytest.approx(presentation)
    assert varying_node.importance == pytest.approx(
        (1 - 0.9**2) * presentation + 0.9**2
    )
    assert "div.y[1]" not in tree
