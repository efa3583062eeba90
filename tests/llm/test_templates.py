"""Tests for article extraction from synthetic sites, including pages without semantic tags or class names."""

import html
import re

import pytest

from gaugeboard.llm import queries
from gaugeboard.llm.markup import Page
from gaugeboard.llm.templates import (
    TemplateToken,
    class_shapes,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, table


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id LONG, url STRING, html STRING", rows).repartition(3)
    )


def make_obfuscated_page(page_id, paragraphs):
    """Build a page with obfuscated class names and a boilerplate notice longer than any article."""
    menu = "".join(
        f'<li><a href="/{k}">{prose((page_id, k), 2)}</a>'
        for k in range(3 + page_id % 3)
    )
    replies = "".join(
        f'<div class="q"><p>{prose((page_id, "reply", k), 25)}</p></div>'
        for k in range(page_id % 4)
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
    return (
        f'<div class="u"><ul>{menu}</ul></div><div class="v">{prose((page_id, "offer"), 15)}</div>'
        f'<div class="w"><h1>{paragraphs[0]}</h1>{body}<p class="s">Tell a friend</p></div>'
        f'<div class="x">{replies}</div><div class="y"><p>{prose("terms", 600)}</p></div>'
    )


def test_site_template_extracts_articles_missed_by_single_page_extraction(
    spark, at_scale
):
    articles = [
        [prose(n, 4), "In every article.", *(prose((n, k), 60) for k in range(n % 5))]
        for n in range(20)
    ]
    rows = [
        (n, f"https://User@Site.example:80/{n}", make_obfuscated_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    assert main_text(Page(rows[1][2]), {}).endswith(prose("terms", 600))
    expected = [(*row[:2], "\n\n".join(blocks)) for row, blocks in zip(rows, articles)]
    assert_same_rows(
        extract_main_text(pages(spark, rows + rows[:1] * 30)),
        expected + expected[:1] * 30,
    )


def test_handles_edge_case_rows_and_article_shared_across_host(spark):
    long_text = prose("long", 200_000)
    cases = [
        (None, None, None, ""),
        (1, "no url", "", ""),
        (1, "http://b.example", f"<p>{long_text}", long_text),
    ]
    shared_article = f"<div><h1>T</h1><p>{prose(1, 20)}</p></div>"
    cases += [
        (
            n,
            f"http://c.example/{n}",
            f"<div>{n}</div>{shared_article}",
            f"T\n\n{prose(1, 20)}",
        )
        for n in range(4)
    ]
    assert_same_rows(
        extract_main_text(pages(spark, [case[:3] for case in cases])),
        [(*c[:2], c[3]) for c in cases],
    )


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<P>a &amp;lt; <b>b</b>c\n d&#x1F600;<br>e<br> <br>f", "a &lt; bc d😀 e\n\nf"),
        ("<p title='>'>1 < 2</span></div>", "1 < 2"),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>y --><style>z</style><svg/>kept<script>open',
            "kept",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>a</article><footer>f</footer>",
            "T\n\na",
        ),
        (
            '<main><p>a<div class="ad-box">b</div><form>c</form><p hidden>d<p>e</main>',
            "a\n\ne",
        ),
        ('<article><p>a<div id="comments"><p>a longer reply</div></article>', "a"),
        (
            '<form><div class="has-sidebar"><h1>T</h1><div class="text"><p>the body</div></div></form>',
            "T\n\nthe body",
        ),
        (
            "<div><section><p>one</section><section><p>and two</section></div>",
            "one\n\nand two",
        ),
        (
            "<div><div><p>one</div><div><p>two</div><div><p>three</div></div>",
            "one\n\ntwo\n\nthree",
        ),
        (
            "<h1>T</h1><p>lead</p><div>buy</div><div class=b><p>the longer body</div>",
            "T\n\nlead\n\nthe longer body",
        ),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        ('<ul><li><a href="/">Home</a></ul><p>text</p>', "text"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(markup, text):
    assert main_text(Page(markup), {}) == text


@pytest.mark.parametrize(
    "tokens, regular",
    [
        ([1, 3, 4, 3, 4, 2], {0, 1}),
        ([1, 3, 2, 4], {0}),
        ([3, 1, 4, 2], {0}),
        ([1, 3, 4, 4, 3, 2], {0}),
    ],
)
def test_token_classes_must_be_ordered_and_nested(tokens, regular):
    template = {
        1: TemplateToken(0, 9, 0),
        2: TemplateToken(0, 9, 0),
        3: TemplateToken(1, 5, 0),
        4: TemplateToken(1, 5, 0),
    }
    assert set(class_shapes(tokens, template)) == regular


def test_page_texts_query_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
