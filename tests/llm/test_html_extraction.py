"""Tests for HTML main-text extraction and frequency-based boilerplate removal."""

import re
from collections import Counter
from html import unescape

import pytest

from blotter.llm import queries
from blotter.llm.html_extraction import extract_text, extract_main_text
from tests.llm import corpus


def run_extraction(spark, pages):
    pages_df = spark.createDataFrame(pages, "url string, html string")
    return [(row.url, row.text) for row in extract_text(pages_df).collect()]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>A &amp;amp; B&#33;</h1><p> a\n b<br>c <b>fo</b>ur",
            "A &amp; B!|a b c four",
        ),
        ('<title>t</title><script>x="</p><p>no"</script><style>p{}</style>yes', "yes"),
        ("<p>a<!-- <p>no --></p><p title='>'>1 < 2</div></p>tail", "a|1 < 2|tail"),
        (
            "<header>no</header>no<article><header>Title</header>body</article>no",
            "Title|body",
        ),
        ("<nav><ul><li>no<li>no</nav><ul><li>a<li>b</ul><footer>no", "a|b"),
        (
            '<div class="cookieBanner">no</div><div class="has-sidebar shadow">yes</div>',
            "yes",
        ),
        ('<main>a<section id="comments"><article>no</article></section></main>', "a"),
        ('<p>a <span class="ad">no <span>no</span> no</span>b<form>no</form>', "a b"),
        ('<p hidden>no<p style="display: none">no<p>yes<svg/> too', "yes too"),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div>See <a href=/y>this</a>",
            "See this",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a|b|c"),
        ('<div id="site-header">no</div><div class="post-header">Title</div>', "Title"),
        ("<div>" * 5000 + "deep", "deep"),
        ("cut <a href='" + "<a " * 5000, "cut"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_main_text(html, {}) == text.replace("|", "\n\n")


def test_removes_unmarked_boilerplate_per_host(spark, any_size):
    template = (
        "<div><p>Welcome to our site</p></div><div><p>{}</p></div><div>Imprint</div>"
    )
    pages = [
        (f"https://www.Big.example/{n}", template.format(f"story {n}"))
        for n in range(6)
    ]
    pages += [("http://big.example:80/x", template.format("story x"))]
    pages += [("https://small.example/", template.format("story y"))]
    assert dict(run_extraction(spark, pages)) == {
        **{f"https://www.Big.example/{n}": f"story {n}" for n in range(6)},
        "http://big.example:80/x": "story x",
        "https://small.example/": "Welcome to our site\n\nstory y\n\nImprint",
    }


def test_removes_boilerplate_for_each_layout_of_large_host(spark, any_size):
    template = "<div>Section {0}</div><div><p>story {1}</p></div><div>Imprint {0}</div>"
    pages = [(f"//big.example/{n}", template.format(n % 3, n)) for n in range(360)]
    pages += [
        ("//big.example/quote", "<article><div>Section 0</div><p>is new</p></article>")
    ]
    pages += [("//big.example/copy", "<p>One article</p>")] * 150
    pages += [
        ("//big.example/again", template.format(0, 0)),
        ("//small.example/", template.format(0, 0)),
    ]
    texts = run_extraction(spark, pages)
    assert len(texts) == len(pages)
    assert dict(texts) == {
        **{f"//big.example/{n}": f"story {n}" for n in range(360)},
        "//big.example/quote": "Section 0\n\nis new",
        "//big.example/copy": "One article",
        "//big.example/again": "story 0",
        "//small.example/": "Section 0\n\nstory 0\n\nImprint 0",
    }


def test_removes_article_blocks_only_when_shared_by_nearly_all_articles(spark):
    def make_page(n):
        quote = "<p>A well-known quote</p>" * (n % 3 > 0)
        return f"<article><p>story {n}</p>{quote}<p>Tell a friend</p></article>"

    pages = [(f"//news.example/{n}", make_page(n)) for n in range(30)]
    pages += [(f"//mirror.example/{n}", "<p>One article</p>") for n in range(30)]
    texts = dict(run_extraction(spark, pages))
    assert texts["//news.example/0"] == "story 0"
    assert texts["//news.example/1"] == "story 1\n\nA well-known quote"
    assert texts["//mirror.example/1"] == "One article"


def test_handles_edge_case_pages(spark):
    long_text = corpus.random_text(1, 200_000)
    pages = [
        (None, "<p>a"),
        ("no url", "<p>a"),
        ("//x/", None),
        ("//x/", ""),
        ("//x/", long_text),
    ] * 2
    expected = [
        (None, "a"),
        ("no url", "a"),
        ("//x/", ""),
        ("//x/", ""),
        ("//x/", long_text),
    ] * 2
    pages_df = corpus.with_clashing_columns(
        spark.createDataFrame(pages, "url string, html string")
    )
    rows = extract_text(pages_df).collect()
    assert Counter((row.url, row.text) for row in rows) == Counter(expected)
    assert corpus.preserves_clashing_columns(rows)
    assert run_extraction(spark, []) == []


def test_report_contains_text_blocks_of_each_article(spark, data_dir):
    expected = {}
    for page_id, html in corpus.read_sample_table(data_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        text = "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id] = (text, len(text))
    result = queries.page_main_text(spark, data_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in result} == expected
