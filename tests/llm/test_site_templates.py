"""Tests for removing per-host boilerplate while preserving article text. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portal_lake.llm.html_blocks import extract_outline
from portal_lake.llm.site_templates import extract_main_text
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = (
    "p",
    "a",
    "li",
    "td",
    "tr",
    "h1",
    "div",
    "main",
    "article",
    "form",
    "nav",
    "script",
    "br",
)
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "text",
    " ",
    "<",
    ">",
    '="',
    "<!--",
    "&#xD800;",
]


def blocks(markup: str) -> list[str]:
    return [block for block in extract_outline(markup).blocks if block]


def extract_texts(
    spark, pages: list[tuple[str | None, str | None]], **options: object
) -> list[str]:
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    ).repartition(3, "page_id")
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def make_non_semantic_page(article_text: str) -> str:
    return f"<div><div>Site <b>name</b></div><div><p>{article_text}</p></div><div><ul><li>About<li>Terms</ul></div></div>"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a &amp;amp;\n\t<B>b</B>c&nbsp;&#233;&lt;p&gt;<br>d<p>1 < 2",
            ["a &amp; bc é<p> d", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
            ["text"],
        ),
        (
            "<p><b>open<br><p>next</b> on</p></div>tail<ul><li>a<li>b</ul>",
            ["open", "next on", "tail", "a", "b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>cut<a href='x",
            ["a", "b", "c", "cut"],
        ),
        (
            "<p>seen<span hidden>not</span><button>no</button></p><div style='display: none'>never</div>",
            ["seen"],
        ),
        (
            "<header>top</header><nav>menu</nav><div id='Cookie-Notice'>ok?</div><p>story<footer>end",
            ["story"],
        ),
        (
            "<div><a href=a>Next</a> <a href=b>Previous</a></div><p>A <a href=c>link</a> in text",
            ["A link in text"],
        ),
        (
            "<p>x<article><header><h1>Title</h1></header><p>story<article>reply</article></article>",
            ["Title", "story"],
        ),
        (
            "<main><p>story<div class='comments'><p>first!</div><form>Name</form><aside>more</aside></main>x",
            ["story"],
        ),
        (
            "<form><div class='sidebar-layout'><h1>Title</h1><p>story<div class=ad>buy</div></form>",
            ["Title", "story"],
        ),
        (
            "<div class='post has-comments'><p>a long story</div><article>ad</article>",
            ["a long story", "ad"],
        ),
        (
            "<div id=a><h1>Title</h1><p>a long story</div><div id=b><p>a reply</div>",
            ["Title", "a long story"],
        ),
        (
            "<section><h1>Title</h1><p>part one</section><section><p>two</section>",
            ["Title", "part one", "two"],
        ),
    ],
)
def test_extracts_text_blocks_from_markup(markup, expected):
    assert blocks(markup) == expected


def test_handles_bom_and_oversized_character_reference():
    assert blocks("\N{BYTE ORDER MARK}<p>a&#" + "1" * 5_000 + ";b") == [
        "a\N{REPLACEMENT CHARACTER}b"
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_trimmed_blocks_and_valid_subtree_ranges(markup):
    outline = extract_outline(markup)
    assert all(
        block is None or block == " ".join(block.split()) != ""
        for block in outline.blocks
    )
    assert all(
        0 <= start < stop <= len(outline.blocks)
        for _, start, stop, _ in outline.subtrees
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert blocks("<div><i>" * 20_000 + "deep" + "</b>" * 20_000) == ["deep"]
    assert len(blocks("<p>text" * 50_000 + "<a " * 50_000)) == 50_000


@pytest.mark.parametrize("is_large", [False, True])
def test_removes_subtrees_repeated_on_same_host(request, spark, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    urls = [
        "http://a.example/1",
        "https://A.example:8080/2?x",
        "https://user@a.example",
        *["//a.example/"] * 30,
    ]
    pages = [
        (url, make_non_semantic_page(f"Story {i}"))
        for i, url in enumerate([*urls, "http://b.example/", None])
    ]
    *same_host_texts, other_host_text, null_url_text = extract_texts(
        spark, pages, markup_hints=False
    )
    assert same_host_texts == [f"Story {i}" for i in range(33)]
    assert (other_host_text, null_url_text) == tuple(
        f"Site name\n\nStory {i}\n\nAbout\n\nTerms" for i in (33, 34)
    )


def test_removes_article_blocks_only_when_repeated_on_nearly_all_pages(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        quote = "<p>A much quoted line.</p>" if page_id < 5 else ""
        return (
            "http://a.example/",
            f"<article><p>Story {page_id}</p>{quote}<div>Follow us</div></article>",
        )

    expected = [
        f"Story {page_id}" + "\n\nA much quoted line." * (page_id < 5)
        for page_id in range(10)
    ]
    assert extract_texts(spark, list(map(make_page, range(10)))) == expected


def test_duplicate_pages_keep_their_article_text(spark):
    articles = ["Copied"] * 20 + ["One", "Two"]
    assert (
        extract_texts(
            spark,
            [
                ("http://a.example/", make_non_semantic_page(article))
                for article in articles
            ],
        )
        == articles
    )


def test_handles_nulls_invalid_urls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, "not a url", "<p>a"),
        (1, None, None),
        (2, "http://a.example", ""),
        (3, "", "b"),
        (3, "", "b"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, url, (html or "").removeprefix("<p>"), 0)
        for page_id, url, html in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
