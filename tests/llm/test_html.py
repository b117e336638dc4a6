"""All pages here are synthetic, and some are deliberately malformed."""

import pytest

from meteolake.llm.html import extract_main_text, extract_page_text
from tests.comparing import rows

FIRST_PARAGRAPH = (
    "Fog settled on the pass, the lorries slowed, and nobody arrived on time."
)
SECOND = (
    "By noon, as forecast, the wind had cleared the road, the bridge and the valley."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
COMMENTS_HTML = (
    "<p>I was there, too, and, believe me, it was far, far worse than anyone, anywhere, reports.</p>"
    * 9
)
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/x">Another story, about other things, elsewhere, later</a></li>'
    * 9
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{COMMENTS_HTML}</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside><footer>Legal",
        f"<div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Small print</div></div>",
        f'<div class="has-sidebar"><div id="storyBody">{ARTICLE_HTML}</div><div id="userComments">{COMMENTS_HTML}</div></div>',
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy, now</div><form><p>Sign up</p></form><p>{SECOND}</article>',
        f'<div class="cookie-banner">{COMMENTS_HTML}</div><main>{ARTICLE_HTML}<p hidden>No</p><p style="display: none">No</main>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><p>{SECOND}</p></div><div>{LINKS_HTML}</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND}<td>Weather</table>",
        f"<body><form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
        f'<title>No</title><script>write("<p>No, no</p>")</script><style>p {{}}</style><!-- <p>No --><![odd]>{ARTICLE_HTML}',
        f"<body>{LINKS_HTML}<p>{FIRST_PARAGRAPH}</p><div><a href='/next'>Next page</a></div><p>{SECOND}</p>",
        f'<div class="sidebar-wrap"><main>{ARTICLE_HTML}</main><div class="sidebar">{COMMENTS_HTML}</div></div><p>Small print</p>',
        f"</div></p><div><p><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND}</b></span>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments (2)</h2>{COMMENTS_HTML}</section></article>",
        f"<article>{ARTICLE_HTML}<article>{COMMENTS_HTML}</article></article>",
        f"<article><article>{ARTICLE_HTML}</article></article>",
        f"<div>{ARTICLE_HTML}</div><div><div><h3>12 Comments</h3></div>{COMMENTS_HTML}</div>",
        f'<div class="post">{ARTICLE_HTML}</div><ol class="commentlist"><li>{COMMENTS_HTML}</ol><div id="disqus_thread">{COMMENTS_HTML}',
        f'<div class="commentary">{ARTICLE_HTML}<ins class="adslot">Buy, now</ins><p aria-hidden="true">No</div>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f'<div class="content-sidebar-wrap"><div class="entry">{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div></div>',
        f'<article>{ARTICLE_HTML}</article><div class="sidebar"><div class="post">{COMMENTS_HTML}</div><div class="sidebar-box">',
    ],
    ids=lambda page: page[:30],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND}"


def test_preserves_all_article_blocks_in_document_order():
    page = f"""<article><header><h1>Fog &amp; wind</h1></header><section>{ARTICLE_HTML}<p>No.</p></section>
        <ul><li>one<li>t<b>w</b>o</ul><p> A  <a href="/">link</a>,\n\t&#8364;5 &lt;p&gt; </p></article>"""
    assert extract_page_text(page).split("\n") == [
        "Fog & wind",
        FIRST_PARAGRAPH,
        SECOND,
        "No.",
        "one",
        "two",
        "A link, €5 <p>",
    ]


@pytest.mark.parametrize(
    "part",
    [
        f"<ul><li>{FIRST_PARAGRAPH}<li>{SECOND}</ul>",
        f"<ol><li><p>{FIRST_PARAGRAPH}</p><ul><li>{SECOND}</ul></ol>",
        f"<blockquote>{ARTICLE_HTML}</blockquote>",
        f"<table><tbody><tr><td>{FIRST_PARAGRAPH}<tr><td>{SECOND}</table>",
        f"<section><h2>{FIRST_PARAGRAPH}</h2><p>{SECOND}</p></section>",
    ],
    ids=lambda part: part[:12],
)
def test_extracts_full_article_when_one_child_contains_most_text(part):
    page = f"<div>{LINKS_HTML}</div><div><p>Before.</p>{part}<p>After.</p></div><div>Small print</div>"
    assert extract_page_text(page).split("\n") == [
        "Before.",
        FIRST_PARAGRAPH,
        SECOND,
        "After.",
    ]


def test_keeps_short_blocks_between_content_except_links_and_forms():
    short_blocks = (
        "<div>No.</div><div><a href='/next'>Next</a></div><form>Sign up</form>"
    )
    page = f"{LINKS_HTML}<div>{FIRST_PARAGRAPH}</div>{short_blocks}<div>{SECOND}</div><div>Legal</div>"
    assert extract_page_text(page).split("\n") == [FIRST_PARAGRAPH, "No.", SECOND]


def test_extracts_title_from_main_element_header():
    page = f"<header><h1>Site</h1></header><main><header><h1>Comments</h1></header>{ARTICLE_HTML}</main>"
    assert extract_page_text(page).split("\n") == ["Comments", FIRST_PARAGRAPH, SECOND]


def test_empty_article_does_not_fall_back_to_comments():
    assert (
        extract_page_text(
            f'<article></article><div id="comments"><div class="content">{COMMENTS_HTML}</div></div>'
        )
        == ""
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_page_text(ARTICLE_HTML * 10_000).count("\n") == 19_999
    assert (
        extract_page_text(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>" + "<a " * 50_000)
        == "A\ufffd"
    )


def test_handles_edge_case_pages_and_preserves_other_columns(spark):
    records = [
        (1, None, "old"),
        (2, "", "old"),
        (3, "<nav>Menu</nav>", "old"),
        *[(None, "plain 😀", "old")] * 2,
    ]
    pages_df = spark.createDataFrame(records, "_computed int, html string, text string")
    assert rows(extract_main_text(pages_df), "_computed", "text") == [
        *[(None, "plain 😀")] * 2,
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
