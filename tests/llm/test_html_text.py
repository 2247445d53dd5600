"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmill.llm.html_lines import read_lines
from channelmill.llm.html_text import extract_main_text, main_text
from channelmill.llm.queries import extract_articles
from tests.support import make_df, collect_sorted_rows

BODY = (
    "The river rose through the night and the town woke to water in every street. " * 3
    + "End."
)
READER_COMMENT = (
    "A reader thinks that the council should have seen all of this coming years ago. "
    * 9
)
ARTICLE_HTML = f"<h2>Flood</h2><p>{BODY}</p><p>{BODY}</p>"
MENU_HTML = "".join(f'<a href="/{n}">Section number {n}</a> | ' for n in range(12))
MARKUP_FRAGMENTS = (
    '< > </ /> <! <![ <!-- --> <? & &# ; = " a li p td svg article x'.split()
)


def extract(page):
    return main_text(page, window=3, surge=86)


def load_sample_pages(data_dir):
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        yield page, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def strip_semantic_markup(page):
    """Remove class and id attributes and replace semantic tags with generic ones."""
    page = re.sub(r"(?<=[</])(article|main|nav|aside|header|footer)(?=>)", "div", page)
    return re.sub(r' (class|id)="[^"]*"', "", page).replace("h1>", "p>")


def extract_reference_text(page, window, surge):
    """Extract text by line-block density over regex-parsed lines. Return None if no block reaches `surge`."""
    page = re.sub(r"<(script|style|title|a)\b.*?</\1>|<!--.*?-->", "", page)
    lines = []
    for fragment in re.split(r"(</?div>)|</?(?:p|br)>", page):
        text = " ".join(html.unescape(re.sub("<[^>]*>", "", fragment or "")).split())
        lines += ["", ""] if fragment in ("<div>", "</div>") else [text] * bool(text)
    block_lengths = [
        sum(map(len, lines[i : i + window])) for i in range(len(lines) + 1)
    ]
    span_starts = [
        i for i, size in enumerate(block_lengths) if size and not block_lengths[i - 1]
    ]
    spans = [(start, block_lengths.index(0, start)) for start in span_starts]
    dense_spans = [
        (start, end) for start, end in spans if max(block_lengths[start:end]) >= surge
    ]
    if not dense_spans:
        return None
    main_span = max(dense_spans, key=lambda span: len("".join(lines[slice(*span)])))
    line_counts = {span: sum(map(bool, lines[slice(*span)])) for span in dense_spans}
    base_threshold = max(surge, 0.2 * max(block_lengths[slice(*main_span)]))
    thresholds = {
        span: base_threshold
        * (2 if line_counts[span] == 1 < line_counts[main_span] else 1)
        for span in dense_spans
    }
    content_spans = [
        span
        for span in dense_spans
        if max(block_lengths[slice(*span)]) >= thresholds[span]
    ]
    return " ".join(filter(None, lines[content_spans[0][0] : content_spans[-1][1]]))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = [
        (p["page_id"], p["url"], text, len(text))
        for p, text in load_sample_pages(sample_dir)
    ]
    assert collect_sorted_rows(extract_articles(spark, sample_dir)) == sorted(expected)


def test_oversized_window_returns_all_lines_instead_of_article(sample_dir):
    for page, article in load_sample_pages(sample_dir):
        full_text = " ".join(
            line.text for line in read_lines(page["html"]) if line.text
        )
        assert article != full_text == main_text(page["html"], window=100, surge=86)


def test_sample_pages_without_semantic_markup_match_reference(sample_dir):
    pages = [
        (strip_semantic_markup(page["html"]), article)
        for page, article in load_sample_pages(sample_dir)
    ]
    assert all(
        extract_reference_text(page, 3, 86) in (None, extract(page))
        for page, _ in pages
    )
    assert sum(extract(page) == article for page, article in pages) >= 0.95 * len(pages)


@pytest.mark.parametrize(("window", "surge"), [(1, 50), (3, 86), (3, 300), (6, 150)])
def test_random_nested_divs_match_reference(window, surge):
    rng = Random(window)

    def generate_element(depth):
        if depth == 0 or rng.random() < 0.4:
            return f"<p>{'x' * int(rng.lognormvariate(3.5, 1.3))}</p>"
        return f"<div>{''.join(generate_element(depth - 1) for _ in range(rng.randrange(5)))}</div>"

    for page in (
        generate_element(4) + f"<p>{'y' * surge}</p>" + generate_element(4)
        for _ in range(200)
    ):
        assert main_text(page, window, surge) == extract_reference_text(
            page, window, surge
        )


def test_text_density_finds_article_without_semantic_markup():
    page = f"""<div><div>The Valley Times</div></div><div>{MENU_HTML}</div><div>Buy boots now</div>
        <div><h1>Flood</h1><p>{BODY}</p><p>Yes.</p><p>{BODY}</p><p>Short end.</p></div>
        <div>{MENU_HTML}</div><div>All rights reserved</div>"""
    assert extract(page) == f"Flood {BODY} Yes. {BODY} Short end."


def test_keeps_short_lines_between_dense_blocks():
    page = f"<div>Top</div><div>{BODY}</div><div>Pause.</div><div>{BODY}</div><div>Bottom</div>"
    assert extract(page) == f"{BODY} Pause. {BODY}"


def test_keeps_leading_title_and_trailing_table():
    article = f"<div><h2>Flood</h2></div><div>{BODY}</div><div>{BODY}</div><table><tr><td>Up<td>2 m"
    page = f"<body><div>Top</div><div>{article}</table></div><div>Bottom</div>"
    assert extract(page) == f"Flood {BODY} {BODY} Up 2 m"


@pytest.mark.parametrize(
    "comment", ["", "<div><p>I was there and saw it all.</p></div>"]
)
def test_boundaries_do_not_expand_to_page_wrapper(comment):
    page = f"""<div><div>The Valley Times</div><div>Buy boots now</div><div>{ARTICLE_HTML}</div>{comment}
        <div>All rights reserved</div></div>"""
    assert extract(page) == f"Flood {BODY} {BODY}"


@pytest.mark.parametrize(
    "frame",
    [
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="sidebar-wrap"><div>{}</div></div>',
        '<div class="cookie-recipe">{}</div>',
        "<form><div>{}</div></form>",
        "<header><div>{}</div>",
        "<article><article>{}</article></article>",
        '<div itemprop="articleBody"><article>{}</article></div>',
    ],
)
def test_finds_article_inside_boilerplate_like_wrapper(frame):
    page = f"<div><h1>The Valley Times</h1></div>{frame.format(ARTICLE_HTML)}<footer>{READER_COMMENT}</footer>"
    assert extract(page) == f"Flood {BODY} {BODY}"


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<section id="social-impact"><h2>Impact</h2><p>Much.</p></section>',
            "Impact Much.",
        ),
        ('<section id="related-work"><p>Little.</p></section>', "Little."),
        ("<header><p>The lead.</p></header>", "The lead."),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ('<p><a href="/a">The council</a> met <a href="/b">the mayor</a></p>', None),
        ('<p><a href="/a">The council</a> <a href="/b">met the mayor</a>.</p>', None),
        ('<p><a href="/a">The council</a> <a href="/b">met the mayor.</a></p>', None),
        (
            '<p>Before.</p><div class="ad">Buy boots</div><p>After.</p>',
            "Before. After.",
        ),
        ("<div><div><div><p>Deep down.</p></div></div></div>", "Deep down."),
        ("<div><p>A box.</p></div><div><p>Another.</p></div>", "A box. Another."),
    ],
)
def test_keeps_article_content_at_any_position(part, text):
    text = text or re.sub("<[^>]*>", "", part)
    page = f"<article>{part}<p>{BODY}</p>{part}<p>{BODY}</p>{part}</article><div>Bottom</div>"
    assert extract(page) == f"{text} {BODY} {text} {BODY} {text}"


@pytest.mark.parametrize("wrapper", ["div", "section", "main"])
@pytest.mark.parametrize("card", ["article", "main"])
def test_prefers_article_over_teaser_in_semantic_element(wrapper, card):
    article = f"<{wrapper}><h1>Flood</h1><p>{BODY}</p></{wrapper}>"
    teaser = f"<{card}><p>Read on</p></{card}>"
    assert extract(article + teaser) == extract(teaser + article) == f"Flood {BODY}"


def test_keeps_content_that_continues_past_article_element():
    page = f"<article><h1>Flood</h1><p>{BODY}</p></article><div>{BODY}</div><div>Bottom</div>"
    assert extract(page) == f"Flood {BODY} {BODY}"


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_text_density_sets_boundaries_within_any_element(wrapper):
    divs = "".join(
        f"<div><div>{text}</div></div>" for text in ("Top", BODY, READER_COMMENT)
    )
    page = f"<{wrapper}>{divs}</{wrapper}>"
    assert main_text(page, window=9, surge=86) == f"Top {BODY} {READER_COMMENT.strip()}"
    assert main_text(page, window=3, surge=86) == f"{BODY} {READER_COMMENT.strip()}"
    assert main_text(page, window=3, surge=300) == READER_COMMENT.strip()


def test_keeps_separated_title_in_same_article_element():
    article = (
        f"<article><header><h1><b>Flood</b></h1></header><div>{BODY}</div></article>"
    )
    assert extract(f"<div><h1>The Valley Times</h1></div>{article}") == f"Flood {BODY}"


@pytest.mark.parametrize(
    ("inset", "text"),
    [
        ('<div class="ad">Buy boots</div>', ""),
        ('<span class="ad">Buy boots</span>', ""),
        ('<ins class="adsbygoogle">Advertisement</ins>', ""),
        ("<aside>Did you know?</aside>", ""),
        ('<div class="entry-meta">Posted on Monday</div>', ""),
        ('<div class="sharedaddy"><h3>Share this:</h3></div>', ""),
        ("<div><img src=river.png></div>", ""),
        ("<div><div><pre>depth = 2</pre></div></div>", "depth = 2 "),
        ('<h2 id="cookies">Cookies for all</h2>', "Cookies for all "),
        (
            '<h2><a href="#a">North</a></h2><h3><a href="#b">Bank</a></h3>',
            "North Bank ",
        ),
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_embedded_element_does_not_truncate_article(inset, text, wrapper):
    article = (
        f"<h1>Flood</h1><p>It began.</p>{inset}<p>{BODY}</p>{inset}<p>It ended.</p>"
    )
    page = f"<div><div>Top</div><{wrapper}>{article}</{wrapper}><div>Bottom</div></div>"
    assert extract(page) == f"Flood It began. {text}{BODY} {text}It ended."


@pytest.mark.parametrize(
    "title",
    [
        "<header><h1>Flood</h1></header>",
        '<div class="page-header"><h1>Flood</h1></div>',
        '<h1 class="header">Flood</h1>',
        '<h2><a href="/flood">Flood</a></h2>',
    ],
)
def test_keeps_title_regardless_of_markup(title):
    page = f"<header><h1>The Valley Times</h1></header><div>{title}<p>{BODY}</p></div>"
    assert extract(page) == f"Flood {BODY}"


def test_site_name_is_not_treated_as_title():
    assert (
        extract(f"<header><h1>The Valley Times</h1></header><div><p>{BODY}</p></div>")
        == BODY
    )


def test_removes_unlabelled_notice_before_title():
    notice = f"<div><p>{READER_COMMENT[:160]}</p><p>Accept</p></div><div>The Valley Times</div>"
    assert extract(f"{notice}<div><h1>Flood</h1><p>{BODY}</p></div>") == f"Flood {BODY}"


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="comment-body">',
        '<div class="post-comments">',
        "<div><h3>3 Responses</h3>",
        "<div><h3>2 thoughts on Flood</h3>",
        "<div><h3>Leave a Reply</h3>",
    ],
)
def test_removes_comments_with_common_classes_and_headings(opening):
    page = f"<div>{ARTICLE_HTML}</div>{opening}<p>{READER_COMMENT[:160]}</p><p>{READER_COMMENT[:160]}</p></div>"
    assert extract(page) == f"Flood {BODY} {BODY}"


def test_extracts_article_from_table_layout():
    page = f"""<table><tr><td>The Valley Times<tr><td>{MENU_HTML}<td><h2>Flood</h2>{BODY}<br>Bye.
        <td>Buy boots now<tr><td>All rights reserved</table>"""
    assert extract(page) == f"Flood {BODY} Bye."


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{READER_COMMENT}</aside>",
        f'<section id="readerComments"><article><p>{READER_COMMENT}</p></article></section>',
        f'<div class="cookie-notice"><div>{READER_COMMENT}</div>{READER_COMMENT}</div>',
        f'<div role="complementary">{READER_COMMENT}</div>',
        f"<form><label>{READER_COMMENT}</label><input></form>",
        f'<p style="display: none">{READER_COMMENT}',
        f'<p class="ad">{READER_COMMENT}',
        f'<script>write("<p>{READER_COMMENT}</p>")</script><!-- <p>{READER_COMMENT} -->',
        f"<div><ul>{'<li><a href=/x>Another story to read next</a>' * 5}</ul></div>",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_inside_article(furniture, wrapper):
    page = f"<{wrapper}><p>{BODY}</p>{furniture}<p>{BODY}</p></{wrapper}>{furniture}"
    assert extract(page) == f"{BODY} {BODY}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (f"<title>Only a menu</title><div>{MENU_HTML}</div>", ""),
        ('<div class="ad">Buy boots</div><article></article><footer>Ours</footer>', ""),
        (f"<form><div>Top</div><div>{BODY}</div><div>Bottom</div></form>", BODY),
        (
            f"<main><header><h1>T</h1><p>Lead.</p></header><p>{BODY}</main>",
            f"T Lead. {BODY}",
        ),
        (
            f"<div><h1>T</h1>{BODY}</div><div><h2>1 Comment</h2></div><div>{READER_COMMENT}",
            f"T {BODY}",
        ),
        ("no markup &amp; a < b", "no markup & a < b"),
        (f"<article>Hi.</article><div>{READER_COMMENT}</div>", READER_COMMENT.strip()),
        (
            "<p>un<b>believ</b>able<br>x&nbsp;\n &#233;&#x1F600;&lt;p&gt;",
            "unbelievable x é😀<p>",
        ),
        ('<p title="a > b">text</p><p class="cut', "text"),
        (f"<p>&#{'9' * 5000};<![odd]>!", "�!"),
        (
            "<article><header><h1>T</h1>By us</header><p>b</p><footer>f</footer></article>",
            "T b",
        ),
        ('<article><p>a</p><p><a href="/">a link</a></p></article>', "a a link"),
        (
            f'<div class="has-sidebar"><div class="post-header"><h1>T</h1></div>{BODY}',
            f"T {BODY}",
        ),
        (
            f'<article class="social"><h1>T</h1>b</article><div id="comments">{READER_COMMENT}</div>',
            "T b",
        ),
        (f"<article><h1>T</h1>b</article><article>{READER_COMMENT}</article>", "T b"),
        (f'<form><div class="sidebar-wrap"><h1>T</h1>{BODY}</div></form>', f"T {BODY}"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract(page) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_deeply_nested_malformed_markup_takes_linear_time():
    def time_extraction(count):
        start_time = time.process_time()
        assert extract("<li><ul>" + "<b>" * count + "<li>x</li>" * count)
        return time.process_time() - start_time

    assert time_extraction(40_000) < 24 * time_extraction(5_000)


def test_handles_null_large_and_duplicate_pages_and_column_name_collisions(spark):
    schema = "page_id bigint, html string, text int"
    nested_html = "<div><b>" * 20_000 + "deep"
    rows = [
        (None, None, 0),
        (1, "<p>😀"),
        (1, "<p>😀"),
        (2, "<p>word" * 50_000),
        (3, nested_html),
    ]
    lengths = collect_sorted_rows(
        extract_main_text(make_df(spark, schema, rows)), "page_id", "n_chars"
    )
    assert lengths == [(None, 0), (1, 1), (1, 1), (2, 249_999), (3, 4)]
    assert extract_main_text(make_df(spark, schema, [])).collect() == []
