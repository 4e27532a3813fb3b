"""Tests for HTML main-text extraction. All inline pages, including the malformed ones, are synthetic."""

import hashlib
import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, get_data_dir
from wardlens.llm import jobs
from wardlens.llm.extraction import extract_main_text, select_content_paths
from wardlens.llm.page_tree import PageTree

LONG_TEXT = "A long remark that goes on and on. " * 20


def extract_page_text(page: str) -> str:
    tree = PageTree(page)
    return tree.text_at(tree.best_path() or "body")


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LONG_TEXT}</nav>",
        f"<header><h1>Site</h1>{LONG_TEXT}</header>",
        f"<footer>{LONG_TEXT}</footer>",
        f"<aside><article><h2>Other</h2><p>{LONG_TEXT}</article></aside>",
        f'<div class="left sideBar"><p>{LONG_TEXT}</div>',
        f"<div id=cookie-notice>{LONG_TEXT}</div>",
        f"<div class='ad_slot'>{LONG_TEXT}</div>",
        f'<section id="comments"><article><p>{LONG_TEXT}</p></article></section>',
        f"<form><label>{LONG_TEXT}<input value='>'><select><option>x</select></form>",
        f'<script>var t = "</p><p>{LONG_TEXT}";</SCRIPT >',
        f"<style>p > a {{ content: '{LONG_TEXT}' }}</style>",
        f"<!-- <p>{LONG_TEXT}</p> -->",
        f"<div hidden>{LONG_TEXT}</div><p style='display: none'>{LONG_TEXT}</p>",
        "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>",
    ],
)
@pytest.mark.parametrize(
    "layout",
    ["{0}<div><p>First.<p>Second.</div>{0}", "<div><p>First.</p>{0}<p>Second.</div>"],
)
def test_removes_boilerplate(furniture, layout):
    assert (
        extract_page_text("<!DOCTYPE html><title>T</title>" + layout.format(furniture))
        == "First.\nSecond."
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text\n here", "just text here"),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &bogus; 1 < 2",
            "a <b> &amp; é😀 © &bogus; 1 < 2",
        ),
        ("<p>in<b>line</b> <a href='a>b'>link</a><i> end", "inline link end"),
        (
            "<P><b>open<br><p>next</p></b></div></p><ul><li>a<li>b</ul>",
            "open\nnext\na\nb",
        ),
        (
            "<article><header><h1>Title</h1>By us</header><div><div><p>Body</div></div></article>",
            "Title\nBody",
        ),
        (
            f"<div class=post><h1>Title</h1><div class=body><p>{LONG_TEXT}</div></div>",
            f"Title\n{LONG_TEXT.strip()}",
        ),
        (
            "<form><div class='wrap sidebar-left'><main><p>Body</main><nav>x</nav></div></form>",
            "Body",
        ),
        (
            "<div class='has-sidebar'><h2 id=comments>On comments</h3><p>Body</div>",
            "On comments\nBody",
        ),
        ("<p>Same<p>Same<svg/><p>Same<p><a href=x", "Same\nSame\nSame"),
        ("<nav>Only a menu</nav><article></article>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_blocks_are_decoded_and_joined(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>",
        "</i>",
        "<a b='",
        "<",
        "<!--",
        "<a b=\"'>",
        "<article><h1>x",
        "<p><b>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> ' = x & ; p div h1 article main a li td script !-- nav".split()
            + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_host_consensus_overrides_outlier_page(table, as_if_large):
    def make_page(page_id: int, article_text: str, comment_text: str) -> str:
        return f"<div class='story post-{page_id}'><p>{article_text}</div><div class=talk><p>{comment_text}</div>"

    rows = [
        (n, f"http://NEWS.test/{n}", make_page(n, LONG_TEXT, "Nice.")) for n in range(5)
    ]
    rows += [
        (5, "http://news.test/5", make_page(5, "Short.", LONG_TEXT)),
        (6, "http://other.test/", make_page(6, "Short.", LONG_TEXT)),
    ]
    rows += [
        (7, "http://news.test/7", "<section>Another template</section>"),
        (8, None, None),
    ]
    pages_df = table("page_id int, url string, html string", *rows)
    assert_rows_equal(
        select_content_paths(pages_df), [("news.test", "body/div.post-#.story", 5)]
    )
    texts = [row.text for row in sorted(extract_main_text(pages_df).collect())]
    assert texts == [LONG_TEXT.strip()] * 5 + [
        "Short.",
        LONG_TEXT.strip(),
        "Another template",
        "",
    ]


def test_selects_consensus_path_for_each_host_layout(table, as_if_large):
    def make_page_row(
        layout: str, article_text: str, comment_text: str
    ) -> tuple[str, str, str]:
        return (
            "http://news.test/",
            f"<div class={layout}><p>{article_text}</div><div class={layout}-talk>{comment_text}</div>",
            article_text,
        )

    votes_by_layout = {"news": 6, "sport": 5, "blog": 4, "recipe": 3, "café": 2}
    rows = [
        make_page_row(layout, LONG_TEXT.strip(), "Nice.")
        for layout, count in votes_by_layout.items()
        for _ in range(count)
    ]
    rows += [make_page_row(layout, "Short.", LONG_TEXT) for layout in votes_by_layout]
    pages_df = table("url string, html string, story string", *rows)
    assert_rows_equal(extract_main_text(pages_df).select("url", "html", "text"), rows)

    content_paths_df = select_content_paths(pages_df)
    assert_rows_equal(
        content_paths_df,
        [
            ("news.test", f"body/div.{layout}", count)
            for layout, count in votes_by_layout.items()
        ],
    )
    mixed_layout_html = f"<div class=news>&nbsp;</div><div class=café>{LONG_TEXT}</div><div class=recipe>Short.</div>"
    result_df = extract_main_text(
        table("url string, html string", ("http://news.test/", mixed_layout_html)),
        content_paths_df,
    )
    assert_rows_equal(
        result_df.select("text", "content_path"), [("Short.", "body/div.recipe")]
    )


def test_filled_paths_returns_digests_of_non_empty_paths():
    tree = PageTree(
        "<nav>Menu</nav><article><header><h1>Title</h1></header><div>&#32;</div><ul><li>a</article>"
    )
    non_empty_paths = ["body", "body/article", "body/article/header", "body/article/ul"]
    assert (
        list(filter(tree.text_at, [*non_empty_paths, "body/nav", "body/article/div"]))
        == non_empty_paths
    )
    assert tree.filled_paths() == [
        hashlib.sha256(path.encode()).digest() for path in non_empty_paths
    ]
    assert len(PageTree("<div>x" * 50_000).filled_paths()) == 50_001


def test_extracts_article_text_from_supplied_pages(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = extract_main_text(
        jobs.read_table(spark, get_data_dir("sf0.1"), "pages")
    ).collect()
    assert [row.text for row in rows] == [
        extract_article_text(row.html) for row in rows
    ]
