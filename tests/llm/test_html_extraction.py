"""Tests for main text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyseq.llm import alignment
from tallyseq.llm.html_extraction import extract_main_text, select_main_lines
from tallyseq.llm.html_lines import page_lines
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES
from tests.support import frame, collect_sorted_rows


def pages(spark, rows):
    return frame(spark, rows, "page_id long, url string, html string").withColumns(
        {name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish content from boilerplate."""
    lines = [f"Welcome to {site}", "Home", *paragraphs, f"{site} uses biscuits", "Home"]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_content_lines(page: str) -> list[str]:
    return select_main_lines(page_lines(page), set())[0]


@settings(deadline=None, database=None, max_examples=300)
@for_all(
    st.text("abc", max_size=30),
    st.text("abcd", max_size=30),
    st.sampled_from([1, 40, 10**6]),
    st.sampled_from([4, 64]),
)
def test_longest_common_subsequence_is_valid_and_optimal(
    left, right, max_cells, stripe_size
):
    lengths = [[0] * (len(right) + 1)]
    for left_char in left:
        row = [0]
        for j, right_char in enumerate(right):
            row.append(
                lengths[-1][j] + 1
                if left_char == right_char
                else max(row[-1], lengths[-1][j + 1])
            )
        lengths.append(row)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIPE", stripe_size)
        pairs = alignment.longest_common_subsequence(left, right, max_cells)
    assert len(pairs) == lengths[-1][-1] and all(left[i] == right[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in zip(pairs, pairs[1:])
    )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a <b>b</b>c\n  &amp;lt; &#233;&nbsp;d<p>e < f",
            ["a bc &lt; é d", "e < f"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>";</SCRIPT ><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header>body<footer>tags</footer></article>x",
            ["Title", "body"],
        ),
        (
            '<main><p>story</p><div id="comments"><article>a much longer comment</article></div></main>',
            ["story"],
        ),
        (
            '<div class="has-sidebar"><div class="left-sidebar">s</div><div class="shadow">text</div></div>',
            ["text"],
        ),
        (
            '<p class="ad">buy<p>read <span hidden>not </span>on<form><label>name</label></form>',
            ["read on"],
        ),
        (
            "<ul><li class=ad>buy<li>two</ul><table><tr><td>a<td>b</table>",
            ["two", "a", "b"],
        ),
        (
            "<b><p>one</b> line</p></div></p>tail<script>never closed",
            ["one line", "tail"],
        ),
        (
            "<article>tease</article><div>the story is told out here at length</div>",
            ["tease", "the story is told out here at length"],
        ),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";" + "<a " * 50_000, ["deep �"]),
    ],
    ids=range(10),
)
def test_extracts_content_lines_from_markup(page, lines):
    assert extract_content_lines(page) == lines


@pytest.mark.parametrize("slice_pages", [1, 3, 1024])
def test_diffing_removes_section_templates_without_semantic_markup(
    either_spark, slice_pages
):
    sections = ["a.example/news", "a.example/shop", "b.example/news"]
    articles = {
        page_id: [f"Title of story {page_id}", f"Story {page_id} goes on for a while"]
        for page_id in range(12)
    }
    rows = [
        (
            n,
            f"https://{sections[n % 3]}/{n}",
            make_non_semantic_page(sections[n % 3], *article),
        )
        for n, article in articles.items()
    ]
    result = extract_main_text(pages(either_spark, rows), slice_pages)
    assert collect_sorted_rows(result, "page_id", "text", "n_shared_lines") == [
        (n, "\n".join(article), 4) for n, article in articles.items()
    ]


def test_distinguishes_alternating_templates_in_one_url_directory(spark):
    article_format = "Story {} is told here, and it goes on for a while"
    rows = [
        (
            n,
            f"http://a/{n:02d}",
            make_non_semantic_page(f"theme {n % 7}", article_format.format(n)),
        )
        for n in range(14)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [(n, article_format.format(n)) for n in range(14)]


def test_preserves_content_of_duplicate_pages(spark):
    duplicate_page = make_non_semantic_page("a", "The one story that is told twice")
    unique_page = make_non_semantic_page("a", "Another story altogether")
    rows = [
        (1, "http://a/1", duplicate_page),
        (1, "http://a/1", duplicate_page),
        (2, "http://a/1?print", duplicate_page),
        (3, "HTTP://A:80/2#top", unique_page),
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]
    assert texts == ["The one story that is told twice"] * 3 + [
        "Another story altogether"
    ]


@pytest.mark.parametrize("slice_pages", [1, 1024])
def test_diffs_every_version_of_a_frequently_crawled_url(either_spark, slice_pages):
    article_format = "The front page of day {}, with a story that goes on for a while"
    rows = [
        (day, "http://a/front", make_non_semantic_page("a", article_format.format(day)))
        for day in range(60)
    ]
    rows += [
        (60, "http://a/other", make_non_semantic_page("a", article_format.format(60)))
    ]
    result = extract_main_text(pages(either_spark, rows), slice_pages)
    assert collect_sorted_rows(result, "page_id", "text") == [
        (day, article_format.format(day)) for day in range(61)
    ]


def test_preserves_shared_lines_inside_articles(spark):
    rows = [
        (
            n,
            f"http://a/{n}",
            f"<div>Menu</div><article><p>Story {n}<p>The end</article>",
        )
        for n in (1, 2)
    ]
    assert collect_sorted_rows(extract_main_text(pages(spark, rows)), "text") == [
        ("Story 1\nThe end",),
        ("Story 2\nThe end",),
    ]


def test_handles_edge_case_pages(spark):
    long_articles = [
        [f"line {line_number} of {page}" for line_number in range(20_000)]
        for page in "xy"
    ]
    rows = [
        (1, None, "<nav>menu</nav><p>😀 é"),
        (2, "http://a/1", None),
        (None, "http://a/2", ""),
        (4, "::", "plain"),
    ]
    rows += [
        (5, f"http://b/{i}", make_non_semantic_page("b", *lines))
        for i, lines in enumerate(long_articles)
    ]
    expected = [
        (None, ""),
        (1, "😀 é"),
        (2, ""),
        (4, "plain"),
        *((5, "\n".join(lines)) for lines in long_articles),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected]
    assert extract_main_text(pages(spark, [])).count() == 0
