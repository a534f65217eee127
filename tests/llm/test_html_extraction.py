import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_sorted_by_id, create_corpus_df, make_prose
from tripweave.llm import jobs
from tripweave.llm.html_blocks import FURNITURE, BlockParser
from tripweave.llm.html_extraction import extract_main_text
from tripweave.llm.suffix_array import find_shared_substrings
from tripweave.llm.words import counts_to_offsets

MENU = "".join(
    f"<li><span>{item}</span>"
    for item in ("Home", "News", "Sport", "About us", "Contact")
)
NOTICE = "Everything on this site is made up and may be copied by anyone."


def make_non_semantic_page(body: str, page_number: int = 0) -> str:
    """Build an HTML page with no tags, links or classes that identify its boilerplate."""
    return f"<div><ul>{MENU}</ul></div><div><p>{body}</p></div><div>{NOTICE} Page {page_number}</div>"


def texts(spark, pages, **options) -> list[str]:
    rows = [
        (page_id, f"https://{host}/{page_id}" if host else None, page)
        for page_id, (host, page) in enumerate(pages)
    ]
    return collect_sorted_by_id(
        extract_main_text(create_corpus_df(spark, "pages", rows), **options),
        "text",
        "page_id",
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;x &am<i></i>p;",
            ["<p> &amp; é🙂 x &amp;"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->x<script>open",
            ["x"],
        ),
        ("<a title='a > b' href=x>link</a> 1 < 2 <3", ["link 1 < 2 <3"]),
        ("<nav><ul><li>menu<li>more</nav>text</div></nav><footer>foot", ["text"]),
        (
            "<p class='top-ad'>buy<p>read <button>Share</button>on<div hidden>no</div>",
            ["read on"],
        ),
        (
            "<div class='header-image download has-sidebar'>kept</div><div id=comments><p>first!</div>",
            ["kept"],
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><form>search</form></article>",
            ["Title"],
        ),
        ("<form><main>kept</main></form>", ["kept"]),
        (
            "<article class='post tag-cookies category-social comments-open hasSidebar'>kept</article>",
            ["kept"],
        ),
        (
            "<p class=cookieBar>a<p id=sideBar>b<p class='side-bar'>c<p CLASS='Site-Header'>d<p class=Reader>e",
            ["e"],
        ),
        (
            "<div><a href=1>A</a> | <a href=2><b>B</b></a> &raquo; <A HREF=3>C</div><h1><a href=4>Title</a>",
            ["Title"],
        ),
        (
            "<p><a href=1>A</a>, <a href=2>B</a> or <a href=3>C</a><p><a href=4>D <i>E</i> F</a>",
            ["A, B or C", "D E F"],
        ),
        (
            "<article><li><a href=1>A</a><li><a href=2>B</a><li><a href=3>C</a></article>",
            ["A", "B", "C"],
        ),
        (
            "<a href=1>unclosed<p>a<p>b<p><a name=x>c<p><a name=y>d<p><a name=z>e",
            ["unclosed", *"abcde"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parser_extracts_content_blocks(page, expected):
    assert [
        block.text for block in BlockParser()(page) if block.role != FURNITURE
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5),
    st.integers(1, 5),
    st.integers(1, 3),
)
def test_suffix_array_finds_substrings_shared_across_pages(pages, length, min_pages):
    ngrams_by_page = [
        {tuple(page[start : start + length]) for start in range(len(page) - length + 1)}
        for page in pages
    ]
    expected = sorted(
        ngram
        for ngram in set().union(*ngrams_by_page)
        if sum(ngram in ngrams for ngrams in ngrams_by_page) >= min_pages
    )
    tokens = np.array([token for page in pages for token in page], np.uint64)
    starts = find_shared_substrings(
        tokens, counts_to_offsets([len(page) for page in pages]), length, min_pages
    )
    assert sorted(tuple(tokens[start : start + length]) for start in starts) == expected


def test_detects_host_template_from_repetition_alone(spark):
    bodies = [make_prose(3, i) for i in range(7)]
    hosts = [
        "a.example",
        "A.example",
        "a.example",
        "a.example",
        "alone.example",
        None,
        None,
    ]
    bodies[3] = f"Before. {NOTICE} {bodies[3]}"
    actual = texts(
        spark,
        [(host, make_non_semantic_page(bodies[i], i)) for i, host in enumerate(hosts)],
    )
    assert actual[:4] == [*bodies[:3], bodies[3].replace(f"{NOTICE} ", "")]
    assert all(text.startswith("Home\nNews") and NOTICE in text for text in actual[4:])


def test_removes_link_lists_even_when_unique_per_page(spark):
    bodies = [make_prose(3, i) for i in range(4)]
    link_lists = [
        "".join(
            f"<li><a href='/{target}'>{make_prose(1, f'{body}{target}')}</a>"
            for target in range(3)
        )
        for body in bodies
    ]
    pages = [
        make_non_semantic_page(f"{body}<ul>{links}</ul>")
        for body, links in zip(bodies, link_lists)
    ]
    assert texts(spark, [("a.example", page) for page in pages]) == bodies


def test_keeps_article_and_removes_template_from_duplicate_pages(spark):
    bodies = [make_prose(3, "copy"), make_prose(3, "copy"), make_prose(3, "other")]
    assert (
        texts(spark, [("a.example", make_non_semantic_page(body)) for body in bodies])
        == bodies
    )


def test_removes_article_text_only_when_shared_by_most_pages(spark):
    quote = make_prose(2, "quote")
    bodies = [[make_prose(2, i), *[quote] * (i < 3)] for i in range(6)]
    pages = [
        f"Teaser {len(body[0])}<article><p>{'<p>'.join(body)}<p>{NOTICE}</article>"
        for body in bodies
    ]
    assert texts(spark, [("a.example", page) for page in pages]) == [
        "\n".join(body) for body in bodies
    ]


def test_sharding_does_not_change_result_at_threshold(spark):
    at_threshold = make_prose(1, "tenth")
    below_threshold = make_prose(1, "fewer")
    extras = [at_threshold] * 40 + [below_threshold] * 39 + [""] * 321
    bodies = (
        f"{make_prose(2, i)}<p>{extra}<p>{make_prose(1, -i - 1)}"
        for i, extra in enumerate(extras)
    )
    pages = [("big.example", make_non_semantic_page(body)) for body in bodies]
    sharded_texts = texts(spark, pages, shard_bytes=1)
    assert sharded_texts == texts(spark, pages)
    assert [
        sum(line in text for text in sharded_texts)
        for line in (at_threshold, below_threshold, NOTICE)
    ] == [0, 39, 0]


def test_extracts_articles_from_sample_pages(spark, sample_corpus):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = (
        pq.read_table(f"{sample_corpus}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    assert collect_sorted_by_id(
        jobs.main_texts(spark, sample_corpus), "text", "page_id"
    ) == list(map(extract_article, pages))


def test_handles_edge_case_rows(spark, odd_corpus):
    actual = collect_sorted_by_id(jobs.main_texts(spark, odd_corpus), "text", "page_id")
    assert actual == [
        "First page",
        "First page",
        "",
        "No address",
        make_prose(3000, "page"),
        "",
        "",
    ]
