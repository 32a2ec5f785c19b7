"""Test main text extraction across HTML layouts. All pages defined here are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from actigrid.llm import queries
from actigrid.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from actigrid.llm.page_layouts import generate_labelled_pages
from actigrid.sources.readers import create_literal_table
from tests.llm.corpora import (
    collect_canonical_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

FIRST, SECOND, CHATTER = (prose(seed, 45, 45) for seed in range(3))
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"The headline {FIRST} {SECOND} End."
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section><p>{CHATTER}</p></section></main><footer>{CHATTER}</footer>",
    "class names": f'<div id="topMenu">{NAV_LINKS_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="user-comments"><article><p>{CHATTER * 5}</p></article></div>',
    "no hints": f"<div><div><ul>{NAV_LINKS_HTML}</ul></div><div>Buy our things now</div></div>"
    f"<div><div>{ARTICLE_HTML}</div></div><div><div>Some rights reserved</div></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | "
    "<a href=/c>Contact</a></table>",
    "advert inside": "<article>"
    + ARTICLE_HTML.replace(
        "</p>", f'</p><div class="ad-slot">{CHATTER}</div><aside>More</aside>', 1
    )
    + "<form><label>Your mail</label><input></form></article>",
    "wrapped in a form": f'<form><div class="with-sidebar"><nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}</div></form>',
    "headline in a header": "<article><header><h1>The headline</h1><p>By A. Writer</p></header>"
    + ARTICLE_HTML.removeprefix("<h1>The headline</h1>"),
    "site name as headline": f"<div><h1>Site</h1></div><main><div>{ARTICLE_HTML}</div></main>",
    "nameless comments": f"<div><div>{ARTICLE_HTML}</div><div><div><p>{CHATTER}</p></div></div></div>",
    "comments in the article": f"<article>{ARTICLE_HTML}<article><p>{CHATTER}</p></article></article>",
    "paragraphs as divs": f"<ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Legal",
    "suspect class": f'<div class="post comments-open">{ARTICLE_HTML}</div>'
    f'<div id="comments">{CHATTER * 9}</div>',
    "hidden": f'<div style="display: none"><p>{CHATTER * 3}</p></div>{ARTICLE_HTML}<p hidden>No</p>',
}
SECTION_HTML = f"<h2>Work</h2><p>{FIRST}"
# (markup, expected text) pairs for content that could be mistaken for boilerplate.
BOILERPLATE_FALSE_POSITIVES = {
    "story's class": (
        f'<article class="cookie-recipe"><h2>Title</h2><p>{FIRST}',
        f"Title {FIRST}",
    ),
    "wrapper's class": (
        f'<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{FIRST}</article></div>',
        f"Title {FIRST}",
    ),
    "title in a header": (
        f"<article><header><h2>Title</h2></header><p>{FIRST}",
        f"Title {FIRST}",
    ),
    **{
        f"{name}, {position}": (
            f"<article>{ARTICLE_HTML}{markup}{suffix_html}",
            f"{ARTICLE_TEXT} {text}{suffix_text}",
        )
        for name, markup, text in [
            (
                "section",
                f'<section id="related-work">{SECTION_HTML}</section>',
                f"Work {FIRST}",
            ),
            (
                "span",
                '<p>It is <span class="share-price">12</span> now.',
                "It is 12 now.",
            ),
            (
                "row",
                '<table><tr class="header"><th>A<th>B</tr><tr><td>1<td>2</table>',
                "A B 1 2",
            ),
            (
                "link",
                '<ul><li>One item<li><a href="/x">a source</a></ul>',
                "One item a source",
            ),
        ]
        for position, suffix_html, suffix_text in [
            ("last", "", ""),
            ("inside", f"<p>{SECOND}", f" {SECOND}"),
        ]
    },
}


@pytest.fixture(scope="module")
def crawl(spark, sample_study):
    return spark.read.parquet(f"{sample_study}/pages.parquet")


@pytest.fixture(scope="module")
def learned(crawl):
    return fit_token_weights(generate_labelled_pages(crawl))


def make_html_page(body):
    return f"<html><head><title>Tab</title></head><body>{body}</body></html>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(learned, layout):
    assert extract_page_text(make_html_page(LAYOUTS[layout]), learned) == ARTICLE_TEXT


@pytest.mark.parametrize("name", BOILERPLATE_FALSE_POSITIVES)
def test_preserves_content_resembling_boilerplate(learned, name):
    markup, text = BOILERPLATE_FALSE_POSITIVES[name]
    body = f"<nav>{NAV_LINKS_HTML}</nav>{markup}</article><footer>{CHATTER}</footer>"
    assert (
        extract_page_text(markup, learned)
        == extract_page_text(make_html_page(body), learned)
        == text
    )


def test_learned_weights_outperform_defaults_on_held_out_pages(
    spark, sample_study, learned
):
    held_out = generate_labelled_pages(
        queries.read_documents(spark, sample_study), "text", 300
    ).collect()

    def exact_match_rate(weights):
        matches = (
            extract_page_text(page.html, weights) == page.text.replace("\n", " ")
            for page in held_out
        )
        return sum(matches) / len(held_out)

    assert exact_match_rate(TokenWeights()) < 0.2 and exact_match_rate(learned) > 0.75


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33;&#x21; &eacute;\n\t c&#10;d", "a &lt; b!! é c d"),
        ("<P>un<B>broken</b> <i>word</i><br>next<p>block", "unbroken word next block"),
        ('<script>x = "</p><p>no"</SCRIPT><!-- <p>no --><p title="a > b">yes', "yes"),
        ("<p>1 < 2 and <a href=x>a link</a>.<style>p {}", "1 < 2 and a link."),
        (
            "<p>one</p><ul><li>two<li>three</ul><pre>four\n five</pre>",
            "one two three four five",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
)
def test_html_parsing_follows_browser_rules(learned, markup, text):
    assert extract_page_text(f"<article>{markup}", learned) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a href='", "<", "<!--", "</b>x", "<p><b>x", "<i a="]
)
def test_parses_malformed_html_in_linear_time(learned, piece):
    start = time.process_time()
    extract_page_text(piece * 30_000, learned)
    assert time.process_time() - start < 10


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = (
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    )
    assert sum(scores[start:end]) == max(sums)


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([2, -5, 2]) == (0, 1)


def test_training_labels_determine_main_text(spark):
    def make_page(seed):
        return (
            f"<article>{ARTICLE_HTML}</article><aside><p>{prose(seed, 30, 30)}</aside>"
        )

    labelled = [(make_page(seed), prose(seed, 30, 30)) for seed in range(30)]
    labelled = [
        (f"<div class={name}>{markup}", text)
        for name in "abcd"
        for markup, text in labelled
    ]
    weights = fit_token_weights(
        create_literal_table(spark, labelled, "html string, text string"), 100
    )
    assert extract_page_text(make_page("unseen"), weights) == prose("unseen", 30, 30)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_literal_table(spark, [], queries.PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.page_texts(spark, str(tmp_path)).isEmpty()


def test_handles_edge_case_pages(spark):
    long_text = prose(0, 200_000, 50)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, None, f"<nav>{NAV_LINKS_HTML}</nav><footer>Only furniture</footer>", ""),
        (3, "u", "bare text", "bare text"),
        (3, "u", "bare text", "bare text"),
        (4, "u", "<p>" + long_text.replace("\n", "<p>"), long_text.replace("\n", " ")),
    ]
    pages = with_conflicting_columns(
        create_literal_table(spark, [c[:3] for c in cases], queries.PAGES_SCHEMA)
    )
    weights = fit_token_weights(generate_labelled_pages(pages))
    result = extract_main_text(pages.withColumn("text", lit(1)), weights)
    assert result.columns == [*pages.columns, "text"]
    assert collect_canonical_rows(
        result, "page_id", "url", "html", "text"
    ) == sort_rows(cases)


def test_query_returns_article_text_for_each_page(spark, sample_study):
    expected = []
    for page in spark.read.parquet(f"{sample_study}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_canonical_rows(queries.page_texts(spark, sample_study)) == sort_rows(
        expected
    )
