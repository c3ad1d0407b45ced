import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchmine.llm import queries
from batchmine.llm.page_tree import parse_page
from batchmine.llm.style_tree import extract_main_text, build_style_tree
from tests.llm.samples import generate_text, read_rows
from tests.support import assert_same_rows

PAGE_SCHEMA = (
    "page_id bigint, url string, html string, text string, host string, node string"
)


def extract_non_boilerplate_blocks(markup):
    page = parse_page(markup)
    return [
        text
        for node_index, text in page.blocks
        if not page.boxes[node_index].is_furniture
    ]


# The markup in these tests is synthetic, and much of it is intentionally malformed.
@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>bo</b>ld\n\t word<br>on<p>next", ["a bold word on", "next"]),
        (
            "x &lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy y < z",
            ["x <p> &amp; é😀 © y < z"],
        ),
        (
            '<title>t</title><script>var p="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<p title="a > b">one</div></p>two<svg/>three<hr>four<script>never ends',
            ["one", "twothree", "four"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header>body<footer>tags</footer>",
            ["title", "body"],
        ),
        (
            '<article>body<div id="userComments"><article>me too</article></div></article>',
            ["body"],
        ),
        (
            '<form><div class="with-sidebar"><main>body</main><div class="sidebar">side</div></div></form>',
            ["body"],
        ),
        (
            '<p hidden>a<p style="display: none">b<div role="dialog">c</div><form>d</form><p class="loaded">e',
            ["e"],
        ),
    ],
)
def test_parses_markup_like_a_browser(markup, blocks):
    assert extract_non_boilerplate_blocks(markup) == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> = \" ' / p div a li nav script x &".split() + [" "]
        )
    ).map("".join)
)
def test_arbitrary_markup_parses_to_valid_tree(markup):
    page = parse_page(markup)
    assert all(node.parent < index for index, node in enumerate(page.boxes)) and all(
        text for _, text in page.blocks
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", '<a b="', "<script ", "<!--", "<", "<li><b>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_importance_scores_match_style_and_block_entropy(table):
    rows = (
        [(1, 5, [(7, 10)])] * 4
        + [(2, n % 2, [(7, 10), (8 + n, 30)]) for n in range(4)]
        + [(3, 5, [])]
    )
    nodes = table(
        "node bigint, style bigint, blocks array<struct<block: bigint, chars: int>>",
        rows,
    )
    assert_same_rows(
        build_style_tree(nodes),
        [(1, 0.0, 1 - 4 / 5), (2, (1 - 0.9**2) * 0.5, 1 - 0.25 * 4 / 5)],
    )


def test_learns_template_per_host_without_semantic_markup(table, as_if_huge):
    def build_page(n):
        body = f"<h2>{generate_text(n, 3)}</h2><p>Stock phrase<p>{generate_text(-n - 0.5, 40)}"
        return f"<div>Welcome, visitor {n}</div><div>{body}</div><div>Bye</div>"

    def build_article(n):
        return f"{generate_text(n, 3)}\n\nStock phrase\n\n{generate_text(-n - 0.5, 40)}"

    urls = [
        "http://site.example/a",
        "HTTPS://me@Site.Example:8080?b",
        "//site.example#c",
    ]
    rows = [(n, urls[n % 3], build_page(n), "?", "?", "?") for n in range(12)] + [
        (12, "http://lone.example", build_page(12))
    ]
    expected = [(n, build_article(n)) for n in range(12)] + [
        (12, f"Welcome, visitor 12\n\n{build_article(12)}\n\nBye")
    ]
    assert_same_rows(
        extract_main_text(table(PAGE_SCHEMA, rows)).select("page_id", "text"), expected
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text(1, 700_000)
    links = '<div><a href="/">only links</a></div>'
    cases = [
        (1, "http://a.example", None, ""),
        (2, None, "", ""),
        (None, "no address", f"{links}😀 plain", "😀 plain"),
        (3, "http://a.example", f"<p>{long_text}", long_text),
        (3, "http://a.example", "<p>same id", "same id"),
        *[(4, "http://b.example", "<p>repeated row", "repeated row")] * 5,
        *[
            (10 + n, f"http://c.example/{n}", "<nav>menu</nav><p>mirrored", "mirrored")
            for n in range(5)
        ],
    ]
    result = extract_main_text(table(PAGE_SCHEMA, [case[:3] for case in cases]))
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(table(PAGE_SCHEMA, [])).collect() == []


def test_query_extracts_article_text_from_each_page(spark, corpus_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (html.unescape(re.sub("<br?>", " ", block)) for block in blocks)
        return "\n\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(corpus_dir, "pages")
    ]
    assert_same_rows(
        queries.main_texts(spark, corpus_dir), [(*row, len(row[2])) for row in expected]
    )
