"""Tests for style tree text extraction. All hosts and pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from seqsieve.llm.page_trees import parse_page
from seqsieve.llm.queries import page_texts
from seqsieve.llm.style_tree import extract_main_text, parse_pages, style_trees
from tests.llm.corpus import generate_text
from tests.support import to_multiset, read_table_rows, create_df

SCHEMA = (
    "page_id bigint, url string, html string, text string, site string, page string"
)


def generate_sentence(seed, n_words=25):
    return generate_text(seed, n_words, per_line=n_words)


def assert_extracts(spark, cases):
    """Check the extracted main text for each (URL, HTML, expected text blocks) case."""
    pages_df = create_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)], SCHEMA
    )
    actual = sorted(extract_main_text(pages_df.repartition(3)).collect())
    assert [row.text for row in actual] == [
        "\n\n".join(blocks) for _, _, blocks in cases
    ]


def make_unmarked_page(page_number, blocks):
    """Build a page with no markup hints to distinguish boilerplate from content."""
    return (
        f"<div><p>{generate_sentence('welcome', 400)}</div>"
        f"<div><div><h2>{blocks[0]}</h2>{''.join(f'<p>{block}' for block in blocks[1:])}"
        f"<div>{generate_sentence('tell a friend')}</div></div>"
        f"<div><a href='/{page_number}'>{generate_sentence(f'teaser {page_number}')}</a></div></div>"
        f"<div><p>{generate_sentence('legal', 60)}</p><div>served {page_number}</div></div>"
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    def extract_article(page):
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", body))
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    data_dir = data_root / "sf0.01"
    expected = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_table_rows(data_dir, "pages")
    ]
    assert to_multiset(page_texts(spark, str(data_dir))) == to_multiset(
        (*row, len(row[2])) for row in expected
    )


def test_entropy_removes_boilerplate_without_markup_hints(spark, any_size):
    articles = [
        [generate_sentence(f"{n}/{k}") for k in range(2 + n % 3)] for n in range(12)
    ]
    cases = [
        (
            f"https://user@{'Plain' if n % 2 else 'plain'}.test:80/{n}",
            make_unmarked_page(n, blocks),
            blocks,
        )
        for n, blocks in enumerate(articles)
    ]
    other_host_blocks = [generate_sentence("welcome", 400)]
    assert_extracts(
        spark,
        [
            *cases,
            ("http://other.test", f"<div><p>{other_host_blocks[0]}", other_host_blocks),
        ],
    )


def test_removes_dynamic_text_outside_main_branch(spark):
    def make_page(n, title, first, second):
        return (
            f"<div class='k1'><h1>The site</h1>{generate_sentence(f'advert {n}')}</div><div class='k2'>"
            f"<div class='k3'><div><h2>{title}</h2></div><div><p>{first}</div><p>{second}</div>"
            f"<div class='k4'><h3>{n} replies</h3><p>{generate_sentence(f'reply {n}')}</div></div>"
        )

    articles = [
        [generate_sentence(n, 5), generate_sentence(-n, 70), generate_sentence(n + 0.5)]
        for n in range(1, 7)
    ]
    assert_extracts(
        spark,
        [
            ("//b.test", make_page(n, *blocks), blocks)
            for n, blocks in enumerate(articles)
        ],
    )


def test_node_importance_is_entropy_across_host_pages(spark):
    pages = [
        f"<div><{tag}>{n}</{tag}></div><p>same"
        for n, tag in enumerate(["h2", "h3"] * 2)
    ]
    parsed_df = parse_pages(
        create_df(spark, [(1, "http://a.test/", page) for page in pages], SCHEMA)
    )
    nodes = (
        style_trees(parsed_df)
        .select("pages", "styles", "presentation", "content")
        .collect()
    )
    assert sorted(tuple(round(value, 3) for value in node) for node in nodes) == [
        (2, 1, 0, 1),
        (2, 1, 0, 1),
        (4, 1, 0, 0),
        (4, 1, 0, 0.139),
        (4, 2, 0.5, 0),
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    blocks = [generate_sentence(1), generate_sentence(2)]
    page = f"<div class='ad'>{{}}</div><div><p>{blocks[0]}<p>{blocks[1]}</div>"
    assert_extracts(
        spark, [("http://copies.test/", page.format(n), blocks) for n in range(9)]
    )


def test_single_page_host_falls_back_to_markup_hints(spark):
    page = f"""<html><head><title>t</title><style>p{{}}</style><body class="sidebar">
        <form><div class="has-sidebar"><header><h1>Site</h1></header><nav>menu</nav>
        <div id="cookieNotice">cookies</div><script>"<p>no</p>"</script><!-- <p>no -->
        <article><header><h1><a href="/">A &amp; B</a></h1></header><p>{generate_sentence(1)}
        <p>in<b>line</b>&#233;&nbsp;\n <a href="/x">link</a><br>next<span hidden>no</span>
        <div class="ad-slot">buy</div><form><p>sign up<button>go</button></form>
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table>tail &lt;p&gt;
        <section class="comments"><article><p>first!</article></section></article>
        <div>elsewhere</div><aside>more</aside><footer>legal</footer></div></form>"""
    blocks = [
        "A & B",
        generate_sentence(1),
        "inlineé link next",
        "one",
        "two",
        "a",
        "b",
        "tail <p>",
    ]
    assert_extracts(spark, [("http://one.test/", page, blocks)])


def test_handles_edge_case_pages(spark):
    long_article = [generate_sentence(n, 40) for n in range(9000)]
    cases = [
        ("http://a.test", None, []),
        ("http://a.test", "", []),
        (
            "http://a.test",
            "<nav>only</nav><article></article><footer>chrome</footer>",
            [],
        ),
        (None, "bare text", ["bare text"]),
        ("not a url", "<![odd[x]]></div></b><p>stray", ["stray"]),
        ("http://deep.test", "<div>" * 3000 + "deep", ["deep"]),
        (
            "http://long.test",
            "".join(f"<p>{block}" for block in long_article),
            long_article,
        ),
    ]
    assert_extracts(spark, cases)


def test_preserves_null_ids_and_duplicate_rows(spark):
    pages_df = create_df(
        spark, [(None, None, "<p>x")] * 2 + [(1, "http://a.test", "<p>y")] * 3, SCHEMA
    )
    expected = [(None, None, "x")] * 2 + [(1, "http://a.test", "y")] * 3
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(expected)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from("< </ > <![ <!-- &# ; p div a li td h1 svg x".split() + [" "])
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    _, nodes, _, blocks = parse_page("".join(fragments))
    assert all(parent < index for index, (_, parent, *_) in enumerate(nodes))
    assert all(
        node < len(nodes) and text == " ".join(text.split()) for node, text in blocks
    )
