"""Tests that HTML extraction recovers the exact article text from synthetic site templates."""

from html import escape
from itertools import combinations, product, starmap
from random import Random

import pytest
from pyspark.sql import functions as F

from marketlake.llm.html_extraction import (
    Node,
    extract_main_text,
    induce_wrappers,
    extract_article_text,
    match_trees,
    parse_page,
)
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
TEMPLATES = {
    "semantic.example": """<!DOCTYPE html><html><head><title>{title}</title><script>var t="</p>";</script></head>
        <body><header><h1>Site</h1></header><nav><a href="/">{noise}</a></nav><!-- <p>gone</p> -->
        <div class="ad">{noise}</div><article><header><h1>{title}</h1></header>{body}
        <section id="comments"><p>{noise}</p></section></article><footer>{noise}</footer>""",
    # The next two have no markup identifying boilerplate; it can only be inferred from other pages of the same site.
    "unnamed.example": """<div>We use small files to remember you, and by staying you agree to that.</div>{optional}
        <div><div><a href="/a">{noise}</a> <a href="/b">More</a></div>
        <div><h1>{title}</h1><div>Tell your friends about this story.</div>{body}<p>Thanks for reading.</p></div></div>
        <div>All rights kept.</div><div>Visit 1{number}</div>""",
    "tables.example": """<table><tr><td>Weather<td>Sport<td>Money<tr><td>Our long history of honest reporting
        <td><h1>{title}</h1>{body}<td>Call us today</table>""",
    # The next four wrap the article in tags or class names that look like boilerplate.
    "layout.example": """<div class="content has-sidebar"><h1>{title}</h1>{body}</div><div class="sidebar">{noise}""",
    "forms.example": """<form><div>Search here</div><div><h2>{title}</h2>{body}</div></form><div>{noise}</div>""",
    "states.example": """<div class="post comments-open"><h2>{title}</h2>{body}</div>
        <div class="comment-list"><h3>Replies</h3>{body}{body}</div>""",
    "topics.example": """<svg viewBox="0 0 1 1" /><div>{noise}</div><div class="widget">
        <article class="post category-social"><h2>{title}</h2>{body}</article></div>""",
    "boxes.example": "<div>{noise}</div>" * 70
    + "<div><h1>{title}</h1>{body}</div>"
    + "<div>{number}</div>" * 9,
    "notices.example": "<h1>{title}</h1>{body}"
    + "".join(f"<p>{number}" for number in range(300)),
}


def generate_site_pages(host: str, count: int) -> list[tuple[str, str, str]]:
    """Return a (url, html, expected article text) tuple for each generated page."""
    rng, pages = Random(host), []
    for number in range(count):
        title, *paragraphs = (
            f"{generate_text(rng, 4)}\n{generate_text(rng, rng.choice([2, 100, 300]))} <&>".split(
                "\n"
            )
        )
        html_paragraphs = (
            escape(text).replace(" ", "  <b></b>", 1) for text in paragraphs
        )
        body = "".join(
            f"<p>{text}{rng.choice(['</p>', ''])}" for text in html_paragraphs
        )
        optional = rng.choice(["", "<div>Sale</div>"])
        html = TEMPLATES[host].format(
            title=title,
            body=body,
            noise=generate_text(rng, 9),
            optional=optional,
            number=number,
        )
        url = f"https://user@{rng.choice([host, host.upper()])}:80/{number}"
        pages.append((url, html, "\n".join([title, *paragraphs])))
    return pages


def test_extracts_articles_from_every_template(spark):
    _, duplicate_html, duplicate_text = generate_site_pages("semantic.example", 1)[0]
    long_text = "\n".join(f"Line {number}" for number in range(20_000))
    pages = [
        *(page for host in TEMPLATES for page in generate_site_pages(host, 24)),
        *[("http://copies.example/same", duplicate_html, duplicate_text)] * 20,
        (
            "http://long.example/",
            "".join(f"<div>{line}</div>" for line in long_text.split("\n")),
            long_text,
        ),
        ("http://unnamed.example/none", None, ""),
        ("http://unnamed.example/empty", "", ""),
        (
            "http://semantic.example/other",
            "<main><p>Another layout</main>",
            "Another layout",
        ),
        (None, duplicate_html, duplicate_text),
        ("not a url", "plain &amp; simple", "plain & simple"),
    ]
    pages_df = spark.createDataFrame(
        [(i, url, html) for i, (url, html, _) in enumerate(pages)], PAGES_SCHEMA
    ).repartition(5)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "salt", "wrapper", "page", "text"], F.lit("extra"))
    )

    rows = sorted(extract_main_text(pages_df, induce_wrappers(pages_df)).collect())

    assert [row.text for row in rows] == [text for _, _, text in pages]
    assert {(row.host, row.wrapper) for row in rows} == {("extra", "extra")}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&nbsp;\n b&#233;&#x1F600;<i>c</i><br>d", "a bé😀c\nd"),
        ("<p title='a > b'>1 < 2 &lt;p&gt; &amp;amp;</p>", "1 < 2 <p> &amp;"),
        (
            "<P>one<STYLE>p{}</STYLE><form>Name<input></form><p hidden>no</p><p>two<script>never closed",
            "one\ntwo",
        ),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul><p>f</article>", "a\nb\nc\nd\ne\nf"),
        (
            "<form><div class='has-sidebar'><main><p>kept</main><aside>no</aside></div></form>",
            "kept",
        ),
        (
            "<article><p>a<section id='market-share'><h2>b</h2><p>c</section><div id='share-bar'>no</div>",
            "a\nb\nc",
        ),
        (
            "<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>Some text</main>",
            "Title\nSome text",
        ),
        (
            "<article><ul class='x'><li><a href=a>no</a></ul><p>See:<ul><li><a href=b>one</a></ul>",
            "See:\none",
        ),
        (
            "<p>a <span class='ad'>buy <span>it</span> now</span>b<div class='google-ad'>no</div>",
            "a b",
        ),
        ("<nav>Home</nav><div class='ad'><p>Buy</div><footer><p>Ours</footer>", ""),
        ("<div class='one-ad'>first</div><div class='two-ad'>other</div>", "first"),
        pytest.param(
            "<div>" * 70 + "<nav><p>no</nav><p>kept<footer>no</footer>",
            "kept",
            id="deep furniture",
        ),
        ("</div></p>stray<!-- never closed", "stray"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            "A\N{REPLACEMENT CHARACTER}",
            id="long references",
        ),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_text(parse_page(html), Node("body", 0)) == text


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    a = parse_page("<h1></h1><div><p></p><ul></ul></div><pre></pre>")
    b = parse_page("<pre></pre><div></div><div><p></p><ul></ul></div><h1></h1>")

    assert match_trees(a, b) == (4, ((1, 2, ((0, 0, ()), (1, 1, ()))),))


def test_tree_matching_score_matches_brute_force():
    def generate_html_tree(depth: int) -> str:
        tags = rng.choices(["div", "section"], k=rng.randint(0, 4) if depth else 0)
        return rng.choice("xyz") + "".join(
            f"<{tag}>{generate_html_tree(depth - 1)}</{tag}>" for tag in tags
        )

    def find_best_score(a: Node, b: Node) -> int:
        mappings = (
            list(zip(left_nodes, right_nodes))
            for size in range(5)
            for left_nodes, right_nodes in product(
                combinations(a.children, size), combinations(b.children, size)
            )
        )
        valid = (
            pairs
            for pairs in mappings
            if all(left.label == right.label for left, right in pairs)
        )
        return (
            1
            + bool(a.texts.keys() & b.texts.keys())
            + max(sum(starmap(find_best_score, pairs)) for pairs in valid)
        )

    rng = Random(1)
    for _ in range(150):
        a, b = parse_page(generate_html_tree(2)), parse_page(generate_html_tree(2))
        assert match_trees(a, b)[0] == find_best_score(a, b)


@pytest.mark.parametrize("host", ["unnamed.example", "notices.example"])
def test_removing_unmarked_boilerplate_requires_wrapper(host):
    assert all(
        extract_article_text(parse_page(html), Node("body", 0)) != article
        for _, html, article in generate_site_pages(host, 24)
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)

    assert extract_main_text(pages_df, induce_wrappers(pages_df)).collect() == []
