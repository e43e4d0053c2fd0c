"""Tests for main text extraction on synthetic sites and for inferred wrappers as regular expressions."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.extraction import extract_main_text, infer_wrappers, parse_pages
from flightlens.llm.markup import TextBlock, StartTag, tokens
from flightlens.llm.wrappers import generalise_wrapper, infer_page_shape
from tests.llm.support import (
    SCHEMAS,
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <p>By {noise}</p></header>{body}<div class="share-bar">{noise}</div><footer>{noise}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><aside>{noise}</aside>""",
    "classes": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie_notice">{noise}</div>
        <div class="post-{number}"><h1>{title}</h1><div class="ad">{noise}</div>{body}<form><p>{noise}</p></form></div>
        <div class="comment-list"><p>{comment}</p></div></div>""",
    "opaque": """<div class="qa">{menu}</div><div class="qb"><p>{standing}</p></div><div class="qc"><div class="qd">
        <h1>{title}</h1>{body}<div class="qe">Sign up for our letter</div><ul>{menu}</ul></div><div class="qf">{noise}
        </div></div><div class="qg">{records}</div>""",
    "bare": """<div><ul>{menu}</ul></div><div><h1>{title}</h1><div>{body}</div></div><div>{records}</div>
        <div>{standing}</div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>All rights kept</table></form>""",
}

HTML_FRAGMENTS = st.sampled_from(
    ["<p>a</p>", "<h2>b</h2>", "<div>", "</div>", "c", "<li>"]
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "only  text\n a < b &amp; c": "only text a < b & c",
    "<nav>menu</nav><footer>foot</footer>": "",
    "<ARTICLE><P>un<B>closed<BR>line<P>caf&eacute;&nbsp;&#x1F642; &amp;lt;</ARTICLE>": "unclosed line café 🙂 &lt;",
    "<title>t</title><p title='a>b'>x<!-- <p>c</p> -->y<script>'</p>'</script><style>p{}</style>z": "xyz",
    "<article><p>a <a href=x>link</a> in text<span class=ad>buy</span></p><p hidden>h</p>": "a link in text",
    "<article><p>a list<ul><li>b<li>c": "a list b c",
    "<p>cut off<script>never closed": "cut off",
    "<p>cut off <a href='never closed": "cut off",
    "</div></p>stray &#" + "9" * 5000 + ";": "stray �",
    "<div>" * 5000 + "deep": "deep",
    "<article>"
    + "<h2>head</h2><p>a</p><p>b</p>" * 20_000: " ".join(["head a b"] * 20_000),
}


def generate_site_page(layout: str, page_id: int) -> tuple[str, str]:
    title = f"Title {page_id}"
    paragraphs = [generate_text(10 * page_id + i, 40) for i in range(1 + page_id % 4)]
    page = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="\n".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f"<li><a href='/{i}'>Entry {page_id + i}</a></li>"
            for i in range(2 + page_id % 3)
        ),
        noise=generate_text(-page_id, 8),
        comment=generate_text(-page_id, 300),
        standing=generate_text(0, 400),
        records="".join(
            f"<div><h4>Reader {n}</h4><p>{generate_text(n - page_id, 60)}</p></div>"
            for n in range(page_id % 5)
        ),
    )
    return page, " ".join(" ".join([title, *paragraphs]).split())


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(3)


def induce_wrapper_expression(*pages: str) -> str:
    wrapper, *other_shapes = (infer_page_shape(tokens(page))[0] for page in pages)
    for shape in other_shapes:
        generalise_wrapper(wrapper, shape)
    return wrapper.expression()


def serialize_page(page: str) -> str:
    serialized, open_tags = "", []
    for token in tokens(page):
        if isinstance(token, StartTag):
            open_tags.append(token.tag)
            serialized += f"<{token.tag}>"
        else:
            serialized += (
                "#text" if isinstance(token, TextBlock) else f"</{open_tags.pop()}>"
            )
    return serialized


def test_mismatches_become_optional_and_repeated_groups():
    first_page = "<h1>a</h1><ul><li>b</ul><h2>c</h2><p>d"
    second_page = "<ul><li>a<li>b</ul><h2>c</h2><p>d<p>e<h2>f</h2><p>g"
    expected = (
        "(<h1>#text</h1>)?<ul>(<li>#text</li>)+</ul>(<h2>#text</h2>(<p>#text</p>)+)+"
    )
    assert induce_wrapper_expression(first_page, second_page) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(HTML_FRAGMENTS, max_size=9), min_size=1, max_size=4))
def test_inferred_wrapper_matches_all_input_pages(page_fragments):
    pages = ["".join(fragments) for fragments in page_fragments]
    pattern = induce_wrapper_expression(*pages)
    assert "|" not in pattern and all(
        re.fullmatch(pattern, serialize_page(page)) for page in pages
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(spark, layout):
    site_pages = {
        page_id: generate_site_page(layout, page_id) for page_id in range(1, 25)
    }
    pages_df = create_pages_df(
        spark,
        [
            (page_id, f"https://site.example/{page_id}", page)
            for page_id, (page, _) in site_pages.items()
        ],
    )
    assert dict(
        collect_row_counts(extract_main_text(pages_df), "page_id", "text").keys()
    ) == {n: text for n, (_, text) in site_pages.items()}


def test_infers_multiple_wrappers_for_host_with_many_page_shapes(spark):
    site_pages = [generate_site_page("semantic", page_id) for page_id in range(12)]
    rows = [
        (n, f"HTTP://user@Site.example:80/{n}", f"{page}<aside><x{n}>")
        for n, (page, _) in enumerate(site_pages)
    ]
    wrappers_df = infer_wrappers(
        parse_pages(create_pages_df(spark, rows)), shapes_per_wrapper=3
    ).filter("wrapper is not null")
    assert collect_row_counts(wrappers_df, "host")["site.example",] > 1
    assert collect_row_counts(
        extract_main_text(create_pages_df(spark, rows), 3), "text"
    ) == Counter((text,) for _, text in site_pages)


def test_extracts_article_from_duplicate_pages(spark):
    page, text = generate_site_page("semantic", 2)
    assert collect_row_counts(
        extract_main_text(create_pages_df(spark, [(None, None, page)] * 5))
    ) == {(None, None, text): 5}


def test_edge_case_pages(spark):
    rows = [
        (page_id, f"//host{page_id}", page)
        for page_id, page in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = (
        extract_main_text(with_conflicting_columns(create_pages_df(spark, rows)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == list(SINGLE_PAGE_CASES.values())


def test_empty_table(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, large_dir):
    expected = Counter()
    for page_id, url, page in read_parquet_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(queries.page_texts(spark, large_dir)) == expected
