"""Test article extraction from synthetic page templates, with and without host-level consensus."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milewright.llm.html_extraction import extract_main_text
from milewright.llm.page_outline import parse_outline
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
HTML_FRAGMENTS = "<p>,</p>,<div>,</div>,<td>,<li>,<a href>,</a>,<form>,<header>,<h1>,<svg>,</svg>,<!--,<![,<,>,&,x".split(
    ","
)
TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body><header><h1>Site</h1></header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1>
        <p>By someone</p></header>{body}<aside>{other}</aside><form><label>Mail</label></form></article>
        <section id="comments"><article><p>{other}</p></article></section></main><footer>{other}</footer>""",
    "classes": """<body class="has-sidebar"><div class="cookie-notice">{other}</div><div id="wrap">
        <div class="post post-{n}"><h1>{title}</h1>
        <div class="entry-content">{body}<div class="adSlot">Buy</div></div></div>
        <div class="sidebar"><p>{other}</div><div class="comment-list"><p>{other}</div></div>""",
    "table": "<table><tr><td><ul>{links}</ul><td><h2>{title}</h2>{body}<tr><td>All rights reserved</table>",
    "page_wide_form": '<form><div class="menu">Home</div><div class="x"><h1>{title}</h1>{body}</div></form>',
    "unmarked": """<div class="a"><ul>{links}</ul></div><div class="b"><h2>{title}</h2>{body}</div>
        <div class="c">{rest}</div>""",
    "wrapper_named_for_its_sidebar": """<div class="top"><h1>Site</h1></div><div class="layout-sidebar-left">
        <div class="sidebar">{other}</div><main><h2>{title}</h2>{body}</main><div id="comments">{other}</div></div>""",
    "article_named_for_its_comments": """<article class="post comments-open"><h1>{title}</h1>{body}</article>
        <div id="comments"><article><p>{other}</article></div>""",
    "form_with_long_footer": '<form><div id="content"><h1>{title}</h1>{body}</div><div id="footer">{other}</div>',
    "site_name_in_header_content": """<div class="header"><div class="header-content"><h1>Site</h1>{other}</div></div>
        <div class="post"><h2>{title}</h2>{body}</div>""",
    "nested_header": "<article><div><header><h2>{title}</h2></header>{body}</div></article><footer>{other}</footer>",
    "nested_articles": "<article><h1>{title}</h1>{body}<section><article><p>{other}</article></section></article>",
    "long_teaser": "<main><article><h1>{title}</h1>{body}</article><article><h3>More</h3><p>{other}</article></main>",
    "doubled_article": "<article><article><h2>{title}</h2>{body}</article></article><footer>{other}</footer>",
    "body_as_inner_article": "<article><h1>{title}</h1><article>{body}</article></article>",
    "teaser_in_sidebar": """<div><h2>{title}</h2>{body}</div>
        <div class="sidebar"><article><h1>More</h1><p>A teaser</article></div>""",
    "unmarked_teaser": '<div class="post"><h1>{title}</h1>{body}</div><article><h1>More</h1><p>A teaser</article>',
    "site_name_in_content": '<div id="content"><h1>Site</h1><p>Motto</p><article><h2>{title}</h2>{body}</article>',
    "title_before_body": '<div><h1>{title}</h1><div class="entry-content">{body}</div></div>',
    "joined_names": """<div id="content"><h1>{title}</h1>{body}<div class="sharebar">Share</div>
        <ol class="commentlist"><li><p>{other}</ol></div>""",
}


def make_page(template, n, rest="Small print"):
    paragraphs = [prose(10 * n + i, 12) for i in range(3)]
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = TEMPLATES[template].format(
        n=n, title=f"Title {n}", body=body, links=LINKS, other=prose(0, 400), rest=rest
    )
    return html, "\n".join([f"Title {n}", *paragraphs])


def extract_page_text(html):
    blocks, best_path, block_ranges = parse_outline(html)
    start, length = block_ranges.get(best_path, (0, 0))
    return "\n".join(blocks[start : start + length])


def run_extraction(spark, rows):
    return extract_main_text(
        with_conflicting_columns(
            make_df(spark, rows, "page_id long, url string, html string")
        )
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_single_page(template):
    html, article = make_page(template, 1)
    assert extract_page_text(html) == article


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>A &amp;\n  <b>b</b>c&#33; &lt;i&gt;<br>d<p> \t</p><p>e &amp",
            "A & bc! <i>\nd\ne &",
        ),
        (
            "<article><p><b>open<br><p>next</b> one</p><ul><li>x<li>y</ul>z</article>out",
            "open\nnext one\nx\ny\nz",
        ),
        (
            "<div><p>seen<span hidden>no</span><p style='display: none'>no<p>too</div><a href='cut",
            "seen\ntoo",
        ),
        (
            "<div><section><p>a much longer part</section><section><p>end</section></div>",
            "a much longer part\nend",
        ),
        (
            "<main><h2 id='related'>Related</h2><pre><span class='comment'># kept</span></pre></main>",
            "Related\n# kept",
        ),
        ("<nav>only a menu</nav><!-- and a comment --><![odd[ section ]]>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<b><div>" + "<span>" * 100_000 + "</b>" * 100_000 + "stray", "stray"),
    ],
    ids=[
        "references",
        "unclosed",
        "hidden",
        "sections",
        "anchors",
        "no_article",
        "deep",
        "stray_ends",
    ],
)
def test_parses_markup_into_text_blocks(html, text):
    assert extract_page_text(html) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_host_consensus_corrects_page_with_unmarked_comment_thread(
    spark, either_limits
):
    misleading_html, article = make_page("unmarked", 99, rest=prose(1, 500))
    pages = [
        make_page(template, n) for n, template in enumerate(["unmarked", "classes"] * 4)
    ]
    rows = [
        (n, f"https://User@Host.example:8080/{n}", html)
        for n, (html, _) in enumerate(pages)
    ]
    rows += [
        (98, "http://host.example?q", misleading_html),
        (99, "http://other.example/", misleading_html),
    ]
    assert collect_sorted_tuples(
        run_extraction(spark, rows), "page_id", "text", "by_consensus"
    ) == [
        *((n, text, True) for n, (_, text) in enumerate(pages)),
        (98, article, True),
        (99, prose(1, 500), False),
    ]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (None, "//h/", "😀 é"),
        (3, "//h/", long_text),
        (3, "//h/", long_text),
    ]
    expected = [
        (page_id, url, html or "", len(html or "")) for page_id, url, html in rows
    ]
    assert Counter(
        collect_sorted_tuples(
            run_extraction(spark, rows), "page_id", "url", "text", "n_chars"
        )
    ) == Counter(expected)


def test_rare_template_retains_consensus_on_large_host(spark, either_limits):
    pages = [make_page("unmarked", n) for n in range(4)] + [
        make_page("unmarked", 4, rest=prose(1, 500))
    ]
    pages += [make_page("title_before_body", n) for n in range(5, 600)]
    rows = [(n, f"https://host.example/{n}", html) for n, (html, _) in enumerate(pages)]
    expected = [(n, text, True) for n, (_, text) in enumerate(pages)]
    assert (
        collect_sorted_tuples(
            run_extraction(spark, rows), "page_id", "text", "by_consensus"
        )
        == expected
    )
