"""Tests for article extraction and boilerplate removal. All sites and comments are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm.html_templates import extract_main_text, extract_page_text
from hoistway.llm.reports import page_texts
from tests.llm.support import generate_words
from tests.support import assert_rows_equal, get_physical_plan

PAGES_SCHEMA = "url string, html string"
MENU = "".join(f'<a href="/{name}">{name}</a> ' for name in ("home", "news", "about"))
HTML_FRAGMENTS = (
    '< > </ <p> </p> <li> <td> <h1> <article> </div> <nav> a " = & x <!-- script'
)
BOILERPLATE_TEXT = "This site is provided as it is, without any promise. " * 20
UNLABELED_COMMENT_HTML = (
    f"<div class=c><div class=d>A reader</div><p>{BOILERPLATE_TEXT}</div>"
)


def generate_sentence(seed, length=30):
    return " ".join(generate_words(seed, length))


def unnamed_page(number):
    """Return the HTML and article text of a page that is mostly boilerplate, with no semantic markup."""
    blocks = [
        generate_sentence(number, 4),
        generate_sentence(number + 100, 90 if number else 3),
        generate_sentence(-number),
    ]
    page = f"""<body><div class=a>{MENU}</div><div class=b><p>{BOILERPLATE_TEXT}</div>
        <div class=c><h2>{blocks[0]}</h2><p>{blocks[1]}<div class=d>Tell your friends!</div>
        <p>{blocks[2]}</div><div class=e><p>{generate_sentence(number + 300, 50)}</div>"""
    return page, "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        ("<P>a<B>b</b>\n c<br>d<p>&lt;p&gt;", "ab c d\n\n<p>"),
        ("&#233;&#x1F642;&nbsp;&amp;lt;", "é🙂 &lt;"),
        (
            '<title>t</title><script>a="</p><!--"</script><style>p{}</style><!-- <p>x --><p>y',
            "y",
        ),
        ('<p title="a>b">kept<svg><text>no</text></svg><script>never closed', "kept"),
        (
            "<nav>menu</nav><div class='ad-slot'>buy</div><article></article><footer>c</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><div id=cookieNotice>We use</div><main><article>"
            "<header><h1>Title</h1><p>By us</header><p>One<aside>also</aside><ul><li>a<li>b</ul>"
            "<form><label>Mail</label></form><table><tr><td>c<td>d</table></article>"
            f"<section class=comments><article><p>{BOILERPLATE_TEXT}</article></section></main>",
            "Title\n\nOne\n\na\n\nb\n\nc\n\nd",
        ),
        (
            f"<form><div class='has-sidebar'><div>{MENU}</div><h1>Title</h1><div class=story>"
            "<p>First <a href=/x>linked</a> part<p>Second part</div></div></form>",
            "Title\n\nFirst linked part\n\nSecond part",
        ),
        (
            "<div><div>short</div><div>a longer block</div></div>",
            "short\n\na longer block",
        ),
        (
            f"<table><tr><td>{MENU}<td>one<br>line<br> <br>two</table>",
            "one line\n\ntwo",
        ),
        (
            f"<h1>Title</h1><div class=a><p>{generate_sentence(1, 50)}<div><a href=/>Buy</a></div></div>"
            f"<div class=b><h3>Have your say</h3>{UNLABELED_COMMENT_HTML * 3}</div>",
            f"Title\n\n{generate_sentence(1, 50)}",
        ),
        (
            "<title>A headline | Site</title><div class=c1>Hi</div><div class=c2>A headline</div>"
            f"<div class=c3>{generate_sentence(1)}</div>",
            f"A headline\n\n{generate_sentence(1)}",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_text_without_template(page, text):
    assert extract_page_text(page, {}) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", *HTML_FRAGMENTS.split()])))
def test_parser_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments), {})
    assert text == text.strip()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_template_extracts_articles_without_semantic_markup(
    table, large_table_paths, broadcast_bytes
):
    pages, texts = zip(*map(unnamed_page, range(12)))
    urls = [
        f"https://{'Site' if i % 2 else 'site'}.example:8080/{i}" for i in range(12)
    ]
    actual = extract_main_text(
        table(PAGES_SCHEMA, *zip(urls, pages)), broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(actual.select("url", "text"), zip(urls, texts))
    assert extract_page_text(pages[0], {}) != texts[0]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_learns_one_template_per_host_layout(table, large_table_paths, broadcast_bytes):
    rows = []
    for number, layout in enumerate("x" * 12 + "y" * 10 + "z" * 6):
        page, text = unnamed_page(number)
        rows.append(
            (
                f"//site.example/{number}",
                page.replace("class=", f"class={layout}"),
                text,
            )
        )
    pages = table(f"{PAGES_SCHEMA}, article string", *rows)
    actual = extract_main_text(pages, broadcast_bytes=broadcast_bytes).collect()
    assert sum(row.text == row.article for row in actual) == len(actual) == 28


def test_duplicate_articles_and_shared_lines_are_not_boilerplate(table):
    def make_page(number, *blocks):
        return f"<div class=ad>{number}</div><article><p>{'<p>'.join(blocks)}</article>"

    shared_blocks = [generate_sentence(1), generate_sentence(2)]
    blocks_by_url = {f"//copies.example/{i}": shared_blocks for i in range(6)}
    blocks_by_url |= {
        f"//most.example/{i}": shared_blocks if i < 6 else [generate_sentence(i)]
        for i in range(9)
    }
    blocks_by_url |= {
        f"//line.example/{i}": [generate_sentence(i), "Common."][: 1 + (i < 7)]
        for i in range(9)
    }
    rows = [
        (url, make_page(i, *parts))
        for i, (url, parts) in enumerate(blocks_by_url.items())
    ]
    rows += [("//mirror.example/", "<p>All the same")] * 6
    expected = [
        (url, "\n\n".join(blocks_by_url.get(url, ["All the same"]))) for url, _ in rows
    ]
    assert_rows_equal(
        extract_main_text(table(PAGES_SCHEMA, *rows)).select("url", "text"), expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(table):
    long_text = "\n\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (None, "<p>no address", "no address"),
        ("not a url", None, ""),
        ("", "", ""),
        ("http://a.example/", "<p>" + long_text.replace("\n\n", "<p>"), long_text),
    ]
    df = table(
        f"{PAGES_SCHEMA}, host int, template int, TEXT int",
        *[(*row[:2], 1, 2, 3) for row in rows],
    )
    assert_rows_equal(extract_main_text(df), [(*row[:2], 1, 2, row[2]) for row in rows])
    assert extract_main_text(df.limit(0)).collect() == []


def test_report_extracts_every_sample_article(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = page_texts(spark, sample_dir)
    assert "hashpartitioning" not in get_physical_plan(actual)
    assert_rows_equal(actual, expected)
