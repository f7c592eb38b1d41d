"""Tests for wrapper induction on synthetic sites with known article text."""

import html
import random
import re

import pytest

from tests.helpers import sorted_table_rows
from tests.llm.corpora import sorted_rows, prose, table, with_conflicting_columns
from tillwright.llm.extraction import extract_articles
from tillwright.llm.html_trees import parse_page
from tillwright.llm.queries import article_texts
from tillwright.llm.wrappers import Slot, Wrapper, match_trees
from tillwright.operators.frames import literal_frame

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{advert}</div></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside>
        <footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div class="topMenu">{menu}</div>
        <div class="story"><h1>{title}</h1><div class="ad">{advert}</div>{body}</div>
        <div class="sidebar">{teaser}</div></div><div id="cookie">{notice}</div>""",
    "meaningless names": """<div class="qa">{menu}</div><div class="qb">{notice}</div>
        <div class="qc"><div class="qd"><h1>{title}</h1><div class="qe">{body}</div>
        <div class="qf">{notice}</div></div><div class="qg"><h3>{count} remarks</h3>{comments}</div>
        </div><div class="qh"><p>{teaser}</p></div>""",
    "no names": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}<p>{notice}</p>
        <ul><li><a href="/next">{teaser}</a></ul></div><div><p>{teaser}</p></div>""",
    "table": """<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}
        </table>""",
    "one big form": """<form><div>{menu}</div><div id="c"><h1>{title}</h1>{body}</div>
        <div id="d">{notice}</div><input><button>Send</button></form>""",
    "headline apart": """<div class="a"><h1>{title}</h1></div><div class="b">{advert}</div>
        <div class="c">{body}</div><div class="d"><p>{notice}</p></div>""",
    "posts inside": """<div>{menu}</div><div class="x"><h1>{title}</h1>{body}
        <h3>{count} remarks</h3>{comments}</div>""",
    "captioned insets": """<div class="x"><h1>{title}</h1><div class="y"><h4>Advertisement</h4>
        <p>{advert}</p></div>{body}<div class="z"><h3>Read on</h3><p>{teaser}</p></div></div>""",
    "column beside the body": """<div><h1>{title}</h1><div class="k1">{body}</div>
        <div class="k2"><p>{teaser}</p><p>{advert}</p></div></div><div>{notice}</div>""",
    "no headline": """<div class="with-sidebar"><div class="m">{menu}</div><div class="n">{body}
        </div><div class="o">{comments}{comments}{comments}{comments}</div></div>""",
}


def make_site_pages(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Generate (page HTML, expected article text) pairs for one site."""
    pages = []
    for page_id in range(n_pages):
        rng = random.Random(page_id)
        title = prose(("title", page_id), 5)
        paragraphs = [
            prose((page_id, n), rng.randint(20, 60)) for n in range(rng.randint(1, 6))
        ]
        comments = [
            f"<div><b>{prose((page_id, 'by', n), 1)}</b><p>{prose((page_id, 'on', n), 30)}</p></div>"
            for n in range(page_id % 4)
        ]
        body = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            menu=" ".join(
                f'<a href="/{word}">{word}</a>' for word in prose(page_id, 6).split()
            ),
            notice=prose("notice", 150),
            advert=prose(("advert", page_id), 8),
            teaser=prose(("teaser", page_id), 25),
            comments="".join(comments),
            count=len(comments),
        )
        page = f"<html><head><title>{title} - The Site</title></head><body>{body}"
        headline = [title] if "{title}" in LAYOUTS[layout] else []
        pages.append((page, "\n\n".join(headline + paragraphs)))
    return pages


def extract_with_wrapper(pages: list[str]) -> list[str]:
    trees = [parse_page(page) for page in pages]
    wrapper = Wrapper(trees)
    return ["\n\n".join(wrapper.article(*tree)) for tree in trees]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    pages, expected = zip(*make_site_pages(layout, 12), strict=True)
    assert extract_with_wrapper(pages) == list(expected)


@pytest.mark.parametrize("layout", ["semantic", "named"])
@pytest.mark.parametrize("copies", [1, 4])
def test_uses_markup_hints_for_single_distinct_page(layout, copies):
    page, expected = make_site_pages(layout, 3)[2]
    assert extract_with_wrapper([page] * copies) == [expected] * copies


@pytest.mark.parametrize(
    "form",
    [
        "<h1>{}</h1><p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><pre>{}",
        "<h1>{}</h1><section><h2>{}</h2><p>{}</section><section><h2>{}</h2><p>{}<ol><li>{}</ol>",
        "<h1>{}</h1><div class=lead><p>{}</p></div><div class=rest><p>{}<p>{}</div>",
        "<div class=h>{}</div><div class=t>{}</div><div class=t>{}</div><div class=t>{}</div>",
        "<h2>{}</h2>{}<br><br>{}<BR><BR>{}<table><tr><td>{}<td>{}</table>",
    ],
    ids=range(5),
)
def test_preserves_all_article_blocks(form):
    pages, expected = [], []
    for page_id in range(6):
        blocks = [prose((page_id, n), 20) for n in range(form.count("{}"))]
        header = f"<title>{blocks[0]}</title><div><a href=/>Home</a></div><div>All rights</div>"
        pages.append(
            f"{header}<div class=w><div class=a>{form.format(*blocks)}</div></div>"
        )
        expected.append("\n\n".join(blocks))
    assert extract_with_wrapper(pages) == expected


def test_tree_matching_preserves_order_and_hierarchy():
    def make_slot(label, *children):
        slot = Slot(label)
        slot.children = list(children)
        return slot

    def make_tree(label, *children):
        return label, children

    wrapper = make_slot(
        "r",
        make_slot("a"),
        make_slot("b", make_slot("x"), make_slot("y")),
        make_slot("c"),
    )
    n_matched, matches = match_trees(
        wrapper,
        make_tree("r", make_tree("b", make_tree("y")), make_tree("a"), make_tree("x")),
    )
    assert n_matched == 3
    assert matches == {
        0: (wrapper.children[1], {0: (wrapper.children[1].children[1], {})})
    }


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&#33;\n\t c<b>d</b><br>e<p>f", "a &lt; b! cd e\n\nf"),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<div>a<br> <br>b<span hidden>no<span>no</span>no</span></div>", "a\n\nb"),
        ("1 < 2 <![broken[ x ]> and </div> on", "1 < 2 and on"),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<article>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
    ],
    ids=range(6),
)
def test_parses_html_like_a_browser(page, expected):
    assert extract_with_wrapper([page]) == [expected]


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    long_text = prose("long", 200_000)
    expected = [
        (page_id, f"https://{host}.example/{page_id}", *page)
        for host, layout, n_pages in [("big", "no names", 150), ("small", "table", 4)]
        for page_id, page in enumerate(make_site_pages(layout, n_pages))
    ] + [
        (None, None, "<p>no address", "no address"),
        (1, "not a url", None, ""),
        (2, "", "", ""),
        (3, "http://long.example", f"<p>{long_text}", long_text),
        *[(4, "http://twice.example", "<p>again", "again")] * 2,
    ]
    pages = with_conflicting_columns(
        literal_frame(spark, [row[:3] for row in expected], PAGE_SCHEMA)
    )
    actual = sorted_table_rows(extract_articles(pages, cohort_pages=10))
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in expected
    )
    assert extract_articles(pages.limit(0)).count() == 0


def test_extracts_article_elements_from_sample_pages(spark, small_shop):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in table(small_shop, "pages", "page_id", "html")
    ]
    actual = sorted_table_rows(article_texts(spark, small_shop).drop("url"))
    assert actual == [(page_id, text, len(text)) for page_id, text in sorted(expected)]
