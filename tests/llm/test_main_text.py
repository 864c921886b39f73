import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text
from whirlgauge.llm import queries
from whirlgauge.llm.corpus import read
from whirlgauge.llm.crf import LinearChainCRF
from whirlgauge.llm.html_blocks import extract_text_blocks
from whirlgauge.llm.main_text import DEFAULT_CRF, extract_main_text, train_extractor
from whirlgauge.session import create_small_df

PAGE_COLUMNS = "page_id long, url string, html string"

# Synthetic page layouts.
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><div class=cookie-notice><p>{x}</p></div><main><article>{article}"
    "<div class='ad-slot'>{x}</div><footer>{x}</footer></article><section id=comments><h2>Replies</h2>"
    "<article class=comment><p>{long}</p></article></section></main><aside><p>{x}</p></aside><footer>{x}</footer>",
    "<div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=post>{article}</div><div class=sidebar><p>{x}"
    "</p></div></div><div class=comments><p>{x}</p></div><form><label>Name</label><button>Send</button></form>",
    "<form id=page><table><tr><td>{menu}<td><div>{article}</div></table><div>&copy; {x}</div></form>",
    "<div role=navigation>{menu}</div><div role=main>{article}<div hidden>{x}</div></div><div><p>{x}</p></div>",
    "<div class=a1>{menu}</div><div class=b2>{x}</div><div class=c3><div class=d4>{article}</div><div class=e5>"
    "<article><h3><a href=/b>Next</a></h3><p>{x}</p></article></div></div><div class=f6><div><b>ann</b><p>{x}</p>"
    "</div><div><b>bo</b><p>{x}</p></div></div><div class=g7>&copy; {x}</div>",
    "<article class='post tag-legal comments-open'>{article}</article><div class=replies><p>{long}</p></div>",
]


def generate_page(n: int) -> tuple[str, str]:
    blocks = [
        generate_text(f"{n} {i}", size) + "."
        for i, size in enumerate([5, 60, 3, 30, 4, 8, 2, 45])
    ]
    article = "<h1>{}</h1><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>"
    parts = {
        "menu": MENU,
        "x": generate_text(n, 14) + ".",
        "long": generate_text(-n, 300),
        "article": article.format(*blocks),
    }
    return LAYOUTS[n % len(LAYOUTS)].format(**parts), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def field(spark, small_tables):
    return train_extractor(read(spark, small_tables, "pages"))


def test_page_texts_query_extracts_article_text(spark, small_tables):
    pages_df = read(spark, small_tables, "pages")
    actual = (
        queries.page_texts(spark, small_tables)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(actual) == 250
    for page in actual:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_crf_trained_from_zero_prior_extracts_same_text(spark, small_tables, field):
    pages_df = read(spark, small_tables, "pages")
    trained_crf = train_extractor(
        pages_df.filter("page_id < 100"), prior=LinearChainCRF({}, [[0, 0], [0, 0]])
    )
    held_out_df = pages_df.filter("page_id >= 100")
    assert (
        extract_main_text(held_out_df, trained_crf).collect()
        == extract_main_text(held_out_df, field).collect()
    )


def test_extractor_generalizes_to_unseen_layouts(spark, field):
    pages_df = create_small_df(
        spark, PAGE_COLUMNS, [(n, "url", generate_page(n)[0]) for n in range(12)]
    )
    actual = extract_main_text(pages_df, field).orderBy("page_id").collect()
    assert [page.text for page in actual] == [generate_page(n)[1] for n in range(12)]


def test_ground_truth_labels_override_heuristics(spark):
    def make_page_row(n: int) -> tuple:
        expected_text = f"{generate_text(n, 40)}\n\n{generate_text(n + 100, 20)}"
        quoted_text = generate_text(-n, 30)
        paragraphs = expected_text.replace("\n\n", "<p>")
        return (
            n,
            None,
            f"<article><p>{paragraphs}<blockquote>{quoted_text}</blockquote></article>",
            expected_text,
        )

    pages_df = create_small_df(
        spark, f"{PAGE_COLUMNS}, wanted string", map(make_page_row, range(30))
    )
    trained_crf = train_extractor(
        pages_df.filter("page_id < 20"), truth="wanted", max_pages=15
    )
    assert [row.text for row in extract_main_text(pages_df, trained_crf).collect()] == [
        make_page_row(n)[3] for n in range(30)
    ]


def test_handles_edge_case_rows(spark, field):
    long_text = generate_text("long", 50_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><script>document.write('<p>no</p>')</script>", ""),
        (
            "<article><p>a&amp;b&nbsp;&#x1D11E; <i>c</i>d<br>e\n\t&lt;p&gt;<!-- no --><![if x]>",
            "a&b 𝄞 cd e <p>",
        ),
        (f"<article>{'<div>' * 3000}<p>{long_text}", long_text),
    ]
    rows = [(None, None, markup) for markup, _ in cases * 2]
    pages_df = create_small_df(spark, PAGE_COLUMNS, rows).withColumns(
        dict.fromkeys(["text", "n_chars", "key"], F.lit(1.5))
    )
    for model in (field, train_extractor(pages_df)):
        assert extract_main_text(pages_df, model).collect() == [
            (None, None, text, len(text)) for _, text in cases * 2
        ]


def test_handles_empty_input(spark):
    pages_df = create_small_df(spark, PAGE_COLUMNS)
    assert train_extractor(pages_df) == DEFAULT_CRF
    assert extract_main_text(pages_df, DEFAULT_CRF).count() == 0


TAGS = "p div li td tr a b article nav svg button table br".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<p hidden>",
    "<![",
    "<!--",
    "<",
    "&#",
    "x",
    " ",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP), max_size=25).map("".join))
def test_text_blocks_are_non_empty_and_whitespace_normalized(markup):
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in extract_text_blocks(markup)
    )
