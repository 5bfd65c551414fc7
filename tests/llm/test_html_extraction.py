"""Tests for main text extraction from synthetic pages with various layouts and from malformed HTML."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedtide.llm import plans
from feedtide.llm.html_extraction import main_text, with_main_text
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import prose, read_sample_table, with_conflicting_columns
from tests.support import assert_rows_equal, get_dataset_path

BLOCKS = [
    "Title",
    *(prose(seed, 40).replace(" the ", ", the ") for seed in range(4)),
    "Bye.",
]
TITLE = "<h1>Title</h1>"
START, REST = (
    "".join(f"<p>{block}</p>" for block in blocks)
    for blocks in (BLOCKS[1:4], BLOCKS[4:])
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you may like</a>'
    for n in range(30)
)
USER_COMMENTS = "".join(
    f"<div><b>ann</b><p>Well, yes, no, {prose(seed, 60)}</p></div>"
    for seed in range(20, 40)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{TITLE}<p>By Ann</header>{START}<aside>{prose(9)}</aside>{REST}<footer>Tags</footer></article>
        <section id=comments>{USER_COMMENTS}</main>""",
    "telling names": f"""<body class="has-sidebar"><div class=cookieNotice>{prose(9)}</div><div id=header>Site</div>
        <div class="post">{TITLE}{START}<div class="ad-slot">Buy, buy</div>{REST}</div><div class=comments>{USER_COMMENTS}""",
    "no hints": f"<div><div>{LINKS}</div><div><div>{TITLE}{START}{REST}</div></div><div><p>{prose(9, 20)}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{START}{REST}<tr><td>All rights reserved</table>",
    "split by an advert": f"<div>{TITLE}<div class=a>{START}</div><div class=b>Buy now</div><div class=a>{REST}</div>",
    "sections": f"<div>Welcome</div><article>{TITLE}<section>{START}</section><section>{REST}</section></article>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div>",
    "all in a form": f"<form><div>{TITLE}{START}{REST}<ul>{LINKS}</ul><button>Send</button></div></form>",
    "hidden parts": f"""{TITLE}{START}<p hidden>a<p style="display: none">b</p><script>"</p><p>c"</script><!-- <p>d -->
        <form><p>Sign up, now</form><svg><text>e</text></svg>{REST}<span class=sponsored>f<span>g</span>h</span>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<P title='a>b'> x&amp;lt;\n<B>y</B>z&nbsp;&#x1F600;<br>1 < 2 <p>&copy",
            "x&lt; yz 😀 1 < 2\n\n©",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut <a href='/x", "cut"),
        ("</div></p>stray<![if x]><!-- never closed <p>hidden", "stray"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        (f"<nav>{LINKS}</nav><footer>All rights reserved</footer>", ""),
        (
            "<div><article>first</article></div><div><article>other</article></div>",
            "first",
        ),
    ],
    ids=range(7),
)
def test_handles_entities_whitespace_malformed_html_and_ties(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize("filler", ["<div>", "<b>", "</p>", "<li><ul>", "<a b='", "<!"])
def test_parses_deeply_nested_or_unterminated_html_in_linear_time(filler):
    assert main_text("<p>text</p>" + filler * 50_000) == "text"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <nav> </nav> <svg> </svg> <br> < > & x , <a".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_long_and_duplicate_pages_with_conflicting_columns(spark):
    pages = [
        (None, None),
        (1, ""),
        (2, "<p>é"),
        (2, "<p>é"),
        (3, "<p>one, two" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        create_arrow_dataframe(spark, pages, "page_id long, html string"),
        "text",
        "n_chars",
    )
    long_text = "\n\n".join(["one, two"] * 50_000)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "é", 1),
        (2, "é", 1),
        (3, long_text, len(long_text)),
    ]
    assert_rows_equal(with_main_text(pages_df).drop("html"), expected)
    assert_rows_equal(with_main_text(pages_df.limit(0)), [])


def test_extracts_article_blocks_from_sample_pages(spark):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_sample_table("pages")
    ]
    assert_rows_equal(
        plans.page_texts(spark, get_dataset_path("sf0.01")).select("page_id", "text"),
        expected,
    )
