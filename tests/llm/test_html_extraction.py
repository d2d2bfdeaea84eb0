"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

import pytest

from strongroom.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import prose
from tests.support import to_multiset, create_df

A, B, C = (prose(seed, 60) for seed in range(3))
LONG = prose(9, 400)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

PAGES = {
    "density alone": (
        f"<div>{LINKS}</div><div>Buy now</div><div><h1>Title</h1><p>{A}<p>{B}</div><div>Legal <a>terms</a></div>",
        f"Title {A} {B}",
    ),
    "heading beside the body": (
        f"<div><div>{LINKS}</div><div><h1>Title</h1><div><p>{A}<p>{B}<p>{C}</div></div><div>Legal</div></div>",
        f"Title {A} {B} {C}",
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td><p>{A}<p>{B}<tr><td>Legal <a>terms</a></table>",
        f"{A} {B}",
    ),
    "declared boilerplate": (
        f"<header><h1>Site</h1></header><div id=cookieNotice>{LONG}</div><main><article><header><h1>Title</h1></header>"
        f"<p>{A}<div class='ad-slot'>Buy</div><aside>{C}</aside><p hidden>No<p>{B}<form>Mail<input></form></article>"
        f"<section class=comments><article><p>{LONG}</article></section></main><footer>{LONG}</footer>",
        f"Title {A} {B}",
    ),
    "sections": (
        f"<div>{LINKS}</div><div><section><p>{A}<p>{B}<p>{C}</section><section><h2>End</h2><p>Bye</section></div>",
        f"{A} {B} {C} End Bye",
    ),
    "split by a link list": (
        f"<div><p>{A}<p>{B}</div><div>{LINKS}</div><div><p>{C}<p>{A}</div>",
        f"{A} {B} {C} {A}",
    ),
    "long quotation": (
        f"<article><p>Said:<blockquote><p>{A}<p>{B}<p>{C}</blockquote></article>",
        f"Said: {A} {B} {C}",
    ),
    "link list within": (
        f"<article><p>{A} <a>see</a><div>{LINKS}</div><p><a>Source</a></article>",
        f"{A} see Source",
    ),
    "lists and tables": (
        f"<article><p>{A}<ul><li>x<li>y</ul><table><tr><td>1<td>2</table></article>",
        f"{A} x y 1 2",
    ),
    "suspect wrapper": (
        f"<form><div class='sidebar-left'><main><p>{A}</main></div></form>",
        A,
    ),
    "unnamed comments": (
        f"<article><h1>Title</h1><p>{A}</article><div><p>{LONG}<p>{LONG}</div>",
        f"Title {A}",
    ),
    "unnamed comments in the main content": (
        f"<main><article><h1>Title</h1><p>{A}</article><div><p>{LONG}<p>{LONG}</div></main>",
        f"Title {A}",
    ),
    "article under the site's title": (
        f"<header><h1>Site</h1></header><article><h2>Title</h2><p>{A}</article><div><p>{LONG}<p>{LONG}</div>",
        f"Title {A}",
    ),
    "body beside the declared article": (
        f"<article><h1>Title</h1><p>{A}</article><div>{LINKS}</div><div itemprop=articleBody><p>{B}<p>{LONG}</div>",
        f"Title {A} {B} {LONG}",
    ),
    "continued in the article's style": (
        f"<div><article class=story><h1>Title</h1><p>{A}</article></div>{LINKS}<div class=story><p>{B}<p>{C}</div>"
        f"<div class=story><p>Legal</div><article class=story><h1>Next</h1><p>{A[:300]}</article><div><p>{LONG}</div>",
        f"Title {A} {B} {C}",
    ),
    "dense part beside an untitled article": (
        f"<article><p>{A}<p>{B}<p>{C}</article><div>{LINKS}</div><div><p>{C}<p>{A}</div><div>Legal</div>",
        f"{A} {B} {C} {C} {A}",
    ),
    "teaser": (
        f"<div><p>{A}<p>{B}</div><div><article><h2><a>Next</a></h2><p>Read on</article></div>",
        f"{A} {B}",
    ),
    "title apart from the body": (
        f"<main><article><h1>Title</h1></article><div><p>{A}</div></main>",
        f"Title {A}",
    ),
    "main by role": (f"<div><p>{LONG}</div><div role=main><p>{A}</div>", A),
    "header of the main content": (
        f"<main><header><h1>Title</h1></header><p>{A}</main>",
        f"Title {A}",
    ),
    "inner articles": (
        f"<article><h1>Title</h1><p>{A}<article><p>{LONG}</article></article>",
        f"Title {A}",
    ),
    "comments by their heading": (
        f"<div><h1>Title</h1><p>{A}</div><div><h3>2 Comments</h3><p>{LONG}<p>{LONG}</div>",
        f"Title {A}",
    ),
    "form around the page": (
        f"<form><nav>{LINKS}</nav><div><h1>Title</h1><p>{A}<p>{B}</div></form>",
        f"Title {A} {B}",
    ),
    "wrapper named after the layout": (
        f"<div class=layout-sidebar><div><h1>Title</h1><p>{A}</div><div class=sidebar><p>{LONG}</div></div>",
        f"Title {A}",
    ),
    "header and notice": (
        f"<div id=header><h1>Site</h1><p>Hi</div><div id=modal><h1>Note</h1><p>{A}</div>",
        "",
    ),
    "anchors and code": (
        f"<article><h2 id=social-life>Social life</h2><p>{A}<pre>x <span class=comment># one</span></pre></article>",
        f"Social life {A} x # one",
    ),
    "inline markup": (
        "<p>un<b>bro</b>ken\n\t x<br>y<!-- no --></p><p>z",
        "unbroken x y z",
    ),
    "references": ("<p>a&nbsp;&amp;lt; &#x41;&eacute; R&D", "a &lt; Aé R&D"),
    "scripts": (
        "<title>No</title><style>p{}</style><script>a='</p><p>no'</script><p><b>yes<p>too</i>",
        "yes too",
    ),
    "plain text": ("just 1 < 2", "just 1 < 2"),
    "nothing": (f"<nav>{LINKS}</nav><article></article><footer>Legal</footer>", ""),
    "deep": ("<div><i>" * 20_000 + "bottom", "bottom"),
    "cut off": (f"<article><p>{A}</p><![odd <a href='", A),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    html, expected = PAGES[name]
    assert extract_page_text(html) == expected


def test_extracts_text_for_every_row_and_preserves_other_columns(spark):
    schema = "`page.id` long, text int, html string, other_0 string"
    pages_df = create_df(
        spark,
        schema,
        [
            (1, 5, "<p>a", "x"),
            (1, 5, "<p>a", "x"),
            (None, None, None, None),
            (3, 5, "", "y"),
        ],
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["page.id", "other_0", "text"]
    assert to_multiset(result_df) == to_multiset(
        [(1, "x", "a"), (1, "x", "a"), (None, None, ""), (3, "y", "")]
    )
    assert extract_main_text(create_df(spark, schema, [])).collect() == []
