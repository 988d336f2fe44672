import pytest

from newslake.llm.main_text import extract_main_text, with_main_text

LONG = "A sentence of the article with quite a few words in it, so that it is dense. " * 3
SHORT = LONG.strip()


def page(body, head="<title>T</title><style>p{}</style><script>var t='</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


@pytest.mark.parametrize("body, want", [
    # Everything around the article goes, its heading and its short paragraphs stay.
    (f"<header><h1>Site</h1></header><nav><a href=x>Home</a></nav><article><header><h1>Title</h1></header><p>{LONG}"
     f"<p>Yes.</p><aside>See also</aside><form>Mail <input></form><p>{LONG}</p></article><footer>&copy; Us</footer>",
     ["Title", SHORT, "Yes.", SHORT]),
    # No article element: the densest part is found; unclosed tags, comments and references.
    (f"<div id=menu><a>One</a></div><div class='box'><div><p>{LONG}<!-- <p>no</p> --><p>caf&eacute; &lt;b&gt;&nbsp; x<br>y"
     f"<p>{LONG}</div></div><div class='post-comments'><p>{LONG}{LONG}{LONG}</p></div>",
     [SHORT, "café <b> x y", SHORT]),
    # Sections of one article each count.
    (f"<section><p>{LONG}</p><p>{LONG}</p></section><section><h2>Part</h2><p>{LONG}</p><p>{LONG}</p></section>",
     [SHORT, SHORT, "Part", SHORT, SHORT]),
    # Link lists without a telling name are thin.
    ("<div>" + "<div><a href=x>A link to some other story</a></div>" * 30 + f"</div><div><p>{LONG}</p><p>{LONG}</p></div>",
     [SHORT, SHORT]),
    (f"<main><div hidden>Secret</div><ul><li>one<li>two</ul><p>{LONG}</p><div class='notice'>Cookies</div></main>",
     ["one", "two", SHORT]),
    # A headline and a short section beside the dense part, but no link list.
    (f"<h1>Title</h1><ul><li><a href=x>Other story</a></ul><div><p>{LONG * 4}</p><p>{LONG * 4}</p><p>{LONG * 4}</p></div>"
     "<section><h2>Part</h2><p>One sentence.</p></section>", ["Title", *[(LONG * 4).strip()] * 3, "Part", "One sentence."]),
    (f"<div><h1>Title</h1><section><h2>Part</h2><p>One sentence.</p></section><div><p>{LONG * 4}</p><p>{LONG * 4}</p></div></div>",
     ["Title", "Part", "One sentence.", *[(LONG * 4).strip()] * 2]),
    # Frames around the whole page, and words in other attributes.
    (f"<div class='content no-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=sidebar>Side</div></div>", [SHORT, SHORT]),
    (f"<form action=x><div><p>{LONG}</p><p>{LONG}</p></div></form>", [SHORT, SHORT]),
    (f"<article data-title='Hidden costs'><p>{LONG}</p></article>", [SHORT]),
    # Ids made from headings and parts of class names do not mark an article's own text.
    (f"<article><h2 id='full-text-search'>Full text search</h2><p>{LONG}</p><section id='notice-period'><h3>Notice period</h3>"
     f"<p>{LONG}</p></section><div id='related'><p class='share-price'>Up 3%</p></div><p class='share'>Tell a friend</p></article>",
     ["Full text search", SHORT, "Notice period", SHORT, "Up 3%"]),
    # Reader comments inside and beside an article.
    (f"<article><p>{LONG}</p><div id=comments><p>{LONG}</p></div></article><ol class='commentlist'><li><p>{LONG}{LONG}</p></ol>",
     [SHORT]),
    # No article element, and boxes without telling names around the text.
    (f"<div class=c1>My site</div><div class=c3>Buy two, get one free</div><div class=c2><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
     f"<p>Yes.</p><p>{LONG}</p></div><div class=c4><p>Weather: sunny, 21 degrees</p></div>", ["Title", SHORT, SHORT, "Yes.", SHORT]),
    (f"<h1><a href='/'>My site</a></h1><div><div class=c1>Buy now</div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>"
     "<div class=c4>Weather: sunny</div></div>", ["Title", SHORT, SHORT]),
])
def test_pages(body, want):
    assert extract_main_text(page(body)) == "\n\n".join(want)


@pytest.mark.parametrize("source, want", [
    (None, ""), ("", ""), ("<", "<"), ("plain  text\n here", "plain text here"), ("<p>a<p>b", "a\n\nb"), ("<!-- open", ""),
    ("<script>x", ""), ("</p></div>x", "x"), ('<p title="a>b">c</p>', "c"), ("<p title='open>c</p>", "c"), ("&#0;&bogus;", "�&bogus;"),
])
def test_odd_sources(source, want):
    assert extract_main_text(source) == want


def test_deep_and_long_pages_end():
    assert extract_main_text("<div>" * 20000 + "x") == "x"
    assert extract_main_text("<b>" * 20000 + "x" + "</i>" * 20000) == "x"
    assert extract_main_text(page("<p>" + "word " * 300000)).count("word") == 300000


def test_table(spark):
    rows = [(1, "<p>a b</p>", "old"), (1, "<p>a b</p>", "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = with_main_text(pages)
    assert out.columns == ["page_id", "text"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a b"), (1, "a b"), (None, "")]
    assert with_main_text(pages.limit(0)).count() == 0
