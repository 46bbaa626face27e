"""Main texts of small pages that the tests build."""

from __future__ import annotations

import pytest

from welltide.llm.main_text import Page, extract_main_text

SCHEMA = "page_id long, url string, html string, text string, host int, key int"


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("just text &amp; more", "just text & more"),
    ("<article></article><p>outside</p>", ""),
    ('<title>T</title><nav><ul><li><a href="/">Home</a></ul></nav><article><h1>A &lt;b&gt;</h1><p><b>one<br>two \n three<p>four</b> five</article><footer>end',
     "A <b>\n\none two three\n\nfour five"),
    ("<article><p>a<script>var t='</p>'</script>b</p><!-- no --><form><p>name</p></form><aside>more</aside><p>c</article>", "ab\n\nc"),
    ('<body><header>Site</header><div class="cookie-notice">We use cookies</div><div>first<div>second</div>third</div></body>', "first\n\nsecond\n\nthird"),
    ('<article><header><h1>Title</h1></header><p>x<div id="comments"><article class="comment">I agree</article></div></article>', "Title\n\nx"),
    ("<main><ul><li>one<li>two<ul><li>inner</ul><li>three</ul><table><tr><td>1<td>2<tr><td>3</table></main>", "one\n\ntwo\n\ninner\n\nthree\n\n1\n\n2\n\n3"),
    ("<article>&am &amp &copy; &nbsp; &#233;<![if x]> y <![CDATA[ z</article>", "&am & © é y"),
    ("<article>" + "<div>" * 3000 + "deep" + "<p>x" * 3000, "deep" + "\n\nx" * 3000),
])
def test_article_text(html, text):
    assert Page(html).text() == text


def page(article, *around):
    return f"<html><body>{''.join(around)}<article>{article}</article></body></html>"


def test_recurring_subtrees_go_and_recurring_prose_stays(spark):
    widget, licence = '<div class="box"><p>Top stories</p></div>', "<p>Free to share.</p>"
    links = '<div><a href="/a">More</a> <a href="/b">news</a></div>'
    # Pages without an article element show their box unless their site has it on enough pages.
    rows = [(i, f"http://many.example/{i}", f"<body>{widget}<p>Text {i}</p></body>") for i in range(9)]
    rows += [(20 + i, f"http://FEW.example/{i}", f"<body>{widget}<p>Text {i}</p></body>") for i in range(3)]
    rows += [(40 + i, f"http://news.example/{i}", page(f"<p>Story {i}</p>{links}{licence}", widget)) for i in range(9)]
    # The same article at many addresses is no template.
    rows += [(60 + i, f"http://copy.example/{i}", f"<body><p>Same</p>{links}</body>") for i in range(9)]
    rows += [(80, None, "<p>No address</p>"), (81, "http://many.example/", None), (81, "http://many.example/", None), (None, "", "")]
    docs = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], SCHEMA)
    expected = ([(i, f"Text {i}") for i in range(9)] + [(20 + i, f"Top stories\n\nText {i}") for i in range(3)]
                + [(40 + i, f"Story {i}\n\nFree to share.") for i in range(9)] + [(60 + i, "Same\n\nMore news") for i in range(9)]
                + [(80, "No address"), (81, ""), (81, ""), (None, "")])
    found = extract_main_text(docs)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(repr, ((r.page_id, r.text) for r in found.collect()))) == sorted(map(repr, expected))


def test_no_pages_have_no_text(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
