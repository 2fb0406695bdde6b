"""The article of made-up pages, without what stands around it."""

from __future__ import annotations

import pytest

from waivra.llm.html_text import extract_text, main_text

PROSE = "A long sentence, with commas and all, stands here so that the paragraph counts as text. " * 3
AROUND = ("<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>", "<aside>More</aside><footer>&copy; us</footer>")


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("<", "<"), ("only text", "only text"),
    ("<article><h1>T</h1><p>a<b>b</b> c\n &amp; d<br>e<ul><li>x<li>y</ul></article>", "T ab c & d e x y"),
    ("<article><h1>T</h1><p><b>open<p>Ha.</p></article><p>outside</p>", "T open Ha."),
    (f"<article><p>{PROSE}</p><section id=comments><article class=comment><p>{PROSE * 3}</article></section><p>End</article>",
     f"{PROSE.strip()} End"),
    (f"<div class='page has-sidebar'><header><h1>Site</h1></header><div><h2>T</h2><p>{PROSE}<p>Short.<p>{PROSE}</div>"
     "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>", f"T {PROSE}Short. {PROSE.strip()}"),
    ("<article>t<script>var t = '</p>';</script><style>p{}</style><form>Search<input></form></article>", "t"),
    ("<b>" * 5000 + "deep", "deep"), ("<div>" * 5000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text
    if html and "<article" in html:
        assert main_text(f"<body>{AROUND[0]}{html}{AROUND[1]}</body>") == text


def test_every_page_has_a_row(spark):
    html = [None, "", "<article>é 😀</article>", "<article>é 😀</article>"]
    pages = spark.createDataFrame([(None if i == 1 else i, None, h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, text string")
    rows = extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.url, r.text, r.n_chars) for r in rows) == [
        (0, None, "", 0), (0, None, "", 0), (2, None, "é 😀", 3), (3, None, "é 😀", 3)]
    assert extract_text(pages.limit(0)).count() == 0
