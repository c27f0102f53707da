"""Main texts of small web pages made up for the tests."""

from __future__ import annotations

import pytest

from sitefold.llm import queries
from sitefold.llm.article_text import article_text, extract_articles

LONG = "A sentence that is long enough to be the text of an article, not a label. "

PAGES = {
    "marked article": ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>"
                       "<div class='ad'>Buy a lot of this</div><article><header><h1>Head &amp; tail</h1></header>"
                       "<p>One\n  two&nbsp;<b>three</b>.<p>Fo<i>ur</i><script>var t='</p>';</script><br>five"
                       "<aside>Aside</aside></article><footer>&copy; us</footer>", "Head & tail\nOne two three.\nFour five"),
    "by density": (f"<div id=top><a href=a>a</a> <a href=b>b</a></div><div id=x><h1>Short</h1><div><p>{LONG}</p><p>End.</p>"
                   f"<p>{LONG}</p></div></div><ul><li><a href=c>See this</a><li><a href=d>See that</a></ul>"
                   "<section class='comments'><p>I do not agree with this at all, and I say so at length.</p></section>",
                   f"Short\n{LONG.strip()}\nEnd.\n{LONG.strip()}"),
    "one form around all": (f"<form><input value=x><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></form>",
                            f"Title\n{LONG.strip()}\n{LONG.strip()}"),
    "no markup": ("1 < 2 &lt; 3 &#65;", "1 < 2 < 3 A"),
    "cut off": ("<article><p>Some text &am", "Some text &am"),
    "cut off in a tag": ("<p>Text</p><p class='a", "Text"),
    "only menus": ("<nav>Home</nav><footer>End</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert article_text(html) == text


def test_class_of_the_whole_page_is_no_mark():
    assert article_text(f"<div class='with-sidebar no-ads'><p>{LONG}</p><p class=advert>Buy</p></div>") == LONG.strip()


@pytest.mark.parametrize("part", ["<div>", "<p><b>", "<ul><li>", "<a '", "<", "<b></p>", "<table><tr><td>"])
def test_deep_and_broken_markup_takes_linear_time(part):
    assert article_text(part * 30_000 + "<p>end") in ("end", "", "<" * 30_000 + "\nend")


def test_whole_tables_with_odd_rows(spark, tmp_path):
    long_page = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    rows = [(k, None, html, "x", "y") for k, (html, _) in enumerate(PAGES.values())] + [(99, "u", long_page, "x", "y")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, c0 string").repartition(3)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.page_articles(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    found = {r["page_id"]: r for r in got}
    for k, (_, text) in enumerate(PAGES.values()):
        assert (found[k]["text"], found[k]["n_chars"], found[k]["url"]) == (text, len(text), None)
    assert found[99]["text"] == "\n".join([LONG.strip()] * 20_000)
    assert extract_articles(pages.limit(0)).count() == 0
