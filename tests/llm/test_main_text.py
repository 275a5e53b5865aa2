import html
import os
import re

from rarewatch.llm.main_text import extract_main_text, match, parse


def article(page):
    """The article of the test tables' pages, whose blocks are h1, p and br."""
    found = re.search(r"<article>(.*?)(</article>|$)", page or "", re.S)
    return " ".join(html.unescape(re.sub(r"</?b>", "", re.sub(r"</?(h1|p|br)>", " ", found[1]))).split()) if found else ""


def test_articles(spark, sf001):
    found = extract_main_text(spark.read.parquet(os.path.join(sf001, "pages.parquet"))).collect()
    assert len(found) == 250 and all(r.text == article(r.html) for r in found)


def test_tree_matching():
    a = parse("<div><ul></ul><section><table></table></section></div>")
    b = parse("<div><section></section><ul></ul><section><table></table></section><p></div>")
    assert match(a, b)[0] == 5
    assert match(a, parse("<main></main>"))[0] == 1


def test_pages_without_article_tag(spark):
    """Pages made up for the test: the container with changing text wins over a fixed notice and over links."""
    page = (
        "<html><body><div class='top'>A fixed text that is much longer than the articles of these pages, on every page of them.</div>"
        "<div class=menu>Menu {i}</div><div id=x><h2>Title &amp; {i}</h2><P>First<b>b</b>old &lt;p&gt;\n  text {i}<p>Fixed end."
        "<form>Your name {i}</form><div class='comments'>I like {i}</div><script>var a='<p>';</script><!-- {i} --></div>"
        "<div class=b><a href='{i}'>Many links to other pages, number {i}, that are longer than the text of this page</a></div></body></html>"
    )
    rows = [(f"http://h.example/{i}", page.replace("{i}", str(i)), 1) for i in range(6)]
    rows += [(None, None, 1), ("http://h.example/e", "", 1), ("x", "plain < text &eacute;", 1), ("http://h.example/z", "<article>Lone <i>p</i>age", 1)]
    frame = spark.createDataFrame(rows, "url string, html string, text int").coalesce(1)
    found = {r.url: r.text for r in extract_main_text(frame).collect()}
    assert [found[f"http://h.example/{i}"] for i in range(6)] == [f"Title & {i} Firstbold <p> text {i} Fixed end." for i in range(6)]
    assert found[None] == "" and found["http://h.example/e"] == "" and found["x"] == "plain < text é"
    assert found["http://h.example/z"] == "Lone page"
    assert extract_main_text(frame.limit(0)).collect() == []


def test_small_hosts_spread_over_tasks(spark):
    """Pages made up for the test: two pages a host, in different tasks, with a fixed notice longer than the articles."""
    notice = "A fixed text that is much longer than the articles of these pages, on every page of them."
    rows = [(f"http://h{h}.example/{i}", f"<div class=top>{notice}</div><div class=x>Text {i} of {h}</div>") for i in range(2) for h in range(40)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "url string, html string")
    assert {r.url: r.text for r in extract_main_text(frame).collect()} == {f"http://h{h}.example/{i}": f"Text {i} of {h}" for h in range(40) for i in range(2)}


def test_nested_sections_lists_and_tables(spark):
    """Pages made up for the test: every part of the article counts, whichever holds the most text."""
    page = (
        "<div class=top>Fixed notice</div><article><h1>Title {i}</h1><p>Intro {i}</p><section>A long text that outweighs the rest, {i}"
        "<ul><li>Item {i}</li></ul></section><table><tr><td>Cell {i}</td></tr></table></article>"
    )
    rows = [(f"http://{host}.example/{i}", page.replace("{i}", str(i))) for host, n in (("many", 6), ("one", 1)) for i in range(n)]
    found = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert len(found) == 7
    for r in found:
        i = r.url[-1]
        assert r.text == f"Title {i} Intro {i} A long text that outweighs the rest, {i} Item {i} Cell {i}"
