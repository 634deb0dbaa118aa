"""Articles of made-up web pages: marked and unmarked layouts, shared templates, broken markup."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from pitwall.llm.page_text import blocks, host_of, with_article


def texts(html):
    return [text for text, _, _, aside in blocks(html) if text and not aside]


def test_blocks_of_broken_markup():
    assert texts("<p><b>One &amp; two<br>\n three<p>four <i>fi</i>ve<ul><li>a<li>b</ul>c") == \
        ["One & two three", "four five", "a", "b", "c"]
    assert texts("<DIV title='a > b'>x < y &lt;p&gt;</DIV><!-- <p>no</p> --><script>'<p>no'</script>&nbsp;z") == ["x < y <p>", "z"]
    assert texts("a <span class='ad'>buy <span>now</span></span> b<div id=comment-list>no<p>no</div><aside>no</aside>c") == ["a b", "c"]
    assert texts("<body class='with-sidebar home'><header>no</header><article><header><h1>T</h1></header>x"
                 "<article class='comment'>no</article></article>") == ["T", "x"]
    assert texts("a<!-- open <p>b") == ["a"] and texts("a<style>p{} <p>b") == ["a"] and texts("") == []
    started = time.monotonic()
    for part in ("<a ", "<a x='", "<!--", "<div>", "</p", "&#x", "<li>"):
        list(blocks(part * 20_000))
    assert time.monotonic() - started < 20


def site(host, n, body):
    return [(f"https://{host}/{i}?x=//y", body(i)) for i in range(n)]


def test_templates_leave_the_slots(spark):
    # Elements of this site have names that say nothing; only repetition tells its template from its articles.
    plain = site("A.example", 5, lambda i: f"<div class=k1><ul><li>Start<li>Shop</ul></div><h1>Title {i}</h1><div class=k2>"
                 f"<p>Story {i}.{'<p>Shared passage.</p>' * (i > 0)}{'<p>Copied on three pages.' if i < 3 else ''}</div>"
                 f"{'<div class=k3>Sale ends soon</div>' if i % 2 == 0 else ''}<div class=k4>All rights reserved</div>")
    marked = site("b.example", 4, lambda i: f"<nav>Menu {i}</nav><article><h2>Head {i}</h2>text {i}<p>more {i}</article><div>Other {i}</div>")
    copies = site("c.example", 3, lambda i: "<div class=t>Same everywhere</div>")
    odd = [(None, "<p>No address</p>"), ("https://d.example", None), ("not an address", ""), (None, None),
           ("//e.example/x", "<p>" + "long " * 100_000)]
    rows = [(i, *r, "old") for i, r in enumerate([*plain, *marked, *copies, *odd, odd[0]])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").repartition(4)
    out = with_article(pages)
    assert out.columns == ["page_id", "url", "html", "text"]
    got = {r.page_id: r.text for r in out.collect()}
    expected = [f"Title {i}\n\nStory {i}." + "\n\nShared passage." * (i > 0) + "\n\nCopied on three pages." * (i < 3) for i in range(5)]
    expected += [f"Head {i}\n\ntext {i}\n\nmore {i}" for i in range(4)] + ["Same everywhere"] * 3
    expected += ["No address", "", "", "", ("long " * 100_000).strip(), "No address"]
    assert [got[i] for i in range(len(rows))] == expected
    assert with_article(pages.limit(0)).count() == 0
    hosts = spark.createDataFrame([("HTTP://u:p@Www.X.org:80/a",), ("//y.org",), ("mailto:x",)], "url string")
    assert [r[0] for r in hosts.select(host_of("url")).collect()] == ["www.x.org", "y.org", None]
