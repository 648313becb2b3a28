"""Rendered pages against their expected text."""

import time

import pytest

from opslake.llm.html_text import rendered_pages, visible_text


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>no</title><p>one<p>two<br>three</p>tail", "one\n\ntwo\nthree\n\ntail"),
    ("<ul><li>a<li>b <b>c</b></ul><ol><li>x</li><li>y</ol>", "- a\n- b c\n\n1. x\n2. y"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "- a\n- b\n- c"),
    ("<table><tr><th>name<th>n<tr><td>longer name<td>1</table>after", "name         n\nlonger name  1\n\nafter"),
    ("<div>a</div><div hidden>b</div><div style='display: none'>c<p>d</div><script>'</p>'</script>e", "a\ne"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("a <!-- <p>b --> c", "a c"), ("1 < 2 <b", "1 < 2 <b"),
    ("<div>" * 3000 + "deep", "deep"), ("</p>x</div><td>y", "xy"),
    ("<p title='a > b'>q</p  >r", "q\n\nr"), ("<script>never closed", ""),
    ("<p title='a hidden gem'>a</p><div class=\"nav hidden md:block\">b</div><p data-x='display:none'>c", "a\n\nb\n\nc"),
    ("<p class=x hidden>a</p><p HIDDEN=''>b</p><p style='color:red; Visibility : hidden'>c</p><i style=display:none>d</i>e", "e"),
    ("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> then", "if x=2 then"),
    ("<tr><td>a<td>b</tr>c", "a  b\nc"),
    ("<head><title>Hi</title><p>Hello", "Hello"), ("<html><head><meta charset=x>Hello <b>you</b>", "Hello you"),
    ("<head><script>x</script>\n<link rel=y></head><body>a", "a"),
    ("<div style='visibility:hidden'>a<p style='visibility: visible'>b</p>c</div>d", "b\n\nd"),
    ("<div style='display:none'>a<p style='visibility:visible'>b</p></div>c", "c"),
    ("<ul><li style='visibility:hidden'>a<li>b</ul>", "- b"),
    ("<p>a<a href=\"x>b</a><p>c", "ab\n\nc"), ("<p>one</p> 2 < 3", "one\n\n2 < 3"),
])
def test_layout(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("broken", ["<a ", "<a \"", "<a '>\"", "<!x ", "</a "])
def test_long_broken_pages_take_time_in_proportion(broken):
    started = time.process_time()
    assert visible_text("<p>start</p>" + broken * (1_000_000 // len(broken))).startswith("start")
    assert time.process_time() - started < 20


def test_every_page_gives_one_row(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    rows = rendered_pages(pages).collect()
    assert len(rows) == pages.count() and all(r.text and "track(" not in r.text and "</" not in r.text for r in rows)
    odd = spark.createDataFrame([(None, "<p>a", "x"), (1, None, "y")], "page_id bigint, html string, text string")
    assert sorted(r.text for r in rendered_pages(odd).collect()) == ["", "a"]
