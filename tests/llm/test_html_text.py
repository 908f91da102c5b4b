import time

import pytest

from shelfwise.llm.html_text import extract_text, visible_text

CASES = {
    "<p>One<p>Two<br>lines": "One\n\nTwo\nlines",
    "<div>a</div><div>b  <b>c</b>\n d</div>": "a\nb c d",
    "<ul><li>x<li>y<ul><li>z</ul></ul>after": "- x\n- y\n\n  - z\n\nafter",
    "<ol><li>x</li><li></li><li><p>y</p><p>z</p></li></ol>": "1. x\n3. y\n\n   z",
    "<table><tr><th>Name<th>n<tr><td>pear<td>10<tr><td>fig<td>7</table>": "Name  n\npear  10\nfig   7",
    "<table><caption>C</caption><tbody><tr><td>a<br>b</td><td>c</td></table>": "C\na  c\nb",
    "<table><tr><td><table><tr><td>in</table><td>out</table>": "in  out",
    "<head><title>t</title><style>p{}</style></head><body>seen<script>if (a<b) '</p>'</script>": "seen",
    "<p hidden>no</p><p style='color:red;display: none'>no</p><p title='hidden'>yes</p>": "yes",
    "<div class='nav hidden lg:block'>menu</div><p title=\"a hidden gem\">gem<p data-x='style=display:none'>x": "menu\n\ngem\n\nx",
    "<p style='backface-visibility: hidden'>yes<p class=a HIDDEN=''>no<p class=a style=display:none>no": "yes",
    "<head><title>t</title><meta charset=utf-8> <a href=x>link</a> and <span>text<p>block": "link and text\n\nblock",
    "<head><style>p{}</style>bare <b>text": "bare text",
    "<pre>\n a\n   b</pre>": " a\n   b",
    "a &lt;b&gt; &amp;amp; &eacute;&#x4e2d;": "a <b> &amp; é中",
    "<!-- <p>no --><!DOCTYPE html><a href=\"a>b\">link</a>": "link",
    "<dl><dt>term<dd>meaning</dl>": "term\nmeaning",
    "1 < 2 and <> stay": "1 < 2 and <> stay",
    "<b><p>x</b></p></i>y": "x\n\ny",
    "<textarea><p>typed</textarea>": "<p>typed",
    "<a title=Rock'n>visible text</a> <p>it's here</p> tail": "visible text\n\nit's here\n\ntail",
    '<div class="a"">Hello</div><p x = "a>b">there': "Hello\n\nthere",
    "a<b": "a",
    "<table><tr><th colspan=2>Name<th>n<tr><td>Ann<td>Lee<td>7<tr><td>Bo<td>Fu<td>12</table>": "Name      n\nAnn  Lee  7\nBo   Fu   12",
    "<table><tr><td rowspan=2>x<td>a<td>b<tr><td>c<td>d<tr><td>y<td>e</table>": "x  a  b\n   c  d\ny  e",
    "<table><tr><td colspan=3>a long heading<tr><td>1<td>2<td>3<tr><td rowspan=0>z<tbody><tr><td>4</table>": "a long heading\n1  2  3\nz\n4",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert visible_text("<ul><li>" * 3000 + "deep").endswith("deep")
    assert visible_text("<p>word " * 20_000).count("word") == 20_000


def test_hidden_text_stays_hidden_at_any_depth():
    page = "<div>" * 300 + "<p hidden>secret<b>more</b></p>seen<section style='display:none'><div>no</div></section> too"
    assert visible_text(page) == "seen too"


@pytest.mark.parametrize("part", ['<a "x ', "</3", "<a b='", '<a b="', "<div><p hidden>", "<p><table><td>", "<div>", "<td colspan=999 rowspan=99>x", "<!-", "&#"])
def test_malformed_pages_take_time_in_line_with_their_length(part):
    begun = time.process_time()
    visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 20


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>a", "x"), (2, "<p>a", "x")], "page_id long, html string, TEXT string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, ""), (2, "a"), (2, "a")]
    assert extract_text(pages.limit(0)).count() == 0
