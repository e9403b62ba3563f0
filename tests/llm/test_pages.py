"""HTML text and page languages; the pages are made up for the tests."""

import time

import pytest

from tests.llm.support import documents, prose
from tidemark.llm import language
from tidemark.llm.html_text import extract_text, render
from tidemark.llm.language import identify_pages, without_markup


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b<br>c</div></b>", "a\n\nb\nc"),
    ("<ol start=3><li>a<li>b<ul><li>c</ul></ol>d", "3. a\n4. b\n  - c\n\nd"),
    ("<table><tr><th>id<th>name<tr><td>10<td>x</table>end", "id  name\n10  x\n\nend"),
    ("<head><title>t</title></head><script>if (a</b>c) '<p>'</script>x<style>p{}</style><i hidden>n</i> y", "x y"),
    ("<div style='display: none'><p>no</div><!-- <p>no --><pre>a  b\n c</pre>", "a  b\n c"),
    ("<div>" * 3000 + "deep", "deep"), ("a <b>b</b>c<div>d</div>e", "a bc\nd\ne"), ("<script>never closed", ""),
    ("<head><title>t</title><body>shown", "shown"), ("<head><meta charset=x><p>shown", "shown"), ("<html><head>\n<title>t</title>\nshown", "shown"),
    ("<head><noscript><img src=x>no</noscript><title>t</title></head>shown", "shown"),
    ('<p title="a hidden gem">a</p><i data-x="style=display:none">b</i><b class=x hidden>no</b>', "a\n\nb"),
    ('<i STYLE="color: red; display:none !important">no</i><i style="display:inline" hidden>a</i>', "a"),
    ('<ol data-start=5 start="2"><li>a</ol>', "2. a"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds", "so x=2 holds"),
    ("<svg><title/><defs><text>no</text></defs><path d='M0'/><text x=1>May</text><text>June</text></svg>end", "May\nJune\nend"),
    ("<svg><defs><p>shown", "shown"), ("<textarea>\na <b> &amp;\n c</textarea>", "a <b> &\n c"), ("a<textarea hidden>no</textarea>", "a"),
])
def test_render(html, text):
    assert render(html) == text


@pytest.mark.parametrize("piece, shown", [
    ("a<b ", "a<b "), ("<head>", ""), ("</ ", "</ "), ('<a href="x" ', '<a href="x" '), ("<!-- ", ""), ("<ul><li>", None), ("<td>", ""), ("<p <", "<p <"),
    ("<script>", ""), ("a<i>", "a")])
def test_a_megabyte_of_open_tags_takes_seconds(piece, shown):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    for end in ("", " '", "' >"):
        text = render(page + end)
        if not end and shown is not None:
            assert text == (shown * (1_000_000 // len(piece))).strip()
        without_markup(page + end)
    assert time.process_time() - start < 60


def test_wide_cells_dont_pad_the_others():
    text = render("<table>" + "<tr><td>a<td>b" * 1000 + "<tr><td>" + "x" * 10_000 + "<td>c</table>")
    assert len(text) < 20_000 and text.endswith("x" * 10_000 + "  c")


def test_rare_languages_count_like_others(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES", 2)
    words = {k: " ".join(f"{chr(97 + k)}{chr(97 + n)}" for n in range(20)) for k in range(7)}  # made-up words
    known = spark.createDataFrame([(w, f"l{k}") for k, w in words.items() for _ in range(9 - k)], "text string, lang string")
    pages = spark.createDataFrame([(k, None, f"<p>{w}") for k, w in words.items()], "page_id long, url string, html string")
    assert {r.page_id: r.lang for r in identify_pages(pages, known).collect()} == {k: f"l{k}" for k in words}


def test_extract_keeps_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>x"), (1, None, None)], "page_id long, url string, html string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=repr) == sorted([(1, None, None), (1, None, None), (None, "u", "x")], key=repr)
    assert extract_text(pages.limit(0)).count() == 0


GERMAN = "der Stein und die Brücke von dem Fluss sind nicht zu sehen und das Licht ist aus "


def test_languages(spark):
    known = documents(spark, [prose(k, 80) for k in range(5)]).select("text", "lang").union(
        spark.createDataFrame([(GERMAN * 5, "de")] * 5, "text string, lang string"))
    rows = [(k, f"http://a.example.de/{k}", f'<html lang="de"><p>{GERMAN}') for k in range(8)]
    rows += [(20, "http://b.example.com/x", f'<html lang="de">{prose(9, 60)}'), (21, "http://a.example.de/9", ""), (22, None, None),
             (23, "not an address", f"<p>{prose(8, 30)}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in identify_pages(pages, known).collect()}
    assert found == {**{k: "de" for k in range(8)}, 20: "en", 21: "de", 22: "de", 23: "en"}
    assert identify_pages(pages.limit(0), known).count() == 0
    assert identify_pages(pages, known.limit(0)).where("lang IS NULL").count() == len(rows)
