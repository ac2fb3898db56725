"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from jobsignal.llm.html_tree import parse
from jobsignal.llm.wrappers import content, main_text, matched

PAGES = "page_id long, url string, html string, text int"


@pytest.mark.parametrize("html,lines", [
    ("<p><b>One.<br><p>Two &amp; three&nbsp;&lt;4</p>", ["One.", "Two & three <4"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ("<p title='a>b'>x</p><!-- <p>no</p> --><script>var t='</p>no'</script><style>p{}</style>y", ["x", "y"]),
    ("1 < 2 </nothing> 3 <!-- open", ["1 < 2 3"]),
    ("<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x</p><div id='comments'><article class='comment'>no</article></div></article>", ["T", "x"]),
    ("<body class='has-sidebar'><div class='cookie-notice'>no</div><form>no</form><aside>no</aside><div class='post'>yes</div><footer>no</footer>", ["yes"]),
    ("<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><p>See <a href=/c>this</a>.</p>", ["See this."]),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", ["deep", "after"]),
    ("", []),
    ("<script>", []),
])
def test_blocks(html, lines):
    assert content(parse(html), set()) == lines


def test_matching_is_the_largest_that_keeps_order():
    a = ["body", ["div", "#"], ["p", "#"], ["ul", ["li", "#"]]]
    b = ["body", ["ul", ["li", "#"]], ["div", "#"], ["p", "#"]]
    assert sorted(matched(a, b)) == [(0, 0), (1, 4), (2, 5), (3, 6), (4, 7)]
    assert matched(a, ["html"]) == []


def page(r: random.Random, story: str, extra: str = "") -> str:
    return (f"<html><body><div class='top'>Daily Herald</div>{extra}<div class='story'><h2>{r.random()}</h2><p>{story}</p><p>Ours since 1901.</p></div>"
            f"<div class='end'>All rights reserved.</div></body></html>")


def test_texts_that_most_pages_of_a_host_share_are_template(spark):
    r = random.Random(0)
    stories = [f"Story {k} " + "word " * r.randint(5, 50) for k in range(12)]
    rows = [(k, f"https://Herald.example.org/{k}", page(r, s, "<span>x</span><div>Live</div>" if k % 5 == 0 else ""), 0) for k, s in enumerate(stories)]
    rows += [(100 + k, "http://copies.example.org/", page(r, stories[0]), 0) for k in range(8)]  # one story again and again
    rows += [(200, None, page(r, "No address"), 0), (201, "http://a.example.org", None, 0), (None, "x", "", 0), (0, *rows[0][1:])]
    out = main_text(spark.createDataFrame(rows, PAGES))
    assert out.columns == ["page_id", "url", "html", "text", "n_chars"] and out.count() == len(rows)
    for row in out.collect():
        lines, k = row["text"].split("\n"), row["page_id"]
        assert row["n_chars"] == len(row["text"])
        if k is None or k == 201:
            assert lines == [""]
        elif k < 100:
            assert " ".join(stories[k].split()) in lines and not {"Daily Herald", "Ours since 1901.", "All rights reserved."} & set(lines)
            assert len(lines) == (4 if k % 5 == 0 else 2)
        else:
            assert lines[0] == "Daily Herald" and len(lines) == 5


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0
