"""Main text of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import pytest

from stockyard.llm import main_text
from stockyard.llm.main_text import Page, extract_main_text

KIND = "page_id long, url string, html string, text string, host int"
PROSE = "The quick fox, it seems, ran over a lazy dog and then slept until noon."


def own_text(source):
    return Page(source).text([])


@pytest.mark.parametrize("before, after", [
    ("<nav><ul><li><a href='/a'>Home</a></ul></nav>", "<footer>&copy; me</footer>"),
    ("<div class='menu-main'>Menu</div>", "<div id=sidebar><p>Side " + "text " * 90 + "</p></div>"),
    ("<header><h1>Site</h1>motto</header>", "<section class='post-comments'><p>First!</p></section>"),
    ("<div class=cookieNotice>We use cookies</div>", "<form><p>Mail</p><input></form>"),
    ("<!-- <p>old</p> --><aside>By the way</aside>", "<script>var t='</p><p>no</p>'</script>"),
    ("<style>p{}</style><div class='ad'>Buy</div>", "<p hidden>secret</p><noscript>on</noscript>"),
    ("<svg><title>x</title><text>y</text></svg>", "<div style='display: none'>gone</div>"),
])
@pytest.mark.parametrize("box", ["article", "main", "div class='post-7 has-sidebar'"])
def test_only_the_article_is_left(before, after, box):
    end = box.split()[0]
    page = (f"<!DOCTYPE html><html><head><title>T</title></head><body>{before}<{box}><h1>A &amp; B</h1>"
            f"<p>{PROSE}<p>two<br>lines&nbsp; \n <b>bold</b></p><ul><li>x<li>y</ul></{end}>{after}")
    assert own_text(page) == f"A & B\n\n{PROSE}\n\ntwo lines bold\n\nx\n\ny"


def test_broken_markup():
    assert own_text("") == "" and own_text("just text &lt;") == "just text <"
    assert own_text("<p>a < b, <i>c</b> d</p></div></p>") == "a < b, c d"
    assert own_text("<article><p>open <a href=\"x>y</a></p>") == "open y"
    assert own_text("<article><p title='a > b'>t</p><p>cut &am") == "t\n\ncut &am"
    assert own_text("<article><p>one</p><scr") == "one"
    assert own_text("<div>" * 30_000 + "deep") == "deep"
    assert own_text("<article><header class=h><h2>Head</h2>by me</header><p>t</p>") == "Head\n\nt"
    assert own_text("<form id=page><div><p>All of it</p></div></form>") == "All of it"


@pytest.mark.parametrize("most", [0, main_text.BROADCAST_CHARACTERS])
def test_pages_of_a_host_agree(spark, monkeypatch, most):
    monkeypatch.setattr(main_text, "BROADCAST_CHARACTERS", most)

    def page(text, box):
        return (f"<body><div class='text'><p>{text}</p></div>"
                f"<div class='box{box}'><p>{PROSE} {PROSE}</p></div></body>")

    rows = [(i, f"https://news.example.org:80/{i}", page(PROSE * 9, i)) for i in range(20)]
    # By itself, this page's article would be the long box beside it.
    rows.append((20, "//User@News.Example.org/x", page("Short news.", 3)))
    rows.append((21, "https://other.example.org/", page("Short news.", 3)))
    frame = spark.createDataFrame([(*r, "t", 1) for r in rows], KIND).repartition(3)
    got = {r.row.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got[3] == PROSE * 9 and got[20] == "Short news."
    assert got[21] == f"{PROSE} {PROSE}"


def test_odd_rows(spark):
    long = f"<article><p>{'word ' * 200_000}</p></article>"
    rows = [(1, None, None), (2, "not an address", ""), (None, None, "<p>t</p>"), (3, "http://", long),
            (4, "http://a/", "<nav>n</nav>"), (5, "http://a/", "<p>t</p>"), (5, "http://a/", "<p>t</p>")]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], KIND)
    got = sorted((r.row.page_id or 0, len(r.text)) for r in extract_main_text(frame).collect())
    assert got == [(0, 1), (1, 0), (2, 0), (3, 999_999), (4, 0), (5, 1), (5, 1)]
    assert extract_main_text(frame.where("false")).count() == 0
