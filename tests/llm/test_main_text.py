from __future__ import annotations

import html as markup
import re

from quotepanel.llm import main_text as mt
from tests.conftest import data_dir

CLUTTER = """<header class="top"><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News, sport, more</a></li></ul></nav>
<div class="cookie-notice">We use cookies, many of them, and would like you to agree to that now, please.</div>"""
AFTER = """<div id="comments"><article><p>First! This is, by far, the longest remark of a reader, and it goes on, and on, and on.</p></article></div>
<aside>Read this, too</aside><form><label>Mail</label><input name=x><button>Send</button></form><script>var x = "<p>no</p>";</script>
<footer>All rights, reserved</footer>"""
STORY = "A paragraph of the story, which goes on for a while, and ends here."
TEXT = ["A heading", "One paragraph, with some words & signs.", "Another one: a link in it,\xa0and 1 < 2.", "Last, but not least."]


def body(tag):
    return (f"<{tag}><h1>A <i>heading</i></h1>\n<p>One   paragraph,\n with some words &amp; signs.<p><b>Another one: <a href=x>a link</a> in it,&nbsp;and 1 &lt; 2."
            f"<div class='ad'>Buy, buy, buy!</div><p>Last,<br>but not least.</p></{tag}>")


def test_clutter_goes_and_the_text_stays():
    wanted = "\n".join(TEXT).replace("\xa0", " ")
    for tag in ("article", "main", "div", "section"):
        assert mt.main_text(f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='with-sidebar'>{CLUTTER}{body(tag)}{AFTER}") == wanted
    assert mt.main_text(f"<body>{CLUTTER}<h1>Title</h1><div>{body('div')}</div>{AFTER}</body>") == "Title\n" + wanted


def test_layout_names_keep_the_text_they_hold():
    wanted = "\n".join(TEXT).replace("\xa0", " ")
    side = "<div class='sidebar'><p>Elsewhere, today, a short teaser.</p></div>"
    for name in ("content-sidebar-wrap", "page has-sidebar", "with-comments"):
        for tag in ("article", "main", "section"):
            page = f"<body>{CLUTTER}<div class='{name}'><div id='no-banner'>{body(tag)}</div>{side}</div>{AFTER}</body>"
            assert mt.main_text(page) == wanted, (name, tag)
    assert mt.main_text(f"<body><div class='has-sidebar'>{body('article')}</div><div class='notice'>{'A long legal text, without end. ' * 30}</div>") == wanted


def test_named_parts_stay_out_beside_the_text():
    """Made-up reader comments and teasers, some longer than the text and articles themselves."""
    wanted = "\n".join(TEXT).replace("\xa0", " ")
    remarks = "<article class='comment'><p>I, for one, agree with all of this, and more.</p></article>" * 40
    teaser = "<div class='related'><article><p>Another story, in short.</p></article></div>"
    assert mt.main_text(f"<main>{body('div')}{teaser}<div id='comments'>{remarks}</div></main>") == wanted
    assert mt.main_text(f"<div class='has-sidebar'>{body('div')}{teaser}<div id='comments'>{remarks}</div></div>") == wanted
    assert mt.main_text(f"<article>{body('div')}{teaser}</article>") == wanted
    assert mt.main_text(f"<div class='ad'>{'Buy, buy, buy! ' * 30}</div>{body('article')}") == wanted
    assert mt.main_text("<p>Some words <span class='ad'>buy this</span> and others, to the end.</p>") == "Some words and others, to the end."


def test_odd_pages():
    assert [mt.main_text(x) for x in (None, "", "   ", "<p></p>", "<nav>a</nav>", "plain &eacute; text", "<p>a</b></i></div>b")] == [
        "", "", "", "", "", "plain é text", "a\nb"]
    deep = "<div>" * 3000 + "deep, deep text" + "</div>" * 3000
    assert mt.main_text(deep) == "deep, deep text"
    assert mt.main_text("<article>" + "<p>word, word" * 20_000) == "\n".join(["word, word"] * 20_000)


def test_sample_pages_give_their_articles(spark):
    """In the sample every article is one element; its blocks are what stands between block tags."""
    rows = mt.extract(spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").select("page_id", "html")).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"(?s)<article>(.*)</article>", pages[row.page_id])[1]
        parts = (" ".join(markup.unescape(re.sub("<[^>]*>", " " if "<br" in x else "", x)).split()) for x in re.split(r"</?(?:p|h1)>", article))
        assert row.text == "\n".join(x for x in parts if x)


def test_no_rows(spark):
    assert mt.extract(spark.createDataFrame([], "page_id long, html string, text int")).count() == 0


def test_pages_inside_a_form_or_a_menu_that_is_never_closed():
    menu = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
    for opening in ("<form id='page' action='/'>", "<nav>", "<form><nav>"):
        for body in (f"<div><p>{STORY}</p><p>{STORY}</p></div>", f"<main><p>{STORY}</p><p>{STORY}</p></main>"):
            assert mt.main_text(f"<body>{opening}{menu}{body}</body>") == f"{STORY}\n{STORY}"
    assert mt.main_text(f"<body><article><p>{STORY}</p></article><form><p>Write to us, please.</p></form></body>") == STORY


def test_the_title_in_an_articles_header():
    page = f"<header><h1>The Site</h1></header><article><header><h1>The <i>title</i></h1><p>Share this</p></header><p>{STORY}</p></article>"
    assert mt.main_text(page) == f"The title\n{STORY}"


def test_several_articles():
    long = " ".join([STORY] * 4)
    page = f"<main><article><p>{long}</p></article><article><p>{STORY}</p></article><article><p><a href='/'>{STORY}</a></p></article></main>"
    assert mt.main_text(page) == f"{long}\n{STORY}"
