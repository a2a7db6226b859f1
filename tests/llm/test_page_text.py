"""Main text of made-up web pages in several layouts, and of odd ones."""

import pytest

from meterline.llm import page_text

LEAD = "The harbour master wrote down every ship that came in before the storm &amp; read the list aloud."
BODY = "At noon the wind turned, and the fishermen who had waited since dawn put out to sea again in small boats."
WANTED = f"Ships &  storms\n{LEAD}\n{BODY}\nEnd.".replace("&amp;", "&").replace("  ", " ")
ARTICLE = f"<h1>Ships &amp;\n storms</h1><p>{LEAD}</p><p>{BODY}<p>End."
MENU = "".join(f'<li><a href="/{w}">{w} news</a></li>' for w in ("world", "city", "sports", "weather"))

LAYOUTS = {
    "semantic": f"<html><head><title>Ships</title></head><body><nav><ul>{MENU}</ul></nav><header>The Daily Harbour, since 1901</header>"
                f"<article>{ARTICLE}</article><aside>Most read today: ten ways to tie a knot</aside><footer>&copy; Harbour</footer>",
    "plain boxes": f'<body><div class="top-nav">{MENU}</div><div id="c7"><div class="post-body">{ARTICLE}</div></div>'
                   '<div class="sidebar"><p>Join the crew of our partner and save on your next trip to the islands.</p></div>'
                   '<div id="comments"><p>I was there and saw all of it, a day that I will not forget.</p></div></body>',
    "unnamed menu": f"<body><div>{MENU}</div><div>{ARTICLE}</div><div><a href=x>Imprint</a> <a href=y>Contact</a></div>",
    "interrupted": f'<body><main><article><header><h1>Ships &amp; storms</h1></header><p>{LEAD}</p><div class="advert-box">Buy new boots'
                   f' now</div><script>if (a < b) write("<p>no</p>")</script><form>Your mail <input></form><p>{BODY}</p>'
                   '<p>End.</p><section class="comments"><article class="comment">First!</article></section></article></main>',
    "notice first": f'<body><div class="cookie-notice"><p>We use cookies to make this page work and to count visitors, as every'
                    f' page on this site does.</p><button>Fine</button></div><!-- <p>old text</p> --><article>{ARTICLE}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_without_its_surroundings(layout):
    assert page_text.main_text(LAYOUTS[layout], page_text.PageWeights()) == WANTED


def test_labelled_pages_teach_the_names_of_furniture(spark):
    teaser = '<div class="kicker7"><p>Ten people who changed the way we look at boats, and what they eat for lunch.</p></div>'
    pages = spark.createDataFrame([(f"<body>{teaser}<article>{ARTICLE}</article>",)] * 40 + [("<p>no label</p>",), (None,)], "html string")
    weights = page_text.fit(pages)
    assert "kicker7" not in weights.furniture and "kicker" in weights.furniture
    unlabelled = f"<body>{teaser}<div>{ARTICLE}</div>"
    assert page_text.main_text(unlabelled, weights) == WANTED
    assert page_text.main_text(unlabelled, page_text.PageWeights()) != WANTED


def test_odd_pages(spark):
    words = "word " * 200_000
    rows = [(1, None), (2, ""), (3, "<nav><a>Home</a></nav>"), (4, "a < b &amp; c &notareference; <"), (5, "<p>unclosed <b>bold<p>next <a href='x"),
            (6, f"<p>{words}</p>"), (7, "<p>x&#160;y<br>z wo<i>rd</i></p>"), (7, "<p>x&#160;y<br>z wo<i>rd</i></p>"), (None, "<p>one</p>"),
            (8, "</div></p></article><p>closed</p>")]
    pages = spark.createDataFrame([(i, h, "made up", 0) for i, h in rows], "page_id long, html string, text string, n_chars int")
    found = page_text.extract(pages, page_text.fit(pages), keep=("page_id",)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    texts = sorted((r.page_id or 0, r.text) for r in found)
    assert texts == [(0, "one"), (1, ""), (2, ""), (3, ""), (4, "a < b & c ¬areference; <"), (5, "unclosed bold\nnext"),
                     (6, words.strip()), (7, "x y z word"), (7, "x y z word"), (8, "closed")]
    none = pages.limit(0)
    assert page_text.extract(none, page_text.fit(none), keep=("page_id",)).count() == 0
