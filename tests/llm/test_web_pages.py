"""Web pages of several layouts, each with a known article."""

from __future__ import annotations

import random

import pytest

from backstitch.llm import web_pages
from backstitch.llm.web_pages import heaviest_in_order, main_text


def texts_of(spark, pages):
    rows = [(i, "https://h.example/a", html) for i, html in enumerate(pages)]
    got = web_pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert len(got) == len(rows)
    return [row["text"] for row in sorted(got, key=lambda row: row["page_id"])]


def story(i: int) -> list[str]:
    pick = random.Random(i)
    return [" ".join(pick.choice("river stone cloud lamp green seven walk under paper north".split()) for _ in range(20)) + f" {i}"
            for _ in range(3)]


# Made-up layouts; none of them marks its own words by tag or class.
LAYOUTS = {
    "plain blocks": "<div class=x1><b>Daily words</b></div><div class=x2>{}</div><div class=x3>All rights kept</div>",
    "table": "<table><tr><td class=l>Daily words<td class=m>{}<td class=r>All rights kept</table>",
    "article": "<article><div class=k>Send this to a friend</div>{}<div class=s>Read on at our shop</div></article><div>Daily words</div>",
    "main": "<div>Daily words</div><main class=has-sidebar>{}<section>Written by our staff</section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_template_of_a_host_is_left_out(spark, layout):
    stories = [story(i) for i in range(8)]
    pages = [LAYOUTS[layout].format("".join(f"<p>{p}</p>" for p in paragraphs)) for paragraphs in stories]
    assert texts_of(spark, pages) == [" ".join(paragraphs) for paragraphs in stories]


def test_an_article_that_its_host_repeats_stays_whole(spark):
    page = "<nav>menu {}</nav><article>" + "".join(f"<p>{p}</p>" for p in story(1)) + "<p>{}</p></article>"
    whole = " ".join(story(1))
    assert texts_of(spark, [page.format(i, "same") for i in range(5)]) == [f"{whole} same"] * 5
    assert texts_of(spark, [page.format(i, f"copy {i}") for i in range(5)]) == [f"{whole} copy {i}" for i in range(5)]


@pytest.mark.parametrize("html, text", [
    ("<article>Short story</article><section class=comments><article>A much longer reader comment</article></section>", "Short story"),
    ("<article>Story</article><div id=comment-list><div class=ad>x</div><article>Reply</article></div>", "Story"),
    ("<article>One</article><article>Number two</article>", "One Number two"),
    ("<main><p class=related-work>Others</p><p class=share-price>12</p><ul class=search-results><li>a</ul></main>", "Others 12 a"),
    ("<body class='has-sidebar sidebar'><p>Story</p><div class=site-footer>f</div></body>", "Story"),
    ("<head><title>t</title><p>Story</p>", "Story"),
    ("<div class=ad>Buy<article>Story</article>", "Story"),
    ("<div class=ad>Buy<article>Cheap</article></div><p>Story</p>", "Story"),
    ("<article>a&amp;b&nbsp;c <span class=ad>x</span>\n d<br>e<script>'</p>'</script></article>", "a&b c d e"),
    ("<article class=comment-body>Reply</article>", ""),
    ("", ""), (None, ""), ("no markup", "no markup"),
])
def test_blocks_that_are_no_article_text_are_left_out(html, text):
    assert main_text(html, set()) == text


def test_deep_wide_and_long_pages(spark):
    deep = "<div>" * 3000 + "Deep" + "</div>" * 3000
    wide = "".join(f"<div class={'x' * (i % 50)}{chr(97 + i % 26)}>{i}</div>" for i in range(4000))
    long = "<article>" + "word " * 400_000 + "</article>"
    got = texts_of(spark, [deep, wide, long, deep, wide])
    assert got == ["Deep", " ".join(map(str, range(4000))), "word " * 399_999 + "word", "Deep", " ".join(map(str, range(4000)))]


def test_no_pages_and_extra_columns(spark):
    nothing = spark.createDataFrame([], "page_id long, url string, html string, host string, text long")
    assert web_pages.extract_text(nothing).collect() == []
    pages = spark.createDataFrame([(None, None, "<p>a", "h", 1)] * 2, nothing.schema)
    assert [tuple(row) for row in web_pages.extract_text(pages).collect()] == [(None, None, "a")] * 2


def test_siblings_are_matched_as_by_trying_every_choice():
    pick = random.Random(5)
    for _ in range(300):
        n = pick.randrange(8)
        places, sizes = pick.sample(range(20), n), [pick.randrange(1, 6) for _ in range(n)]
        best = 0
        for choice in range(1 << n):
            chosen = [i for i in range(n) if choice >> i & 1]
            if all(places[a] < places[b] for a, b in zip(chosen, chosen[1:])):
                best = max(best, sum(sizes[i] for i in chosen))
        found = heaviest_in_order(places, sizes)
        assert sum(sizes[i] for i in found) == best
        assert all(a < b and places[a] < places[b] for a, b in zip(found, found[1:]))
