"""Article texts of made-up pages: templates, telling names, and hosts of any size."""

import pytest

from cairn.llm import html_text

ROWS = "page_id long, url string, html string, host string, slot string"
STORY = "<p>Story {i} begins here and goes on for a while.</p><p>It ends with number {i}.</p>"
TEXT = "Story {i} begins here and goes on for a while.\nIt ends with number {i}."


def extracted(spark, pages, url="http://h.example/{i}"):
    rows = [(i, url.format(i=i), page, "clash", "clash") for i, page in enumerate(pages)]
    return {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, ROWS)).collect()}


CASES = {
    "wrapper named after what it has": ('<div class="has-sidebar"><article>' + STORY + "</article></div>", TEXT),
    "wrapper named like a menu": ('<div id="menu"><h1>Head {i}</h1>' + STORY + "</div><p>x{i}</p>", "Head {i}\n" + TEXT + "\nx{i}"),
    "title in a header of the article": ('<article><div class="article-header"><h1>Title</h1></div>' + STORY + "</article>", "Title\n" + TEXT),
    "header element in the article": ("<article><header><h1>Title</h1><p>By A</p></header>" + STORY + "</article>", "Title\nBy A\n" + TEXT),
    "share price": ('<article><div class="share-price">Up {i} %</div>' + STORY + "</article>", "Up {i} %\n" + TEXT),
    "search results": ("<article>" + STORY + '<p class="search-results">Found {i}</p></article>', TEXT + "\nFound {i}"),
    "shared heading": ("<article><h2>Summary</h2>" + STORY + "</article>", "Summary\n" + TEXT),
    "shared heading without article": ("<div><h2>Summary</h2>" + STORY + "</div>", "Summary\n" + TEXT),
    "page header": ("<header>Site name</header><div>" + STORY + "</div>", TEXT),
    "reader comments": ("<article>" + STORY + '</article><div class="discussion"><p>First {i}!</p></div>', TEXT),
    "compound names": ('<div class="site-footer">Us {i}</div><div class="ad-slot">Buy {i}</div><article>' + STORY + "</article>", TEXT),
    "form around the page": ("<form>" + STORY + "</form>", TEXT),
    "advert longer than the article": ('<div class="ad">' + "Buy {i} now! " * 30 + "</div><article>" + STORY + "</article>", TEXT),
    "comments as articles": (
        "<article>" + STORY + '</article><div class="comments"><article class="c1"><p>' + "First {i}! " * 30 + "</p></article></div>", TEXT
    ),
    "inline advert": ("<article>" + STORY + '<span class="ad">buy {i}</span></article>', TEXT),
}


@pytest.mark.parametrize("n", [1, 2, 5])
def test_articles_on_hosts_of_any_size(spark, n):
    """All cases in one job, each on a host of its own."""
    rows, wanted = [], {}
    for k, (page, text) in enumerate(CASES.values()):
        for i in range(n):
            rows.append((k * 10 + i, f"https://host{k}.example/{i}", f"<html><body>{page.replace('{i}', str(i))}</body></html>", "", ""))
            wanted[k * 10 + i] = text.replace("{i}", str(i))
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == wanted


def test_template_text_around_the_slots_goes(spark):
    """Nothing but the host's other pages tells that the box and the line below are no part of the article."""
    page = '<body><div class="x1"><p>Good news since 1900</p></div><div class="x2">' + STORY + '</div><div class="x3"><p>Made by us</p></div></body>'
    found = extracted(spark, [page.replace("{i}", str(i)) for i in range(4)])
    assert found == {i: TEXT.replace("{i}", str(i)) for i in range(4)}
    alone = extracted(spark, [page.replace("{i}", "0")])
    assert alone == {0: "Good news since 1900\n" + TEXT.replace("{i}", "0") + "\nMade by us"}


def test_copies_and_odd_pages(spark):
    page = "<body><article>" + STORY + "</article></body>"
    found = extracted(spark, [page] * 4 + [None, "", "plain &lt; text", "<p>open " * 2000])
    assert [found[i] for i in range(7)] == [TEXT] * 4 + ["", "", "plain < text"]
    assert found[7] == "\n".join(["open"] * 2000)
    assert extracted(spark, []) == {}
