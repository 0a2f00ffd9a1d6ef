"""The word index of a page dump. All pages are made up for the test."""

import re
import unicodedata
from collections import Counter

from cairn.plans import links, search

BODY = '<html><p>outside</p><div id="bodyContent">{}</div><p>after</p></html>'


def test_words_of_pages(spark):
    rows = [
        ("A", BODY.format('R&D <b title="attribute">x</b>Y<!-- comment -->z café Café &amp; 42<div>nested</div>')),
        ("A", BODY.format("x again")), ("B", BODY.format("漢字、かな Éa a_b")), ("C", BODY.format("broken<br>")), ("D", BODY.format("")),
    ]
    found = {(r.word, r.id): r.occurrences for r in search.page_words(spark.createDataFrame(rows, "page string, html string")).collect()}
    once = {(w, "A"): 1 for w in ("r", "d", "y", "z", "amp", "42", "nested", "again")} | {(w, "B"): 1 for w in ("漢字", "かな", "éa", "a", "b")}
    assert found == once | {("x", "A"): 2, ("café", "A"): 2}


def test_index_of_tables(spark, sf0001, scratch):
    index = search.search_index(spark, sf0001)
    rows = index.collect()
    ranks = {r.id: r.rank for r in links.pagerank(spark, sf0001).collect()}
    assert len({(r.word, r.id) for r in rows}) == len(rows) and all(abs(r.rank - ranks[r.id]) < 1e-12 for r in rows)
    kinds = {unicodedata.category(c)[0] for r in rows for c in r.word}
    assert kinds <= {"L", "M", "N"} and all(r.word == r.word.lower() for r in rows)
    dump = [r.line for r in spark.read.parquet(f"{sf0001}/wiki_dump.parquet").collect()]
    word = Counter(r.word for r in rows).most_common(1)[0][0]
    assert all(any(line.startswith(f"{r.id}:") and re.search(re.escape(word), line, re.IGNORECASE) for line in dump) for r in rows if r.word == word)

    search.write_index(index, f"{scratch}/index")
    hits = search.look_up(spark, f"{scratch}/index", word.upper())
    assert [r.rank for r in hits.collect()] == sorted((r.rank for r in rows if r.word == word), reverse=True)
    assert "EqualTo(word" in hits._jdf.queryExecution().toString()
