"""Fill-in-the-middle texts against a plain version of the rule. All texts are made up for the tests."""

import hashlib
import random
import re

from cairn.llm.fill_middle import fill_in_middle, original_text

ROWS = "doc_id long, text string, output string, form string, n int"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    i, j = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if d % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["ab", "Z", " ", "é", "漢", "\n", "<", "P", ">", "😀", "9"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "x", "x", "a <M> mark", "<P", ">", "<S", "é", "word " * 300_000]
    rows = [(i if i % 50 else None, t, "clash", "clash", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    done = docs.select("doc_id", "text", fill_in_middle(docs.text, docs.doc_id).alias("f"))
    found = done.select("doc_id", "text", "f.*", original_text(done.f["output"], done.f["form"]).alias("back")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], ROWS)
    done = docs.select(fill_in_middle(docs.text, docs.doc_id).alias("f"))
    assert done.select(original_text(done.f["output"], done.f["form"])).collect() == []
