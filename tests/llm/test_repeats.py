"""Removal of repeated strings at its usual length of 400 bytes. All texts are made up for the test."""

import random

from cairn.llm import repeats


def kept_bytes(texts, length):
    """Every string of ``length`` bytes that starts anywhere else too, marked one by one."""
    seen = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - length + 1):
            seen.setdefault(text[k : k + length], []).append((i, k))
    gone = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k : k + length] = b"\1" * length
    return [bytes(b for b, g in zip(t, own) if not g) for t, own in zip(texts, gone)]


def test_passages_of_more_than_fifty_words(spark):
    rng = random.Random(6)

    def words(n, least, most):
        return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(least, most))) for _ in range(n))

    long, short = words(70, 6, 9), words(55, 2, 5)  # both have over fifty words, but only one has 400 bytes
    exact = words(200, 3, 9).encode()[:400].decode("utf-8", "ignore")
    texts = [f"{words(20, 2, 8)} {p} {words(30, 2, 8)}" for p in (long, short, long[5:], short, long, exact, exact, "")]
    texts += [words(90, 3, 8)] * 2 + ["z" * 900, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    assert len(short.encode()) < 400 < len(long.encode())
    assert [found[i] for i in range(len(texts))] == kept_bytes(raw, 400)
    assert found[1] == raw[1] and len(found[0]) < len(raw[0])
