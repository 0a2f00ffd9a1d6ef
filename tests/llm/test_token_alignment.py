"""Token alignment against a plain version that uses the tokenizers' own libraries. All texts are made up for the tests."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest

from cairn.llm.token_alignment import align_documents

ROWS = "doc_id long, text string, links string, id string, n_a int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        at += len(raw)
        out.append((i, at))
    return out


def plain_version(texts, files):
    """Groups and links of every text, one token at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    keep = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or 174 <= c <= 255]
    byte = {chr(c): c for c in keep} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in keep)}

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    rows = []
    for text in texts:
        left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        right = [(i, piece(i)) for i in b.encode(text)] if text else []
        raw = (" " + text).encode() if text else b""
        if b"".join(t for _, t in left) != raw or b"".join(t for _, t in right) != raw:
            left = right = []
        left, right = spans(left), spans(right)
        links = [(i, j) for i, x in left for j, y in right if x == y]
        cuts = [x for _, x in left if x in {y for _, y in right}]
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, x in side if start < x <= end) for side in (left, right)))
            start = end
        rows.append((len(left), len(right), groups, links))
    count = Counter(link for row in rows for link in row[3])
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in rows
    ]


def test_equals_plain_version(spark, files):
    rng = random.Random(2)
    words = ["the", "house", "Straße", "déjà", "漢字", "<|endoftext|>", "</s>", "don't", "123456", "\n", "  ", "unbelievable", "😀", "\t", "A", "x" * 60]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a▁b", "one", "one", "\x00", " lead", "trail  "]
    docs = spark.createDataFrame([(i or None, t, "clash", "clash", 1) for i, t in enumerate(texts)], ROWS).repartition(3)
    found = {r.doc_id or 0: tuple(r)[1:] for r in align_documents(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain_version(texts, files)


def test_very_long_text_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "long text " * 100_000, "", "", 1), (2, "y" * 300_000, "", "", 1)], ROWS)
    assert all(r.n_a and r.n_groups for r in align_documents(docs, *files).collect())
    assert align_documents(docs.limit(0), *files).collect() == []


def test_refuses_other_tokenizers(files, tmp_path):
    from cairn.llm.token_alignment import byte_level_tokens

    with open(files[0], encoding="utf-8") as file:
        content = json.load(file)
    content["model"]["merges"].reverse()
    path = tmp_path / "other.json"
    path.write_text(json.dumps(content))
    with pytest.raises(ValueError, match="byte-level"):
        byte_level_tokens(str(path))
