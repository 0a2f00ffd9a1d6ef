"""Which tokens of two tokenizers stand for the same text, per document and over a whole corpus.

Both tokenizers split the same bytes. Where a token of each ends at the same byte, the two are linked; the links cut
a text into groups. The shorter token of a link is the end of the longer one, so the pairs that can ever be linked
are known from the vocabularies alone, and they are fewer than the bytes of all tokens. Every link is a number in
that list, and counts of the whole corpus are one vector of bounded length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.kernels import runs, utf8
from cairn.llm.tables import saved

#: How byte-level tokenizers cut a text before merging bytes: short English endings, words, numbers, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are aligned in parts of about this many bytes, as their tokens take much more room.
PART_BYTES = 1 << 18
_SPACE = "▁"
_RESULT = "struct<n_a:bigint,n_b:bigint,groups:string,links:array<int>>"


def byte_level_tokens(path: str) -> list[bytes]:
    """The tokens of a byte-level merge tokenizer's JSON file, by id, without the special ones.

    Its ids must follow the order of its merges, as then the lowest id is merged first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path} is no byte-level tokenizer whose ids follow its merges")
    # printable Latin-1 characters stand for their own byte, characters from 256 on for the other bytes in order
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"] for t in content["added_tokens"]}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if token not in special:
            tokens[i] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The texts of a SentencePiece model's pieces, by id; control pieces have none."""
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_proto=model)
    ids = range(p.get_piece_size())
    return [
        bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i)
        else b"" if p.is_control(i) or p.is_unknown(i)
        else p.id_to_piece(i).replace(_SPACE, " ").encode()
        for i in ids
    ]


class Vocabularies:
    """Two vocabularies, the pairs of their tokens that can be linked, and the pairs of equal tokens among them."""

    def __init__(self, a_file: str, b_file: str) -> None:
        with open(b_file, "rb") as file:
            self.model = file.read()
        self.a, self.b = byte_level_tokens(a_file), piece_tokens(self.model)
        places = []
        for tokens in (self.a, self.b):
            place = defaultdict(list)
            for i, token in enumerate(tokens):
                if token:
                    place[token].append(i)
            places.append(place)
        pairs = {(i, j) for i, token in enumerate(self.a) for k in range(len(token)) for j in places[1].get(token[k:], ())}
        pairs |= {(i, j) for j, token in enumerate(self.b) for k in range(1, len(token)) for i in places[0].get(token[k:], ())}
        #: All pairs in ascending order, each as one number.
        self.pairs = np.sort(np.array([i * len(self.b) + j for i, j in pairs], np.int64))
        #: For each token of A the last token of B with the same bytes, or -1, and where that pair is listed. Where a
        #: single byte is both a piece and a spare byte, the piece comes last and is the one that texts hold.
        self.same = np.array([places[1].get(token, [-1])[-1] if token else -1 for token in self.a])
        self.same_pair = np.searchsorted(self.pairs, np.arange(len(self.a)) * len(self.b) + self.same)

    def linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair of tokens: read off for equal tokens, looked up for the others."""
        pair = self.same_pair[a]
        other = np.flatnonzero(self.same[a] != b)
        pair[other] = np.searchsorted(self.pairs, a[other] * len(self.b) + b[other])
        return pair


class _Aligner:
    def __init__(self, known: Vocabularies) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.known = known
        ranks = {token: i for i, token in enumerate(known.a) if token}
        self.first = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.second = SentencePieceProcessor(model_proto=known.model).encode
        self.size = [np.array([len(t) for t in tokens]) for tokens in (known.a, known.b)]
        self.width = max(len(known.a), len(known.b))
        self.names = [mark + str(i) for mark in ("", ";", ",", "|") for i in range(self.width)]

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The tokens, groups and links of each text; none for texts that a tokenizer doesn't give back."""
        a = [self.first(" " + t) if t else [] for t in texts]
        b = self.second([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            # tokens of bytes always give the text back; pieces don't if it holds their sign for a space
            if text and b"".join(map(self.known.b.__getitem__, b[k])) != (" " + text).encode():
                a[k], b[k] = [], []
        count = [np.array([len(ids) for ids in side], np.int64) for side in (a, b)]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip((a, b), count, strict=True)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.size, ids, strict=True)]
        common = [np.isin(x, y, assume_unique=True) for x, y in (ends, ends[::-1])]
        until = [np.flatnonzero(c) + 1 for c in common]  # the tokens up to the end of each group
        before = [np.concatenate([[0], u]) for u in until]
        group = [np.cumsum(c) - c for c in common]
        start = [np.concatenate([[True], c[:-1]])[: len(c)] for c in common]
        listed = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        listed[np.arange(len(ids[0])) + before[1][group[0]]] = ids[0] + self.width * np.where(start[0], 1, 2)
        listed[np.arange(len(ids[1])) + until[0][group[1]]] = ids[1] + self.width * np.where(start[1], 3, 2)
        at = np.concatenate([[0], np.cumsum(count[0] + count[1])])
        listed[at[:-1][at[:-1] < at[1:]]] -= self.width  # no mark before a text's first group
        names = list(map(self.names.__getitem__, listed.tolist()))
        links = self.known.linked(ids[0][common[0]], ids[1][common[1]])
        of_text = np.searchsorted(until[0], np.concatenate([[0], np.cumsum(count[0])]), "right")
        return pa.StructArray.from_arrays(
            [
                pa.array(count[0]), pa.array(count[1]),
                pa.array(["".join(names[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)], pa.string()),
                pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(links.astype(np.int32))),
            ],
            ["n_a", "n_b", "groups", "links"],
        )


def aligned(spark: SparkSession, text: Column, known: Vocabularies) -> Column:
    """The alignment of ``text``, with a space before it, as a struct.

    ``n_a`` and ``n_b`` are the numbers of tokens. ``groups`` lists the ids of both sides between places where tokens
    of both end, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds one number for each such place, which tells the pair of
    tokens that end there. Strings of special tokens are plain text. Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens.
    """
    sent = spark.sparkContext.broadcast(known)  # two vocabularies, whatever the size of the corpus

    @F.arrow_udf(_RESULT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(sent.value)
        for texts in batches:
            _, off = utf8(texts)
            for i, j in runs(off, PART_BYTES):
                yield aligner.align(texts.slice(i, j - i).to_pylist())

    return align(text)


def pair_counts(links: DataFrame, known: Vocabularies) -> np.ndarray:
    """How often each pair is linked in the column ``links`` of all rows.

    Pairs of equal tokens are counted in a vector as long as A's vocabulary and sent once per task; only the others,
    summed up per batch, are shuffled as pairs come.
    """
    sent = links.sparkSession.sparkContext.broadcast((known.same_pair[known.same >= 0], len(known.pairs)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, n = sent.value
        slot = np.full(n, -1)
        slot[same] = np.arange(len(same))
        total = np.zeros(len(same), np.int64)

        def rows(pair, times):
            return pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(times.astype(np.int64))], names=["pair", "times"])

        for batch in batches:
            pair = batch.column(0).flatten().to_numpy()
            place = slot[pair]
            total += np.bincount(place[place >= 0], minlength=len(same))
            yield rows(*np.unique(pair[place < 0], return_counts=True))
        yield rows(same[total > 0], total[total > 0])

    found = links.select("links").mapInArrow(counted, "pair int, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
    table = found.toArrow()  # one row for each pair at most
    counts = np.zeros(len(known.pairs), np.int64)
    counts[table["pair"].to_numpy()] = table["times"].to_numpy()
    return counts


def best_pairs(counts: np.ndarray, known: Vocabularies) -> np.ndarray:
    """Whether no other pair with the same token of B is linked more often."""
    b = known.pairs % len(known.b)
    most = np.zeros(len(known.b), np.int64)
    np.maximum.at(most, b, counts)
    return counts == most[b]


def corpus_links(spark: SparkSession, links: Column, counts: np.ndarray, best: np.ndarray) -> Column:
    """For each row, ``n_best``, its links that are the most frequent ones of their token of B, and the sum of all its links' counts."""
    sent = spark.sparkContext.broadcast((counts, best))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def judged(column: pa.Array) -> pa.Array:
        counts, best = sent.value
        pair = column.flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(x[pair], dtype=np.int64)]) for x in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(s[at[1:]] - s[at[:-1]]) for s in sums], ["n_best", "count_sum"])

    return judged(links)


def align_documents(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text line up, and how usual its links are among those of all rows.

    Returns ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``, a
    digest of the groups (empty without tokens); see ``aligned`` for the groups themselves. Rows stay as they are,
    repeated and null ids included; other columns are not read. An empty table gives an empty result.
    """
    spark, known = docs.sparkSession, Vocabularies(a_file, b_file)
    found = saved(
        docs.select(F.col(id_col).alias("id"), aligned(spark, F.col(text_col), known).alias("x")).select(
            "id", "x.n_a", "x.n_b", "x.links", F.when(F.col("x.groups") == "", "").otherwise(F.sha2("x.groups", 256)).alias("digest")
        )
    )
    counts = pair_counts(found, known)
    size = F.size("links").cast("bigint")
    judged = found.withColumn("y", corpus_links(spark, F.col("links"), counts, best_pairs(counts, known)))
    return judged.select(
        F.col("id").alias(id_col), "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"),
        "y.n_best", "y.count_sum", F.col("digest").alias("groups_sha256"),
    )
