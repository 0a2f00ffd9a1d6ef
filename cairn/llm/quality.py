"""Text quality from positive and unlabelled texts.

The classifier sees trusted good texts and unlabelled web text, never texts marked as bad. It minimises the
non-negative unbiased risk: the unlabelled texts count as bad, and the share of good ones among them, the
estimated class prior, is taken off again, but never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.kernels import RollingHash, distinct, runs, utf8, words

_KINDS = ["\n\r", " \t", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()", "!?", "|", "/_=+@"]
#: The kind of each byte; other signs come next to last, bytes of non-ASCII characters last.
_KIND = np.full(256, len(_KINDS))
_KIND[128:] = len(_KINDS) + 1
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _i
N_KINDS = len(_KINDS) + 2


def text_features(buf: np.ndarray, off: np.ndarray, rolling: RollingHash) -> np.ndarray:
    """Shares of byte kinds and of pairs of them, word lengths, repetition and length of each text."""
    n = len(off) - 1
    size = np.diff(off)
    text = np.repeat(np.arange(n), size)
    kind = _KIND[buf]
    pairs = np.full(len(buf), N_KINDS * N_KINDS)
    pairs[1:] = kind[:-1] * N_KINDS + kind[1:]
    pairs[off[:-1][size > 0]] = N_KINDS * N_KINDS
    width = N_KINDS * N_KINDS + 1
    counts = np.bincount(text * width + pairs, minlength=n * width).reshape(n, width)[:, :-1]
    single = np.bincount(text * N_KINDS + kind, minlength=n * N_KINDS).reshape(n, N_KINDS)
    word, at = words(buf, off, rolling)
    n_words = np.diff(at)
    owner = np.repeat(np.arange(n), n_words)
    again = np.zeros(len(word))
    again[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    different = np.diff(distinct(word, at)[1])
    some = np.maximum(n_words, 1)
    rest = [
        np.log1p(size), np.log1p(n_words), size / some, different / some, different / some ** 0.9,
        np.bincount(owner, again, n) / some, n_words == 0,
    ]
    shares = np.concatenate([single, counts], axis=1) / np.maximum(size, 1)[:, None]
    return np.concatenate([np.sqrt(shares), np.stack(rest, axis=1)], axis=1).astype(np.float32)


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    buf, off = utf8(column)
    rolling = RollingHash()
    for i, j in runs(off):
        yield text_features(buf[off[i] : off[j]], off[i : j + 1] - off[i], rolling)


def _scores(model: dict, x: np.ndarray) -> np.ndarray:
    hidden = np.maximum((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"], 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ model["w2"] + model["b2"], -30, 30)))


def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, seed: int = 7) -> dict:
    """Minimise the non-negative risk with the logistic loss of a small network, by Adam on random batches."""
    rng = np.random.default_rng(seed)
    every = np.concatenate([good, unlabelled])
    model = {"mean": every.mean(axis=0), "scale": every.std(axis=0) + 0.05}
    good, unlabelled = ((x - model["mean"]) / model["scale"] for x in (good, unlabelled))
    width = 24
    p = [rng.normal(0, 1 / np.sqrt(good.shape[1]), (good.shape[1], width)), np.zeros(width), rng.normal(0, 0.2, width), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, steps + 1):
        a, b = (x[rng.integers(0, len(x), 256)] for x in (good, unlabelled))
        x = np.concatenate([a, b])
        hidden = np.maximum(x @ p[0] + p[1], 0)
        out = hidden @ p[2] + p[3]
        share = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_bad = np.logaddexp(0, out)
        bad_risk = as_bad[256:].mean() - prior * as_bad[:256].mean()
        if bad_risk >= 0:
            slope = np.concatenate([prior * (share[:256] - 1) - prior * share[:256], share[256:]]) / 256
        else:  # overfitted: walk back until the risk of bad texts is positive again
            slope = np.concatenate([prior * share[:256], -share[256:]]) / 256
        back = np.outer(slope, p[2]) * (hidden > 0)
        slopes = [x.T @ back + 1e-3 * p[0], back.sum(axis=0), hidden.T @ slope + 1e-3 * p[2], np.array([slope.sum()])]
        rate = 3e-3 * (1 - step / steps) + 1e-5
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            p[k] = p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model | dict(zip(("w1", "b1", "w2", "b2"), (x.astype(np.float32) for x in p), strict=True))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """An upper estimate of the share of good texts among the unlabelled, from scores of both.

    Whatever region of scores is taken, the unlabelled texts hold at least ``prior`` times the share of the good
    ones there. The tightest bound over the regions above a score estimates the prior.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.4, 40))
    above_good = (good[None, :] >= cuts[:, None]).mean(axis=1)
    above = (unlabelled[None, :] >= cuts[:, None]).mean(axis=1)
    error = np.sqrt(above * (1 - above) / len(unlabelled)) + np.sqrt(above_good * (1 - above_good) / len(good))
    return float(np.clip(((above + error) / above_good).min(), 0.05, 0.99))


def fit_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20000) -> dict:
    """Learn from the texts whose ids ``trusted`` lists, and from ``docs`` as unlabelled text.

    At most ``sample`` texts of each kind are used, chosen by a hash of their ids. Without both kinds of texts
    the model scores every text one half.
    """
    known = trusted.select(F.col(id_col).alias("known")).distinct()

    def chosen(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample)

    picked = (
        chosen(docs.join(known, docs[id_col] == known.known, "left_semi")).withColumn("good", F.lit(True))
        .union(chosen(docs).withColumn("good", F.lit(False)))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (
        texts.join(F.broadcast(picked), "id")  # twice ``sample`` rows at most
        .select("good", feature_column(F.col("text")).alias("x")).toArrow()
    )
    width = N_KINDS * (N_KINDS + 1) + 7
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    good = found["good"].to_numpy()
    if not good.any() or good.all():
        return {"mean": np.zeros(width), "scale": np.ones(width), "w1": np.zeros((width, 1)), "b1": np.zeros(1), "w2": np.zeros(1), "b2": np.zeros(1)}
    order = np.lexsort((*x.T[:8], good))  # the model must not depend on the order in which rows arrive
    x, good = x[order], good[order]
    rough = _fit(x[good], x[~good], 0.5, steps=1000)
    prior = class_prior(_scores(rough, x[good]), _scores(rough, x[~good]))
    return _fit(x[good], x[~good], prior) | {"prior": prior}


def feature_column(text: Column) -> Column:
    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        x = np.concatenate([*_features(column), np.zeros((0, N_KINDS * (N_KINDS + 1) + 7), np.float32)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))

    return features(text)


def quality_score(text: Column, model: dict) -> Column:
    """The probability, from 0 to 1, that a text is good; null and empty texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(_scores(model, x) for x in _features(column)), np.zeros(0)]).astype(np.float64))

    return score(text)
