"""Find secrets in texts: fixed patterns, and a character network for what they miss."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import saved

#: Kinds of findings in the order in which those with equal starts are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What the network judges: long runs of these characters with a digit among them.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Characters of a candidate and of the text on either side that the network reads at a time.
INNER, OUTER = 48, 24
#: How far the network moves on in a longer candidate.
STEP = 12
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ALPHABET = np.full(129, 11)  # character classes; 12 stands for no character
for _i, _chars in enumerate(["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \n\t", "=:", "\"'", "/+", "._-", "@"]):
    _ALPHABET[list(_chars.encode())] = _i
CLASSES = 13


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all findings of the fixed patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if ":" in text or "=" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every token that the network judges."""
    return [m.span() for m in TOKEN.finditer(text) if any(c in "0123456789" for c in m.group())]


def places(start: int, end: int) -> list[int]:
    """Where the windows over a candidate begin; the last one ends with it."""
    last = max(start, end - INNER)
    return [*range(start, last, STEP), last]


def window(text: str, start: int, end: int, at: int | None = None) -> np.ndarray:
    """Classes of the characters before, within (from ``at``) and after a candidate, each part padded to its length."""
    at = start if at is None else at
    parts = []
    for part, size, left in ((text[max(0, start - OUTER) : start], OUTER, True), (text[at : min(end, at + INNER)], INNER, False), (text[end : end + OUTER], OUTER, False)):
        codes = _ALPHABET[np.minimum(np.frombuffer(part.encode("utf-32-le"), np.uint32), 128)]
        pad = np.full(size - len(codes), CLASSES - 1)
        parts.append(np.concatenate([pad, codes] if left else [codes, pad]))
    return np.concatenate(parts)


def labelled_windows(text: str) -> Iterator[tuple[bool, np.ndarray]]:
    """The windows over all candidates: whether a finding of the fixed patterns lies there, and the window.

    Windows that hold less than half of what they could of a finding are left out.
    """
    tokens = candidates(text)
    spans = pattern_spans(text) if tokens else []
    for start, end in tokens:
        inside = [(max(s, start), min(e, end)) for s, _, e in spans if s < end and start < e]
        for at in places(start, end):
            shares = [(min(e, at + INNER) - max(s, at)) / min(e - s, INNER) for s, e in inside]
            share = max(shares, default=0)
            if share <= 0 or share >= 0.5:
                yield share > 0, window(text, start, end, at)


WIDTH = 2 * OUTER + INNER
TAPS = 5
FILTERS = 12
#: Windows that are worked on at once.
PART = 64
_SEGMENTS = np.searchsorted([OUTER - 2, OUTER + INNER - 2], np.arange(WIDTH - TAPS + 1), "right")


def _forward(p: dict, x: np.ndarray):
    """Convolve, keep the mean response before, in and after the candidate, and its peak, and weigh them."""
    hot = np.eye(CLASSES)[x].reshape(len(x), WIDTH * CLASSES)
    hot = np.lib.stride_tricks.sliding_window_view(hot, TAPS * CLASSES, axis=1)[:, ::CLASSES].reshape(-1, TAPS * CLASSES)
    wave = np.maximum((hot @ p["filters"]).reshape(len(x), len(_SEGMENTS), FILTERS) + p["bias"], 0)
    means = [wave[:, _SEGMENTS == k].mean(axis=1) for k in range(3)]
    peak = wave.argmax(axis=1)
    pooled = np.concatenate([*means, np.take_along_axis(wave, peak[:, None], 1)[:, 0]], axis=1)
    return hot, wave, peak, pooled, pooled @ p["out"] + p["shift"]


def probability(model: dict, x: np.ndarray) -> np.ndarray:
    """Calibrated probability that each candidate is a secret."""
    scores = [_forward(model, x[i : i + PART])[-1] for i in range(0, len(x), PART)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate([*scores, np.zeros(0)]) * model["slope"] + model["offset"], -30, 30)))


#: The parameters of the network and their shapes.
_SHAPES = {"filters": (TAPS * CLASSES, FILTERS), "bias": (FILTERS,), "out": (4 * FILTERS,), "shift": (1,)}

#: Adds up, over all labelled windows, what a function of some of them returns. The function takes the windows,
#: whether each is a secret, and whether it is kept apart from the training.
Total = Callable[[Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _network(flat: np.ndarray) -> dict:
    """The parameters that lie end to end in ``flat``."""
    ends = np.cumsum([np.prod(shape) for shape in _SHAPES.values()])[:-1]
    return {k: part.reshape(shape) for (k, shape), part in zip(_SHAPES.items(), np.split(flat, ends), strict=True)}


def _loss(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logistic loss of each score and its derivative."""
    return np.logaddexp(0, np.where(y, -score, score)), 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y


def _slopes(p: dict, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The weighted loss of some windows, followed by its derivatives by all parameters."""
    hot, wave, peak, pooled, score = _forward(p, x)
    loss, slope = _loss(score, y)
    slope = slope * weight
    back = slope[:, None] * p["out"]
    dwave = np.concatenate(
        [np.repeat(back[:, None, k * FILTERS : (k + 1) * FILTERS] / n, n, axis=1) for k, n in enumerate(np.bincount(_SEGMENTS))], axis=1
    )
    at = np.take_along_axis(dwave, peak[:, None], 1)
    np.put_along_axis(dwave, peak[:, None], at + back[:, None, 3 * FILTERS :], 1)
    dwave *= wave > 0
    flat = dwave.reshape(-1, FILTERS)
    return np.concatenate([[loss @ weight], (hot.T @ flat).ravel(), flat.sum(axis=0), pooled.T @ slope, [slope.sum()]])


def _minimum(slopes: Callable[[np.ndarray], np.ndarray], z: np.ndarray, steps: int) -> np.ndarray:
    """Where a function is smallest, by L-BFGS from ``z``; ``slopes`` returns its value and its derivatives."""
    now, past = slopes(z), []
    for _ in range(steps):
        way, shares = -now[1:], []
        for s, g in reversed(past):
            shares.append(s @ way / (s @ g))
            way = way - shares[-1] * g
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1, np.linalg.norm(way)))
        for s, g in past:
            way = way + s * (shares.pop() - g @ way / (s @ g))
        rate = 1.0
        while (new := slopes(z + rate * way))[0] > now[0] + 1e-4 * rate * (now[1:] @ way):
            rate /= 4
            if rate < 1e-4:
                return z
        s, g = rate * way, new[1:] - now[1:]
        if s @ g > 1e-10 * (g @ g):
            past = [*past[-9:], (s, g)]
        gain, z, now = now[0] - new[0], z + s, new
        if gain < 1e-4 * now[0]:
            break
    return z


def _fit(total: Total, recall: float, steps: int) -> dict | None:
    """Train on all windows that are not kept apart; calibrate and choose the threshold on all that are."""
    counts = total(lambda x, y, apart: np.bincount(2 * apart + y, minlength=4).astype(float))
    if min(counts[:2] + counts[2:]) < 5 or not counts[:2].all():
        return None

    def training(flat: np.ndarray) -> np.ndarray:
        p = _network(flat)
        ridge = np.concatenate([[5e-4 * flat @ flat], 1e-3 * flat])
        return ridge + total(lambda x, y, apart: _slopes(p, x[~apart], y[~apart], 0.5 / counts[y[~apart].astype(int)]))

    rng = np.random.default_rng(11)
    start = {k: rng.normal(0, 0.3, shape) if k in ("filters", "out") else np.zeros(shape) for k, shape in _SHAPES.items()}
    p = _network(_minimum(training, np.concatenate([v.ravel() for v in start.values()]), steps))

    def calibration(line: np.ndarray) -> np.ndarray:  # logistic regression on the score alone, drawn towards slope one
        def part(x: np.ndarray, y: np.ndarray, apart: np.ndarray) -> np.ndarray:
            score = _forward(p, x[apart])[-1]
            loss, slope = _loss(line[0] * score + line[1], y[apart])
            return np.array([loss.sum(), slope @ score, slope.sum()])

        off = line - [1, 0]
        return total(part) / max(1, counts[2:].sum()) + np.concatenate([[0.025 * off @ off], 0.05 * off])

    slope, offset = _minimum(calibration, np.array([1.0, 0.0]), 20)
    model = p | {"slope": slope, "offset": offset}
    if not counts[3]:
        return model | {"threshold": 0.5}
    low, high = -31.0, 31.0
    for _ in range(3):  # each time a thousandth of the range is left
        edges = np.linspace(low, high, 1001)
        cuts = 1 / (1 + np.exp(-edges))
        missed = total(lambda x, y, apart: np.searchsorted(np.sort(probability(model, x[apart & y])), cuts).astype(float))
        last = np.flatnonzero(missed <= int((1 - recall) * counts[3]))[-1]
        low, high = edges[last], edges[min(last + 1, 1000)]
    return model | {"threshold": float(1 / (1 + np.exp(-low)))}


def fit_detector(x: np.ndarray, y: np.ndarray, recall: float = 0.98, steps: int = 100) -> dict | None:
    """Train on labelled windows in memory, calibrate on a fifth kept apart, and choose the threshold there.

    The threshold is the highest that still finds ``recall`` of the labelled secrets.
    Without at least five findings of each label there is no model.
    """
    apart = np.random.default_rng(11).permutation(len(x)) % 5 == 0
    parts = [slice(i, i + PART) for i in range(0, max(1, len(x)), PART)]
    return _fit(lambda part: sum(part(x[i], y[i], apart[i]) for i in parts), recall, steps)


def labelled_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All different windows over candidates, and whether the fixed patterns find a ``secret`` there."""

    @F.arrow_udf("array<struct<secret:boolean,window:binary>>")
    def search(column: pa.Array) -> pa.Array:
        rows = [
            [{"secret": secret, "window": x.astype(np.uint8).tobytes()} for secret, x in labelled_windows(text or "")]
            for text in column.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.struct([("secret", pa.bool_()), ("window", pa.binary())])))

    return docs.select(F.explode(search(F.col(text_col))).alias("f")).select("f.*").distinct()


def learned_detector(docs: DataFrame, text_col: str = "text", recall: float = 0.98, steps: int = 100) -> dict | None:
    """Train as ``fit_detector`` does, on all labelled windows of all texts.

    The windows stay spread over the tasks. Each step of the training reads all of them, and only sums reach the driver.
    """
    apart = (F.pmod(F.xxhash64("secret", "window"), F.lit(5)) == 0).alias("apart")
    cores = docs.sparkSession.sparkContext.defaultParallelism  # windows are small, but every step works long on each of them
    spread = labelled_findings(docs, text_col).select("secret", "window", apart).repartition(cores, "window")
    found = saved(spread.sortWithinPartitions("window", "secret"))

    def total(part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            done = 0
            for whole in batches:
                for i in range(0, len(whole), PART):
                    secret, windows, apart = whole.slice(i, PART).columns
                    x = np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, WIDTH).astype(np.int64)
                    done = done + part(x, *(np.array(c.to_pylist(), bool) for c in (secret, apart)))
            if np.ndim(done):
                yield pa.RecordBatch.from_arrays([pa.array([done], pa.list_(pa.float64()))], ["sums"])

        rows = found.mapInArrow(sums, "sums array<double>").toArrow()["sums"].to_pylist()
        return np.sum(rows, axis=0) if rows else part(np.zeros((0, WIDTH), np.int64), *np.zeros((2, 0), bool))

    return _fit(total, recall, steps)


def _highest(model: dict, texts: list[str | None], tokens: list[tuple[int, int, int]]) -> np.ndarray:
    """The highest probability that the network gives to any window over each candidate."""
    best = np.zeros(len(tokens))
    over = ((k, window(texts[i], start, end, at)) for k, (i, start, end) in enumerate(tokens) for at in places(start, end))
    while some := list(islice(over, 8192)):
        np.maximum.at(best, [k for k, _ in some], probability(model, np.array([x for _, x in some])))
    return best


def _found(texts: list[str | None], model: dict | None) -> Iterator[list[tuple[int, int, int]]]:
    base = [pattern_spans(t) if t else [] for t in texts]
    if model:
        free = [
            (i, start, end) for i, t in enumerate(texts) if t for start, end in candidates(t)
            if not any(s < end and start < e for s, _, e in base[i])
        ]
        for (i, start, end), p in zip(free, _highest(model, texts, free), strict=True):
            if p >= model["threshold"]:
                base[i] = sorted([*base[i], (start, 3, end)])
    yield from base


def secret_spans(text: Column, model: dict | None) -> Column:
    """All findings in a text: kind, and start and end (exclusive) in code points, in order of start.

    The findings of the fixed patterns are always among them; ``model`` adds tokens that look like secrets.
    Null and empty texts have none.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found] for found in _found(column.to_pylist(), model)], spans)

    return find(text)


def redacted(text: Column, model: dict | None, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mark``; findings that overlap share one. Null stays null."""

    @F.arrow_udf("string")
    def cover(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        out = []
        for text, found in zip(texts, _found(texts, model), strict=True):
            parts, done = [], 0
            for start, _, end in found:
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if found else text)
        return pa.array(out, pa.string())

    return cover(text)
