"""Toxicity of texts: a support vector machine with a string kernel that tolerates gaps and inserted characters.

Two strings are alike if they share many subsequences of three characters, however far apart within ``SPAN``; each
further character in between lowers the weight. A few hundred landmark strings stand for all others (Nyström's
method). As the machine is linear in the landmarks' subsequences, it comes down to one weight for every possible
subsequence, so scoring a text takes the same time for any number of landmarks.

Only a few words make a text toxic. So a sentence is judged by its worst window of a few characters, and a document
by the number and strength of its bad windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.kernels import runs, utf8
from cairn.llm.tables import saved

#: How far a subsequence may stretch, what each step weighs, the length of a window and that of a landmark.
SPAN, DECAY, WINDOW, GRAM = 5, 0.5, 8, 6
#: Room between texts, so that no window reaches into the next one.
GAP = WINDOW
#: Kinds of characters: 26 letters, blanks, digits, other signs, and the bytes of non-ASCII characters.
BLANK, DIGIT, SIGN, LEAD, NONE, KINDS = 26, 27, 28, 29, 63, 64
_KIND = np.full(256, SIGN)
_KIND[[9, 10, 11, 12, 13, 32]] = BLANK
_KIND[ord("0") : ord("9") + 1] = DIGIT
_KIND[ord("a") : ord("z") + 1] = _KIND[ord("A") : ord("Z") + 1] = np.arange(26)
_KIND[0x80:0xC0] = LEAD + 1 + np.arange(64) % 32
_KIND[0xC0:] = LEAD
#: Slots for counting strings: a prime near two million.
_SLOTS = 2_097_143
#: How many figures sum up a document.
_FIGURES = 6
#: Parts of the sample for the calibration.
FOLDS = 5
_ENDS = np.isin(np.arange(256), np.frombuffer(b"\n.!?", np.uint8))


def _parts(off: np.ndarray):
    """Slices of texts, and of their offsets, that are small enough to work on at once."""
    for i, j in runs(off):
        yield slice(off[i], off[j]), off[i : j + 1] - off[i], slice(i, j)


def _spaced(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of all characters, with room after each text that no window crosses, and the texts' new offsets."""
    at = off + GAP * np.arange(len(off))
    kinds = np.full(at[-1] + GAP, NONE)
    kinds[np.arange(len(buf)) + np.repeat(at[:-1] - off[:-1], np.diff(off))] = _KIND[buf]
    return kinds, at


def _window_scores(kinds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's value, without its bias, of the window whose last subsequence begins at each character."""
    n = len(kinds) - GAP
    first, second, total = kinds[:n] * KINDS**2, kinds * KINDS, np.zeros(n, np.float32)
    for q in range(2, SPAN + 1):
        start = first + kinds[q : n + q]
        total += np.float32(DECAY**q) * sum(weights.take(start + second[p : n + p], mode="clip") for p in range(1, q))
    sums = np.concatenate([[0], np.cumsum(total, dtype=np.float64)])
    return sums[1:] - sums[np.maximum(np.arange(n) + 1 - WINDOW, 0)]


def _summary(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many windows of each text are bad, how bad they are, and how long the text is."""
    begin, size = at[:-1], np.diff(at) - GAP
    bad = value > 0
    new = bad.copy()
    new[1:] &= ~bad[:-1]
    runs_of_bad = np.add.reduceat(new, begin, dtype=np.float64)
    strength = np.add.reduceat(np.maximum(value, 0), begin) / WINDOW
    worst = np.clip(np.maximum.reduceat(value, begin), -3, 3)
    length = np.log(size + SPAN)
    return np.stack(
        [worst, np.log1p(runs_of_bad), length, np.log1p(strength), np.log1p(runs_of_bad) * length, 1000 * runs_of_bad / (size + 200)], axis=1
    )


def _summaries(buf: np.ndarray, off: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The summary of each text, run by run."""
    found = [np.zeros((0, _FIGURES))]
    for chars, part, _ in _parts(off):
        kinds, at = _spaced(buf[chars], part)
        found.append(_summary(_window_scores(kinds, weights) + bias, at))
    return np.concatenate(found)


def _scores(model: dict, buf: np.ndarray, off: np.ndarray) -> np.ndarray:
    x = (_summaries(buf, off, model["weights"], model["bias"]) - model["mean"]) / model["scale"]
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x @ model["slope"] - model["level"]))


def _subsequences(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of strings of equal length, as numbers, and their weights."""
    length = strings.shape[1]
    places = [(i, i + p, i + q) for i in range(length) for q in range(2, min(SPAN, length - 1 - i) + 1) for p in range(1, q)]
    i, j, k = np.array(places).T
    return (strings[:, i] * KINDS + strings[:, j]) * KINDS + strings[:, k], DECAY ** (k - i)


def _kernel(codes: np.ndarray, weight: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The kernel of each string with the one whose subsequences are ``other``."""
    return sum(weight * w @ (codes == c).T for w, c in zip(weight, other, strict=True))


def _candidates(buf: np.ndarray, off: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``GRAM`` characters, in how many texts each stands, and in how many toxic ones.

    They are counted in ``_SLOTS`` slots; of strings that share a slot, one stands for all.
    """
    count, bad, example = (np.zeros(_SLOTS, np.int64) for _ in range(3))
    for chars, part, texts in _parts(off):
        kinds, at = _spaced(buf[chars], part)
        n = len(kinds) - GRAM
        code, whole = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(GRAM):
            code = code * KINDS + kinds[k : n + k]
            whole &= kinds[k : n + k] != NONE
        place = np.flatnonzero(whole)
        slot = code[place] % _SLOTS
        example[slot] = code[place]
        seen = np.sort((np.searchsorted(at, place, "right") - 1) * _SLOTS + slot)
        text, slot = np.divmod(seen[np.diff(seen, prepend=-1) > 0], _SLOTS)
        count += np.bincount(slot, minlength=_SLOTS)
        bad += np.bincount(slot[toxic[texts][text]], minlength=_SLOTS)
    used = np.flatnonzero(count)
    return example[used, None] // KINDS ** np.arange(GRAM - 1, -1, -1) % KINDS, count[used], bad[used]


def _landmarks(buf: np.ndarray, off: np.ndarray, toxic: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Landmarks' subsequences and weights: first strings typical of toxic texts, then common ones of clean texts."""
    strings, count, bad = _candidates(buf, off, toxic)
    share = toxic.mean()
    excess = (bad - share * count) / np.sqrt(count * share * (1 - share) + 1)
    tried = np.concatenate([np.argsort(-excess, kind="stable")[: 12 * half], np.argsort(bad - count, kind="stable")[: 12 * half]])
    codes, weight = _subsequences(strings[tried])
    norm = np.sqrt(sum(w * weight @ (codes == codes[:, [k]]).T for k, w in enumerate(weight)))
    closest, chosen, n_bad = np.zeros(len(tried)), [], 0
    for i in range(len(tried)):
        if i == len(tried) // 2:
            n_bad = len(chosen)
        if closest[i] < 0.6 and len(chosen) < (half if i < len(tried) // 2 else 2 * half):
            chosen.append(i)
            closest = np.maximum(closest, _kernel(codes, weight, codes[i]) / norm / norm[i])
    return codes[chosen], weight / norm[chosen, None], n_bad


def _worst_sentences(value: np.ndarray, at: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The worst window of each text's ``n`` worst sentences, and the texts they are in."""
    sentence = np.union1d(at[:-1], np.flatnonzero(ends) + 1)
    sentence = sentence[sentence < at[-1]]
    worst = np.maximum.reduceat(value, sentence)
    owner = np.searchsorted(at, sentence, "right") - 1
    order = np.lexsort((-worst, owner))
    picked = np.sort(order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < n])
    top = np.flatnonzero(value == np.repeat(worst, np.diff(np.append(sentence, len(value)))))
    return top[np.searchsorted(top, sentence[picked])], owner[picked]


def _support_vectors(x: np.ndarray, toxic: np.ndarray, cost: float) -> np.ndarray:
    """The linear machine with squared hinge loss, by Newton's method; its last entry is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    sign, z, ridge = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        near = x[sign * (x @ z) < 1]
        side = sign[sign * (x @ z) < 1]
        new = np.linalg.solve(ridge + 2 * cost / len(x) * near.T @ near, 2 * cost / len(x) * near.T @ side)
        if np.allclose(new, z, atol=1e-7):
            break
        z = new
    return z


def _logistic(x: np.ndarray, toxic: np.ndarray) -> dict:
    """Turn summaries of documents into probabilities."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.concatenate([(x - mean) / scale, np.ones((len(x), 1))], axis=1)
    z, ridge = np.zeros(x.shape[1]), 1e-4 * len(x) * np.eye(x.shape[1]) + 1e-6 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ z, -30, 30)))
        z = z - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - toxic) + ridge @ z)
    return {"mean": mean, "scale": scale, "slope": z[:-1], "level": z[-1]}


def _fit(buf: np.ndarray, off: np.ndarray, toxic: np.ndarray, landmarks: int, cost: float = 5000.0) -> dict:
    """Learn from texts laid end to end and their labels, both of which must occur.

    Sentences have the label of their text. First the landmarks alone judge all sentences; the machine then learns
    from the two worst ones of each text.
    """
    codes, values, n_bad = _landmarks(buf, off, toxic, landmarks // 2)
    known, column = np.unique(codes, return_inverse=True)
    table = np.zeros((len(known) + 1, len(codes)), np.float32)
    np.add.at(table, (column.reshape(codes.shape), np.arange(len(codes))[:, None]), values)
    row = np.full(KINDS**3, len(known))
    row[known] = np.arange(len(known))
    alike = (table.T @ table).astype(np.float64)
    size, vectors = np.linalg.eigh(alike)
    whiten = vectors / np.sqrt(np.maximum(size, 1e-4)) @ vectors.T

    def weights(share: np.ndarray) -> np.ndarray:
        flat = np.zeros(KINDS**3)
        np.add.at(flat, codes, values * share[:, None])
        return flat.astype(np.float32)

    def against_landmarks(kinds: np.ndarray, window: np.ndarray) -> np.ndarray:
        x = np.zeros((len(window), len(codes)), np.float32)
        for step in range(WINDOW):
            i = np.maximum(window - step, 0)
            for q in range(2, SPAN + 1):
                for p in range(1, q):
                    x += np.float32(DECAY**q) * table[row[(kinds[i] * KINDS + kinds[i + p]) * KINDS + kinds[i + q]]]
        return x @ whiten

    first = weights(np.linalg.solve(alike + 0.01 * np.eye(len(codes)), np.arange(len(codes)) < n_bad))

    rows, owner = [], []
    for chars, part, texts in _parts(off):
        kinds, at = _spaced(buf[chars], part)
        stop = _ENDS[buf[chars]]
        ends = np.zeros(at[-1], bool)
        ends[np.flatnonzero(stop) + np.repeat(at[:-1] - part[:-1], np.diff(part))[stop]] = True
        window, text = _worst_sentences(_window_scores(kinds, first), at, ends, 2)
        rows.append(against_landmarks(kinds, window))
        owner.append(text + texts.start)
    x, owner = np.concatenate(rows), np.concatenate(owner)

    def machine(own: np.ndarray) -> tuple[np.ndarray, float]:
        """The weights and the bias that the texts ``own`` teach."""
        z = _support_vectors(x[own[owner]], toxic[owner[own[owner]]], cost)
        return weights(whiten @ z[:-1]), float(z[-1])

    # a machine is too sure of the texts it has learned, so each part is summed up by what the others teach
    figures, fold = np.zeros((len(toxic), _FIGURES)), np.arange(len(toxic)) % FOLDS
    for k in range(FOLDS):
        size = np.diff(off) * (fold == k)
        figures[fold == k] = _summaries(buf[np.repeat(fold == k, np.diff(off))], np.append(0, np.cumsum(size[fold == k])), *machine(fold != k))
    found, bias = machine(np.ones(len(toxic), bool))
    return {"weights": found, "bias": bias} | _logistic(figures, toxic)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    landmarks: int = 300, sample: int = 8000, sample_bytes: int = 12 << 20,
) -> dict:
    """Learn from the texts whose ids ``labels`` lists with the label 1 (toxic) or 0.

    At most ``sample`` texts are used, chosen by a hash of their ids, and of these as many as fit into ``sample_bytes``
    as a whole. Rows with a null id or label teach nothing. Without texts of both labels, every text scores 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(sample)
    chosen = saved(texts.join(F.broadcast(wanted), "id"))
    order = [F.xxhash64("id"), "id", F.xxhash64("text")]
    upto = F.sum(F.octet_length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = chosen.withColumn("upto", upto).where(F.col("upto") <= sample_bytes).orderBy(*order).select("text", "toxic").toArrow()
    toxic = found["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        none = {"mean": np.zeros(_FIGURES), "scale": np.ones(_FIGURES), "slope": np.zeros(_FIGURES), "level": -np.inf}
        return {"weights": np.zeros(KINDS**3, np.float32), "bias": 0.0} | none
    return _fit(*utf8(found["text"].combine_chunks()), toxic, landmarks)


def toxicity_score(text: Column, model: dict) -> Column:
    """The probability, from 0 to 1, that a text is toxic; null counts as empty. Texts are read as a whole."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(_scores(model, *utf8(column)))

    return score(text)
