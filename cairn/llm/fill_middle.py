"""Fill-in-the-middle texts: a text is cut in three and its middle moved to the end, behind marks.

Every byte of a batch gets the distance by which it moves. The distances change only at the cuts, so they are
written there as differences and summed up; one scatter then builds all outputs and one gather restores them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.llm.kernels import runs, utf8

#: The marks that stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Forms: the text itself; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = 0, 1, 2
FORMS = pa.array(["plain", "psm", "spm"])
_WIDTH = len(PREFIX)
_RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


def _begins(buf: np.ndarray) -> np.ndarray:
    """Whether each byte begins a character."""
    return (buf & 0xC0) != 0x80


def _units(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units begin, which are runs of ASCII letters and single other characters, and each text's share of them."""
    letter = (buf | 0x20) - np.uint8(ord("a")) < 26
    inside = np.zeros(len(buf), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[off[:-1][off[:-1] < off[1:]]] = False
    start = np.flatnonzero(_begins(buf) & ~inside)
    return start, np.searchsorted(start, off)


def _mark_places(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where marks stand, the letter of each, and the text that holds it."""
    at = np.flatnonzero(buf[:-2] == ord("<")) if len(buf) > 2 else np.zeros(0, np.int64)
    at = at[(buf[at + 2] == ord(">")) & np.isin(buf[at + 1], np.frombuffer(b"PSM", np.uint8))]
    text = np.searchsorted(off, at, "right") - 1
    whole = at + _WIDTH <= off[text + 1]
    return at[whole], buf[at[whole] + 1], text[whole]


def _moves(off: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray):
    """How far each byte of the texts moves, the outputs' offsets, and the places of the three marks.

    ``first`` and ``second`` are the places of the cuts, at which the middle and the suffix begin.
    """
    begin, end = off[:-1], off[1:]
    prefix, middle, suffix = first - begin, second - first, end - second
    out = np.concatenate([[0], np.cumsum(end - begin + 3 * _WIDTH * (form != PLAIN))])
    base, spm = out[:-1], form == SPM
    p_mark = np.where(spm, base + _WIDTH + suffix, base)
    s_mark = np.where(spm, base, base + _WIDTH + prefix)
    m_mark = base + 2 * _WIDTH + prefix + suffix
    targets = np.stack([p_mark + _WIDTH, m_mark + _WIDTH, s_mark + _WIDTH], axis=1)
    starts = np.stack([begin, first, second], axis=1)
    distance = np.where((form == PLAIN)[:, None], (base - begin)[:, None], targets - starts).ravel()
    change = np.zeros(off[-1] + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(distance, prepend=0))
    return np.cumsum(change)[:-1], out, (p_mark, s_mark, m_mark)


def _strings(buf: np.ndarray, off: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(off) - 1, [None, pa.py_buffer(off.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(buf))])


def rearrange(buf: np.ndarray, off: np.ndarray, draws: np.ndarray, plain_share: int, spm_share: int) -> pa.StructArray:
    """The texts between the offsets ``off`` in their drawn forms; ``draws`` has four whole numbers for each."""
    start, at = _units(buf, off)
    n = np.diff(at)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    place = np.append(start, off[-1])
    first, second = (np.where(cut < n, place[np.minimum(at[:-1] + cut, len(start))], off[1:]) for cut in cuts.T)
    form = np.where(draws[:, 3] % 100 < spm_share, SPM, PSM)
    form[(n == 0) | (draws[:, 2] % 100 >= 100 - plain_share)] = PLAIN
    form[_mark_places(buf, off)[2]] = PLAIN
    move, out, marks = _moves(off, first, second, form)
    result = np.empty(out[-1], np.uint8)
    result[np.arange(len(buf)) + move] = buf
    moved = form != PLAIN
    for mark, where in zip((PREFIX, SUFFIX, MIDDLE), marks, strict=True):
        result[where[moved, None] + np.arange(_WIDTH)] = np.frombuffer(mark, np.uint8)
    chars = np.concatenate([[0], np.cumsum(_begins(buf))])
    plain = pa.array(~moved)
    size = [pc.if_else(plain, pa.scalar(None, pa.int64()), pa.array(chars[b] - chars[a])) for a, b in ((off[:-1], first), (first, second))]
    return pa.StructArray.from_arrays(
        [pa.array(n), FORMS.take(pa.array(form)), *size, _strings(result, out)], ["n", "form", "prefix_chars", "middle_chars", "output"]
    )


def restore(buf: np.ndarray, off: np.ndarray, form: np.ndarray) -> pa.Array:
    """The original texts, from their outputs and forms alone."""
    at, letter, text = _mark_places(buf, off)
    places = []
    for mark in (PREFIX, SUFFIX, MIDDLE):
        place, own = off[:-1].copy(), letter == mark[1]
        place[text[own]] = at[own]
        places.append(place)
    p_mark, s_mark, m_mark = places
    spm = form == SPM
    prefix = np.where(spm, m_mark, s_mark) - p_mark - _WIDTH
    middle = off[1:] - m_mark - _WIDTH
    size = np.diff(off) - 3 * _WIDTH * (form != PLAIN)
    source = np.concatenate([[0], np.cumsum(size)])
    prefix, middle = (np.where(form == PLAIN, 0, x) for x in (prefix, middle))
    move, _, _ = _moves(source, source[:-1] + prefix, source[:-1] + prefix + middle, form)
    return _strings(buf[np.arange(source[-1]) + move], source)


def fill_in_middle(text: Column, key: Column, seed: int = 1, plain_share: int = 10, spm_share: int = 20) -> Column:
    """``text`` cut in three at two random places between units, with the middle at the end.

    A struct of ``n``, the number of units (runs of ASCII letters, and every other character by itself); ``form``;
    ``prefix_chars`` and ``middle_chars``, null for plain texts; and ``output``. Of 100 texts, ``plain_share`` stay
    as they are (form ``plain``); of 100 others, ``spm_share`` have the suffix first (``spm``), the rest the prefix
    (``psm``). Empty texts, and texts that hold a mark already, stay plain. All choices depend on ``seed`` and
    ``key`` alone, so rows that repeat both get equal cuts. A null text counts as empty, a null key as an empty one.
    """

    @F.arrow_udf(_RESULT)
    def moved(texts: pa.Array, first: pa.Array, second: pa.Array, third: pa.Array, fourth: pa.Array) -> pa.Array:
        buf, off = utf8(texts)
        draws = np.stack([x.to_numpy() for x in (first, second, third, fourth)], axis=1)
        parts = [
            rearrange(buf[off[i] : off[j]], off[i : j + 1] - off[i], draws[i:j], plain_share, spm_share) for i, j in runs(off)
        ]
        return pa.concat_arrays(parts) if parts else rearrange(buf, off, draws, plain_share, spm_share)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    return moved(text, *draws)


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``; a null output gives an empty text."""

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        buf, off = utf8(outputs)
        form = pc.index_in(forms, FORMS).fill_null(PLAIN).to_numpy()
        parts = [restore(buf[off[i] : off[j]], off[i : j + 1] - off[i], form[i:j]) for i, j in runs(off)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restored(output, form)
