"""Sampled subword segmentation: forward filtering and backward sampling over the piece lattice.

A text is cut into units, a word with the blanks before it, which no piece of the vocabulary crosses, so
the lattice of a text is that of its units laid end to end. The forward pass sums the weights of all
segmentations up to each character once per distinct unit; the backward pass then draws the pieces of
every occurrence from the last to the first. The draws are hashes of the row's key and the unit's place,
so the same row gets the same pieces in any job, on any partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.kernels import RUN_BYTES, RollingHash, mix, runs, utf8

#: The sign for a blank, and two code points that no text can hold: a cut, and that sign in a text.
_SPACE, _CUT, _SIGN = "▁", "\ud800", "\ud801"
_RUNS = re.compile("(?<=[^▁])(?=▁)")
#: Characters without a piece of their own become the pieces of their UTF-8 bytes.
_BYTES = 1 << 24
#: A task forgets the lattices it has built when they hold more characters than this.
NODES = 1 << 20
#: Units whose lattices are built at a time.
UNITS = 1 << 14


class Vocabulary:
    """The pieces of a SentencePiece model file with byte pieces, read once by the driver."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.text = [
            b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode()
            for i, p in enumerate(names)
        ]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(_SPACE in names[i].lstrip(_SPACE) or "\n" in names[i] for i in plain):
            raise ValueError(f"{model_file}: a piece reaches over the start of a word or a line")
        if not all(model.is_byte(model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)):
            raise ValueError(f"{model_file}: the model has no byte pieces")
        self.first_byte = model.piece_to_id("<0x00>")
        score = np.array([model.get_score(i) for i in plain])
        # Scores of merge models are minus the merge's rank; by Zipf's law a piece's frequency is about 1 / rank.
        self.weight = -np.log(2 - score) if score.min() < -100 else score
        self.pieces = [names[i] for i in plain]
        self.ids = np.array(plain)


class _Lattice:
    """Edges of the lattices of distinct units, ready for sampling.

    Node i is a character; its edges, one for each piece that ends there, begin at ``first[i]``. An edge has
    the share of the node's weight up to and with it, its piece, and its length, 0 if it starts the unit.
    """

    def __init__(self, vocabulary: SimpleNamespace, sharpness: float) -> None:
        self.rolling, self.first_byte = RollingHash(), vocabulary.first_byte
        points = np.frombuffer("".join(vocabulary.pieces).encode("utf-32-le"), np.uint32)
        size = np.array([len(p) for p in vocabulary.pieces])
        end = np.cumsum(size)
        self.rolling.load(points)
        code = self.rolling.of(end - size, end)
        order = np.argsort(code)
        self.codes = np.append(code[order], np.uint64(0))
        self.ids, self.weight = vocabulary.ids[order].astype(np.int32), vocabulary.weight[order] * sharpness
        self.lowest, self.longest = self.weight.min(), int(size.max())
        slot = self._slot(self.codes[:-1])
        self.place = np.full(1 << 21, -1, np.int32)  # where the codes of a slot begin
        self.place[slot[::-1]] = np.arange(len(slot), dtype=np.int32)[::-1]
        self.tries = int(np.bincount(slot).max())
        self.clear()

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(43)).astype(np.int64)

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.last, self.nodes, self.edges = np.zeros(0, np.int64), 0, 0
        self.first = np.zeros(1 << 16, np.int32)
        self.upto, self.piece, self.size = (np.zeros(1 << 18, t) for t in (np.float32, np.int32, np.uint8))

    def _store(self, name: str, at: int, values: np.ndarray) -> None:
        held = getattr(self, name)
        if at + len(values) > len(held):
            held = np.concatenate([held[:at], np.zeros(at + len(values), held.dtype)])
            setattr(self, name, held)
        held[at : at + len(values)] = values

    def _found(self, n: int, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the substrings of length ``n`` are pieces, and where those are listed."""
        code = self.rolling.of(end + 1 - n, end + 1)
        at = self.place[self._slot(code)]
        maybe = np.flatnonzero(at >= 0)
        code, at, hit = code[maybe], at[maybe], np.zeros(len(maybe), bool)
        for _ in range(self.tries):
            hit = self.codes[at] == code
            if hit.all():
                break
            at = np.where(hit, at, np.minimum(at + 1, len(self.ids)))
        return end[maybe[hit]], at[hit]

    def add(self, units: list[str]) -> None:
        """Forward filtering: weigh every edge among all that end at the same character."""
        self.index.update(zip(units, range(len(self.index), len(self.index) + len(units)), strict=True))
        length = np.array([len(u) for u in units])
        points = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(length) - length
        place = (np.arange(len(points)) - np.repeat(begin, length)).astype(np.min_scalar_type(int(length.max())))
        self.rolling.load(points)
        ends, sizes, ids, weights = [], [], [], []
        for n in range(min(self.longest, int(length.max())), 0, -1):
            end, at = self._found(n, np.flatnonzero(place >= n - 1))
            ends.append(end), sizes.append(np.full(len(end), n)), ids.append(self.ids[at]), weights.append(self.weight[at])
        single = np.ones(len(points), bool)
        single[ends[-1]] = False
        rest = np.flatnonzero(single)
        width = 1 + (points[rest] > 0x7F) + (points[rest] > 0x7FF) + (points[rest] > 0xFFFF)
        ends.append(rest), sizes.append(np.ones(len(rest), np.int64)), weights.append(width * self.lowest)
        ids.append((_BYTES + points[rest]).astype(np.int32))
        end = np.concatenate(ends)
        order = np.argsort(end, kind="stable")
        end, n, piece, weight = end[order], *(np.concatenate(x)[order] for x in (sizes, ids, weights))
        n[n > place[end]] = 0

        first = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])  # every character ends some piece
        count = np.diff(np.append(first, len(end)))
        by_place = np.argsort(place, kind="stable")  # all first characters, then all second ones, and so on
        level = np.concatenate([[0], np.cumsum(np.bincount(place))])
        total, share = np.zeros(len(points)), np.empty(len(end))  # total: logarithms over all segmentations
        for a, b in zip(level[:-1], level[1:], strict=True):
            node = by_place[a:b]
            at = np.cumsum(count[node]) - count[node]
            edge = np.arange(at[-1] + count[node[-1]]) + np.repeat(first[node] - at, count[node])
            value = weight[edge] + np.where(n[edge] > 0, total[end[edge] - n[edge]], 0.0)
            most = np.maximum.reduceat(value, at)
            value = np.exp(value - np.repeat(most, count[node]))
            mass = np.add.reduceat(value, at)
            total[node] = most + np.log(mass)
            share[edge] = value / np.repeat(mass, count[node])
        run = np.cumsum(share)
        upto = run - np.repeat(run[first] - share[first], count)
        upto[first + count - 1] = 2.0
        self._store("first", self.nodes, first + self.edges)
        for name, values in (("upto", upto), ("piece", piece), ("size", n)):
            self._store(name, self.edges, values)
        self.last = np.concatenate([self.last, self.nodes + begin + length - 1])
        self.nodes += len(points)
        self.edges += len(end)

    def sample(self, unit: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: the piece ids of all units in order, and how many each unit has."""
        node, active, steps = self.last[unit], np.arange(len(unit)), []
        count = np.zeros(len(unit), np.int64)
        while len(active):
            draw = (mix(seed + np.uint64(len(steps) + 1)) >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            edge = self.first[node]
            further = np.flatnonzero(draw >= self.upto[edge])
            while len(further):
                edge[further] += 1
                further = further[draw[further] >= self.upto[edge[further]]]
            steps.append((active, self.piece[edge]))
            count[active] += 1
            size = self.size[edge]
            more = np.flatnonzero(size)
            active, seed, node = active[more], seed[more], node[more] - size[more]
        end = np.cumsum(count)
        pieces = np.empty(end[-1] if len(end) else 0, np.int32)
        for step, (who, piece) in enumerate(steps):
            pieces[end[who] - 1 - step] = piece
        return self._in_bytes(pieces, count)

    def _in_bytes(self, pieces: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = np.flatnonzero(pieces >= _BYTES)
        if not len(odd):
            return pieces, count
        point = pieces[odd] - _BYTES
        width = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
        each = np.ones(len(pieces), np.int64)
        each[odd] = width
        point[point == ord(_SIGN)] = ord(_SPACE)
        data = np.frombuffer("".join(map(chr, point.tolist())).encode(), np.uint8)
        wide = np.repeat(pieces, each)
        wide[wide >= _BYTES] = self.first_byte + data.astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(each)])
        ends = np.cumsum(count)
        return wide, sums[ends] - sums[ends - count]


def split_units(text: str) -> list[str]:
    """Words with the blanks before them, and line breaks; a blank stands before the whole text."""
    text = text.replace(_SPACE, _SIGN)
    if "  " in text or text[0] == " ":
        marked = _RUNS.sub(_CUT, _SPACE + text.replace(" ", _SPACE))
    else:
        marked = _SPACE + text.replace(" ", _CUT + _SPACE)
    return [u for u in marked.replace("\n", f"{_CUT}\n{_CUT}").split(_CUT) if u]


def _pieces(lattice: _Lattice, texts: list[str | None], keys: np.ndarray) -> pa.ListArray:
    units = [split_units(t) if t else [] for t in texts]
    size = np.array([len(u) for u in units], np.int64)
    flat = [u for own in units for u in own]
    new = set(flat) - lattice.index.keys()
    if lattice.nodes > NODES:
        lattice.clear()
        new = set(flat)
    ordered = list(new)
    for i in range(0, len(ordered), UNITS):
        lattice.add(ordered[i : i + UNITS])
    unit = np.fromiter(map(lattice.index.__getitem__, flat), np.int64, len(flat))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    seed = np.repeat(mix(keys.view(np.uint64)), size) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pieces, count = lattice.sample(unit, mix(seed))
    ends = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(size)])]
    return pa.ListArray.from_arrays(
        pa.array(ends.astype(np.int32)), pa.array(pieces.astype(np.int32)), mask=pa.array([t is None for t in texts])
    )


def _speller(spelled: list[bytes]):
    """A function that lays the texts of pieces end to end, without the blank that stands before each text."""
    size = np.array([len(t) for t in spelled])
    begin, data = np.cumsum(size) - size, np.frombuffer(b"".join(spelled), np.uint8)

    def text(column: pa.ListArray) -> pa.Array:
        ids, n = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(n)
        first, length = begin[ids], size[ids]
        lead = (ends - n)[n > 0]
        first[lead] += 1
        length[lead] -= 1
        at = np.concatenate([[0], np.cumsum(length)])
        letters = data[np.arange(at[-1]) + np.repeat(first - at[:-1], length)]
        offsets = at[np.concatenate([[0], ends])].astype(np.int32)
        found = pa.Array.from_buffers(pa.string(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        return pc.if_else(column.is_valid(), found, pa.scalar(None, pa.string()))

    return text


def encode(spark: SparkSession, text: Column, key: Column, model_file: str, sharpness: float = 1.0) -> Column:
    """Sampled pieces of ``text``: a struct of their ids, ``pieces``, and ``lossless``, whether they decode to it.

    A segmentation is drawn with a probability in proportion to the product of its pieces' weights to the
    power ``sharpness``; large values come close to the best segmentation. ``key`` names the row: equal
    keys and texts give equal pieces. A null text gives null pieces, an empty one no pieces. The model file is
    read here; the workers get its pieces, whose number bounds what is broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(vars(Vocabulary(model_file)))

    @F.arrow_udf("struct<pieces:array<int>,lossless:boolean>")
    def sampled(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = _Lattice(SimpleNamespace(**vocabulary.value), sharpness)
        spell = _speller(vocabulary.value["text"])
        for texts, keys in batches:
            _, off = utf8(texts)
            ids, same = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.bool_())]
            for i, j in runs(off, RUN_BYTES // 4):
                part = texts.slice(i, j - i)
                ids.append(_pieces(lattice, part.to_pylist(), keys.slice(i, j - i).to_numpy()))
                same.append(pc.equal(spell(ids[-1]), part).fill_null(True))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(same)], ["pieces", "lossless"])

    return sampled(text, F.xxhash64(key))


def decode(spark: SparkSession, pieces: Column, model_file: str) -> Column:
    """The text that ``pieces`` spell, exactly as it was encoded; null gives null."""
    spelled = spark.sparkContext.broadcast(Vocabulary(model_file).text)

    @F.arrow_udf("string")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spell = _speller(spelled.value)
        for column in batches:
            at = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
            parts = [spell(column.slice(i, j - i)) for i, j in runs(at, RUN_BYTES // 8)]
            yield pa.concat_arrays([pa.array([], pa.string()), *parts])

    return joined(pieces)


def with_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", into: str = "pieces", sharpness: float = 1.0
) -> DataFrame:
    """Add the sampled pieces of each text as column ``into``, which replaces one of that name.

    All rows and other columns stay as they are. Rows that repeat an id and text get equal pieces; a null
    id is a key like any other.
    """
    coded = encode(docs.sparkSession, F.col(text_col), F.col(id_col), model_file, sharpness)
    return docs.withColumn(into, coded["pieces"])
