"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

Texts are cut into units that no merge can cross, and each unit seen for the first time is
encoded in bulk: all symbols of all new units lie in one flat array; a round finds the best-ranked
pair of every unit by a segmented minimum, merges all its occurrences from the left, and compacts
the array.  Units without a mergeable pair leave the array; the rounds end when it is empty.

Only the vocabulary is read from the model file; nothing is sampled and no begin or end ids are
added.  The model must be a byte-pair model without a normalisation table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laneway.llm.cluster import map_batches
from laneway.llm.text import chunks

SPACE = "▁"
NONE = np.iinfo(np.int32).max

#: Units that a worker remembers between batches.
KEPT_UNITS = 400_000

TOKENS_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@dataclass
class Vocabulary:
    """Pieces by id with their scores; ``byte_ids`` are the 256 fallback ids, ``unknown`` the id of last resort."""

    pieces: list[str]
    scores: list[float]
    mergeable: list[bool]
    byte_ids: list[int]
    unknown: int

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return cls(
            [" ⁇ " if model.is_unknown(i) else "" if model.is_control(i) else model.id_to_piece(i) for i in ids],
            [model.get_score(i) for i in ids],
            [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids],
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            model.unk_id(),
        )


@dataclass
class Codec:
    """Encodes and decodes with one vocabulary.  Built once per worker; see ``encode_units``."""

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        v = self.vocabulary
        ids = {p: i for i, (p, ok) in enumerate(zip(v.pieces, v.mergeable)) if ok}
        symbols = dict(ids)
        for piece in ids:  # characters that occur only inside longer pieces still take part in merges
            for char in piece:
                symbols.setdefault(char, len(v.pieces) + len(symbols) - len(ids))
        self.size = len(v.pieces) + len(symbols) - len(ids)
        ranks = {s: r for r, s in enumerate(sorted({v.scores[i] for i in ids.values()}, reverse=True))}
        self.rank = np.full(self.size + 1, NONE, np.int32)  # the last entry stands for "no such pair"
        for i in ids.values():
            self.rank[i] = ranks[v.scores[i]]
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        # A piece whose merge can enable one of no worse rank is merged one occurrence at a time.
        self.alone = np.zeros(self.size + 1, bool)
        for side in (self.keys // self.size, self.keys % self.size):
            self.alone[side[self.rank[self.merged] <= np.where(self.rank[side] == NONE, -1, self.rank[side])]] = True
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for char, i in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = i
        long = [p for p in ids if len(p) > 1]
        bodies = [p.lstrip(SPACE) for p in long]
        odd = "".join({c for body in bodies for c in body if re.match(r"[^\W\d_]", c) and not c.isalpha()})
        letter = rf"[^\W\d_{re.escape(odd)}]"
        other = rf"(?:[^\w{SPACE}]+|[\d_{re.escape(odd)}]+)"
        if any(SPACE in body for body in bodies):
            self.unit = re.compile(r".+", re.S)
        elif any(re.search(letter, body) and re.search(other, body) for body in bodies):
            self.unit = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:  # no piece has letters beside other characters
            self.unit = re.compile(f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+")
        surfaces = [p.replace(SPACE, " ").encode() for p in v.pieces]
        for b, i in enumerate(v.byte_ids):
            surfaces[i] = bytes([b])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_end = np.cumsum([len(x) for x in surfaces])
        self.surface_size = np.diff(self.surface_end, prepend=0)
        digits = [f"{i}," for i in range(len(v.pieces))]
        width = max(map(len, digits))
        self.digits = np.frombuffer("".join(x.ljust(width) for x in digits).encode(), np.uint8).reshape(-1, width)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def units(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently of each other, spaces escaped and a space put first."""
        return self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or ``size`` where there is none."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], self.size).astype(np.int32)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units, one after the other, and where each unit's ids end.  No unit is empty."""
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        symbol = self.symbol_of[chars]
        origin = np.arange(len(chars))
        unit = np.repeat(np.arange(len(units)), lengths)
        into = self._joined(symbol, unit)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            rank = self.rank[into]
            first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            size = np.diff(np.append(first, len(unit)))
            best = np.minimum.reduceat(rank, first)
            ended = np.repeat(best == NONE, size)
            if ended.any():
                done.append((origin[ended], symbol[ended]))
                live = ~ended
                symbol, origin, unit, into = symbol[live], origin[live], unit[live], into[live]
                continue
            chosen = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping occurrences, every other one from the left; of pieces merged alone, the first.
            run = np.append(True, (chosen[1:] != chosen[:-1] + 1) | (unit[chosen[1:]] != unit[chosen[:-1]]))
            start = chosen[np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))]
            leading = np.append(True, unit[chosen[1:]] != unit[chosen[:-1]])
            alone = np.zeros(len(units), bool)
            alone[unit[chosen[self.alone[into[chosen]]]]] = True
            chosen = chosen[np.where(alone[unit[chosen]], leading, (chosen - start) % 2 == 0)]
            symbol[chosen] = into[chosen]
            kept = np.ones(len(symbol), bool)
            kept[chosen + 1] = False
            chosen = np.cumsum(kept)[chosen] - 1
            symbol, origin, unit, into = symbol[kept], origin[kept], unit[kept], into[kept]
            changed = np.zeros(len(symbol), bool)
            changed[chosen] = changed[np.maximum(chosen - 1, 0)] = True
            stale = np.flatnonzero(changed)
            after = np.minimum(stale + 1, len(symbol) - 1)
            fresh = self._lookup(symbol[stale], symbol[after])
            into[stale] = np.where((after > stale) & (unit[after] == unit[stale]), fresh, self.size)
        origin, symbol = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(origin)
        origin, symbol = origin[order], symbol[order]
        outside = (symbol < 0) | (symbol >= len(self.vocabulary.pieces))
        if outside.any():  # characters without a piece become one id for each of their bytes
            raw = [chr(c).encode("utf-8", "replace") for c in chars[origin[outside]].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[outside] = [len(r) for r in raw]
            symbol, origin, outside = (np.repeat(x, times) for x in (symbol, origin, outside))
            symbol[outside] = np.array(self.vocabulary.byte_ids, np.int32)[np.frombuffer(b"".join(raw), np.uint8)]
        return symbol, np.searchsorted(origin, np.cumsum(lengths))

    def _joined(self, symbol: np.ndarray, unit: np.ndarray) -> np.ndarray:
        into = np.full(len(symbol), self.size, np.int32)
        inside = np.flatnonzero(unit[1:] == unit[:-1])
        into[inside] = self._lookup(symbol[inside], symbol[inside + 1])
        return into

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and len(texts) + 1 bounds between the texts."""
        units, counts = [], [0]
        for text in texts:
            units += self.units(text)
            counts.append(len(units))
        if len(self.known) > KEPT_UNITS:
            self.forget()
        if new := list(set(units).difference(self.known)):
            ids, ends = self.encode_units(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids.append(ids)
            self.ends.append(ends + self.ends[-1][-1])
            if len(self.ids) > 64:
                self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        store, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        at = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        sizes = ends[at + 1] - ends[at]
        return store[ranges(ends[at], sizes)], np.append(0, np.cumsum(sizes))[counts]

    def decode_texts(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """Each text in UTF-8, without the space that encoding puts first.  Bytes that form no character are replaced."""
        sizes = self.surface_size[ids]
        data = self.surface[ranges(self.surface_end[ids] - sizes, sizes)].tobytes()
        cuts = np.append(0, np.cumsum(sizes))[bounds].tolist()
        for begin, end in zip(cuts, cuts[1:]):
            yield data[begin:end].removeprefix(b" ").decode("utf-8", "replace").encode()

    def encode(self, text: str) -> list[int]:
        """The ids of a text; none for an empty one."""
        return self.encode_texts([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return next(self.decode_texts(np.array(ids, np.int64), np.array([0, len(ids)]))).decode()

    def listed(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """Each text's ids as decimals joined by commas."""
        rows = self.digits[ids]
        written = rows != ord(" ")
        data = rows[written].tobytes()
        cuts = np.append(0, np.cumsum(written.sum(axis=1)))[bounds].tolist()
        for begin, end in zip(cuts, cuts[1:]):
            yield data[begin : max(begin, end - 1)]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


_codecs: dict[str, Codec] = {}


def _codec(key: str, vocabulary: Vocabulary) -> Codec:
    """The worker's codec, kept from task to task."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every document: columns doc_id and ids (array of int).  A null text has no ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file, vocabulary.value)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, bounds = codec.encode_texts(chunk.text())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                rows = batch.column(0).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays([rows, lists], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of tokens of every document with digests of its ids and of the text decoded from them.

    One row per input row, repeated rows included.  Null and empty texts have no tokens and the
    digest of an empty string.  Other columns of ``docs`` are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model_file))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file, vocabulary.value)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                encoded = codec.encode_texts(chunk.text())
                ids, decoded = (
                    pa.array([hashlib.sha256(x).hexdigest() for x in part], pa.string())
                    for part in (codec.listed(*encoded), codec.decode_texts(*encoded))
                )
                rows = batch.column(0).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(np.diff(encoded[1]), pa.int64()), ids, decoded],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return map_batches(docs.select("doc_id", "text"), digest, TOKENS_SCHEMA)
