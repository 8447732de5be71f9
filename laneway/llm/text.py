"""Byte-level views of Arrow text columns, shared by the operators that scan whole texts.

Tasks receive Arrow batches from ``mapInArrow``.  A batch is cut into chunks of whole documents
of about ``limit`` bytes, so temporary arrays stay small however many rows a batch has; one
longer document makes a chunk of its own.  Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Chunk:
    """Whole documents ``first`` to ``first + rows`` of a batch; ``starts`` has rows + 1 byte offsets."""

    first: int
    rows: int
    data: np.ndarray
    starts: np.ndarray

    def text(self) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[:-1], self.starts[1:])]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string column as UTF-8 bytes, a bounded number of bytes at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, rows)
        yield Chunk(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unit(values: np.ndarray) -> np.ndarray:
    """Maps 64-bit hashes to the open interval (0, 1)."""
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / (1 << 53))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up), CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes; ``span_hashes`` reads any span's hash from them."""
    up, _ = _powers.upto(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal spans have equal hashes wherever they lie."""
    _, down = _powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


#: Token classes by byte: 0 separates, bytes of one other class side by side form a token.
SPACES = np.where(np.arange(256) <= 32, 0, 1).astype(np.uint8)
WORDS_AND_MARKS = np.array(
    [0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8
)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Tokens:
    """Tokens of a chunk: byte spans, class of each, and rows + 1 positions of the documents' first tokens."""

    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The document, counted from the chunk's first, that each token lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokens(chunk: Chunk, classes: np.ndarray = SPACES) -> Tokens:
    """Splits a chunk into maximal runs of one byte class; no token crosses two documents."""
    n = len(chunk.data)
    kinds = classes[chunk.data]
    edge = np.ones(n, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:])
    inner = chunk.starts[chunk.starts < n]
    edge[inner] = True
    at = np.flatnonzero(edge)
    until = np.append(at[1:], n)
    kept = kinds[at] != 0
    starts, ends = at[kept], until[kept]
    return Tokens(starts, ends, kinds[starts], np.searchsorted(starts, chunk.starts))
