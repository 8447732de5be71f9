"""Secrets in texts: assignments, access identifiers and hex strings, and credentials made of several parts.

The base patterns are reported wherever they match.  Bare secrets and service endpoints are too
common to report alone.  Each access identifier, secret or endpoint opens a scope of nearby text;
a sorted-interval join finds which parts share a scope, and a weak part is reported only when the
parts it needs lie there.  A whole text is one row, so the join needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laneway.llm.cluster import map_batches
from laneway.llm.text import LOWER, chunks, tokens

KINDS = ("assign", "access", "hex", "secret", "endpoint")

#: Characters between parts of one credential, at most.
SCOPE = 400

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::\d+)?|[a-z0-9-]+(?:\.[a-z0-9-]+)*\.amazonaws\.com")
_KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")

_HEX_BYTES = np.isin(np.arange(256), list(b"0123456789abcdef")).astype(np.uint8)
_BARE_BYTES = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/" for b in range(256)]).astype(np.uint8)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

SPANS_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def base_spans(text: str) -> list[Span]:
    """Matches of the three base patterns that are long enough, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if len(m[0]) >= 16]
    return sorted(found)


def near(span: Span, starts: list[int], longest: int, ends: list[int]) -> bool:
    """Whether a part with one of the sorted ``starts`` lies within the scope of a span."""
    at = bisect_left(starts, span[0] - SCOPE - longest)
    while at < len(starts) and starts[at] <= span[2] + SCOPE:
        if ends[at] >= span[0] - SCOPE:
            return True
        at += 1
    return False


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Bare secrets beside an access identifier or endpoint, and endpoints beside an identifier and a secret."""
    endpoints = [(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)]
    bare = [(m.start(), 3, m.end()) for m in _BARE.finditer(text) if _mixed(m[0])]
    covered = {(s, e) for s, _, e in base}
    bare = [x for x in bare if (x[0], x[2]) not in covered]

    def index(spans: list[Span]) -> tuple[list[int], int, list[int]]:
        return [s for s, _, _ in spans], max((e - s for s, _, e in spans), default=0), [e for _, _, e in spans]

    access = index([x for x in base if x[1] == 1])
    secrets = index(sorted([x for x in base if x[1] == 0] + bare))
    services = index(endpoints)
    weak = [x for x in bare if near(x, *access) or near(x, *services)]
    return weak + [x for x in endpoints if near(x, *access) and near(x, *secrets)]


def _mixed(value: str) -> bool:
    """Random keys hold digits and letters of both cases; paths and words seldom do."""
    return any(c.isdigit() for c in value) and value != value.lower() and value != value.upper()


def find_spans(text: str) -> list[Span]:
    base = base_spans(text)
    return sorted(base + linked_spans(text, base))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def suspects(chunk) -> np.ndarray:
    """Documents that can hold a span at all; only these are decoded and matched."""
    found = np.zeros(chunk.rows, bool)
    for classes, least in ((_HEX_BYTES, 16), (_BARE_BYTES, 40)):
        runs = tokens(chunk, classes)
        long = runs.starts[runs.ends - runs.starts >= least]
        found[np.searchsorted(chunk.starts, long, "right") - 1] = True
    lower = LOWER[chunk.data].tobytes()
    for k, (a, b) in enumerate(zip(chunk.starts.tolist(), chunk.starts[1:].tolist())):
        if not found[k]:
            found[k] = lower.find(b"akia", a, b) >= 0 or any(lower.find(word, a, b) >= 0 for word in _KEYWORDS)
    return found


def texts_with_spans(batch_text: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    """Every text's spans, in order; the text itself only where it has any."""
    for chunk in chunks(batch_text):
        for k, suspect in enumerate(suspects(chunk)):
            if suspect:
                text = chunk.data[chunk.starts[k] : chunk.starts[k + 1]].tobytes().decode("utf-8", "replace")
                if spans := find_spans(text):
                    yield text, spans
                    continue
            yield None, []


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every document; offsets count characters, ends are exclusive.

    One row per input row.  Null and empty texts have no spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, spans in texts_with_spans(batch.column(1)):
                base = [x for x in spans if x[1] < 3]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds))], ["doc_id", *names]
            )

    return map_batches(docs.select("doc_id", "text"), find, SPANS_SCHEMA)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every found part replaced by its kind in angle brackets; overlapping parts become one."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with the secrets taken out of ``text``; texts without secrets stay as they are."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place)
            changed = {k: redact(*x) for k, x in enumerate(texts_with_spans(old)) if x[0] is not None}
            if changed:
                texts = old.to_pylist()
                for k, text in changed.items():
                    texts[k] = text
                batch = batch.set_column(place, "text", pa.array(texts, old.type))
            yield batch

    return map_batches(docs, clean, docs.schema.simpleString().removeprefix("struct<").removesuffix(">"))
