"""Benchmark items that occur in documents, word for word or with other numbers, names and units.

Texts become templates: numbers, names and units are replaced by typed placeholders.  Windows of
template words are joined by hash between documents and benchmark items.  An item counts as leaked
when enough of its windows occur in a document and its slots are filled consistently: within one
occurrence, a value of the item always stands for one value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches, spread_join
from laneway.llm.text import (
    BYTE_CODES,
    LOWER,
    WORDS_AND_MARKS,
    Chunk,
    chunks,
    mix,
    prefix_sums,
    span_hashes,
    tokens,
)

#: Template words in a window, and how many of them at least are not placeholders.
WINDOW = 8
FIXED = 4

#: An item is leaked from this share of its windows on, or from this many windows in any case.
COVERAGE = 0.5
ENOUGH_WINDOWS = 16

UNITS = "mm cm m km inch inches ft feet mi miles mg g kg t lb oz ml l s sec min h hours days eur usd dollars percent"

#: Bytes of the filter that documents' windows pass before the join, whatever the benchmark's size.
FILTER_BYTES = 1 << 21

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in mix(np.arange(1, 4, dtype=np.uint64)))
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
# By the first two bytes of a word in UTF-8: whether it begins with a capital letter, of any alphabet up to U+07FF.
_CAPITAL = np.zeros(1 << 16, bool)
_CAPITAL[ord("A") << 8 : (ord("Z") + 1) << 8] = True
_CAPITAL[[int.from_bytes(chr(c).encode()) for c in range(0x80, 0x800) if chr(c).isupper()]] = True
_STOP = np.isin(np.arange(256), list(b".!?:\n\""))


def _hash_of(word: str) -> int:
    codes = BYTE_CODES[np.frombuffer(word.encode(), np.uint8)]
    return int(span_hashes(prefix_sums(codes), np.array([0]), np.array([len(codes)]))[0])


_UNITS = np.sort(np.array([_hash_of(u) for u in UNITS.split()], np.uint64))


def template_windows(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document, place, slot values and slot places of every window of a chunk.

    Slot values are the hashes of the words behind placeholders, 0 for fixed words.  Places count
    words from a start that depends on the text, so those of two texts with one id lie far apart.
    """
    found = tokens(chunk, WORDS_AND_MARKS)
    word = found.kinds == 1
    starts, ends, owners = found.starts[word], found.ends[word], found.owners()[word]
    n = len(starts)
    own = span_hashes(prefix_sums(BYTE_CODES[LOWER[chunk.data]]), starts, ends)
    digits = np.append(0, np.cumsum(_DIGIT[chunk.data]))
    number = digits[ends] > digits[starts]
    stops = np.append(0, np.cumsum(_STOP[chunk.data]))
    previous = np.append(0, ends[:-1])
    opens = np.ones(n, bool)
    opens[1:] = (stops[starts[1:]] > stops[previous[1:]]) | (owners[1:] != owners[:-1])
    second = chunk.data[np.minimum(starts + 1, len(chunk.data) - 1)]
    name = _CAPITAL[chunk.data[starts].astype(np.int64) << 8 | second] & ~opens & ~number
    at = np.minimum(np.searchsorted(_UNITS, own), len(_UNITS) - 1)
    unit = (_UNITS[at] == own) & np.append(False, number[:-1])[:n]
    code = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, own)))
    slot = number | unit | name
    values = np.where(slot, own, np.uint64(0)).astype(np.int64)
    first = np.arange(max(0, n - WINDOW + 1))
    sums = np.append(0, np.cumsum(~slot))
    whole = (owners[first] == owners[first + WINDOW - 1]) & (sums[first + WINDOW] - sums[first] >= FIXED)
    first = first[whole]
    hashes = span_hashes(prefix_sums(mix(code)), first, first + WINDOW)
    begin = np.searchsorted(owners, np.arange(chunk.rows + 1))
    start = (span_hashes(prefix_sums(own), begin[:-1], begin[1:]) >> np.uint64(34) << np.uint64(32)).astype(np.int64)
    return hashes, owners[first], first + (start - begin[:-1])[owners[first]], values, first


def _bits(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two places in the filter for each hash: the byte, and the bit within it."""
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64(8 * FILTER_BYTES - 1)
        yield (place >> np.uint64(3)).astype(np.int64), np.left_shift(1, (place & np.uint64(7)).astype(np.uint8))


def _windows(texts: DataFrame, key: str, passing: np.ndarray | None) -> DataFrame:
    """Distinct windows of every text: key, window, place and slots; with ``passing``, those it lets through."""
    shared = texts.sparkSession.sparkContext.broadcast(passing)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                hashes, owners, places, values, first = template_windows(chunk)
                if shared.value is not None:
                    hit = np.ones(len(hashes), bool)
                    for byte, bit in _bits(hashes):
                        hit &= (shared.value[byte] & bit) != 0
                    hashes, owners, places, first = hashes[hit], owners[hit], places[hit], first[hit]
                slots = values[first[:, None] + np.arange(WINDOW)].ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * WINDOW, pa.int32()), pa.array(slots))
                columns = [pa.array(ids[chunk.first + owners]), pa.array(hashes.view(np.int64)), pa.array(places), lists]
                yield pa.RecordBatch.from_arrays(columns, [key, "window", "place", "slots"])

    schema = f"{key} long, window long, place long, slots array<long>"
    return map_batches(texts.select(key, "text").where(f"{key} is not null and text is not null"), cut, schema)


def _filter(items: DataFrame) -> np.ndarray:
    """A bit set of all windows of the benchmark; its size is fixed."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(FILTER_BYTES, np.uint8)
        for batch in batches:
            for byte, bit in _bits(batch.column(0).to_numpy().view(np.uint64)):
                np.bitwise_or.at(out, byte, bit)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["bits"])

    whole = np.zeros(FILTER_BYTES, np.uint8)
    for row in map_batches(items.select("window"), mark, "bits binary").toLocalIterator():
        whole |= np.frombuffer(row.bits, np.uint8)
    return whole


def _struct_lists(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows, places and slots, one row of ``WINDOW`` each, of every list of matches."""
    offsets, inner = column.offsets.to_numpy(), column.values
    windows, places = (inner.field(name).to_numpy(zero_copy_only=False) for name in ("window", "place"))
    slots = inner.field("slots").flatten().to_numpy(zero_copy_only=False).reshape(-1, WINDOW)
    for a, b in zip(offsets, offsets[1:]):
        yield windows[a:b], places[a:b], slots[a:b]


def _fill(item_slots: np.ndarray, slots: np.ndarray, known: dict[int, int]) -> dict[int, int] | None:
    """``known`` with the document's value for each value of the item, or None if one value stands for two."""
    used = item_slots != 0
    pairs = np.unique(np.stack([item_slots[used], slots[used]]), axis=1).T.tolist()
    filled = dict(known)
    return filled if all(filled.setdefault(a, b) == b for a, b in pairs) else None


def best_occurrence(
    item: tuple[np.ndarray, np.ndarray, np.ndarray], found: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[float, bool] | None:
    """Coverage of an item by a document's matching windows, and whether it is reworded; None if it is not leaked.

    If all matches together contradict each other, each occurrence is judged alone: the matches
    that lie equally far from their places in the item, and then those shifted against them by
    added or missing words, as far as they agree.
    """
    order = np.lexsort((*item[2].T[::-1], item[0]))
    windows, places, slots = (x[order] for x in item)
    total = len(np.unique(windows))
    first, last = np.searchsorted(windows, found[0]), np.searchsorted(windows, found[0], "right")

    def judged(hits: int, filled: dict[int, int]) -> tuple[float, bool] | None:
        enough = hits >= COVERAGE * total or hits >= ENOUGH_WINDOWS
        return (hits / total, any(a != b for a, b in filled.items())) if enough else None

    filled = _fill(slots[first], found[2], {})
    if filled is not None:
        return judged(len(np.unique(found[0])), filled)
    times = last - first
    match = np.repeat(np.arange(len(times)), times)
    own = np.arange(len(match)) - np.repeat(np.cumsum(times) - times, times) + first[match]
    shift = found[1][match] - places[own]
    order = np.argsort(shift, kind="stable")
    pieces = []
    for part in np.split(order, np.flatnonzero(np.diff(shift[order])) + 1):
        filled = _fill(slots[own[part]], found[2][match[part]], {})
        if filled is not None:
            pieces.append((int(shift[part[0]]), set(windows[own[part]].tolist()), filled))
    results = [judged(len(hits), filled) for _, hits, filled in pieces]
    if not any(results):
        reach = len(windows) + WINDOW
        shifts = np.array([x[0] for x in pieces], np.int64)
        for at, hits, filled in pieces:
            near = range(*np.searchsorted(shifts, [at - reach, at + reach + 1]))
            for k in sorted(near, key=lambda k: abs(pieces[k][0] - at)):
                both = filled | pieces[k][2]
                if not pieces[k][1] <= hits and all(both[a] == b for a, b in filled.items()):
                    hits, filled = hits | pieces[k][1], both
            results.append(judged(len(hits), filled))
    return max((x for x in results if x), key=lambda x: (x[0], not x[1]), default=None)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [best_occurrence(*x) for x in zip(_struct_lists(batch.column(2)), _struct_lists(batch.column(3)))]
        at = [k for k, x in enumerate(results) if x]
        columns = [batch.column(k).take(pa.array(at, pa.int64())) for k in (0, 1)]
        columns += [pa.array([results[k][0] for k in at], pa.float64()), pa.array([results[k][1] for k in at], pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "reworded"])


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in lower case, and the document that each lies in."""
    found = tokens(chunk, WORDS_AND_MARKS)
    word = found.kinds == 1
    sums = prefix_sums(BYTE_CODES[LOWER[chunk.data]])
    return span_hashes(sums, found.starts[word], found.ends[word]), found.owners()[word]


def _phrases(benchmark: DataFrame) -> DataFrame:
    """Items without any window: item_id, the number of their words, and the hash of all of them."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                hashes, owners = word_hashes(chunk)
                bounds = np.searchsorted(owners, np.arange(chunk.rows + 1))
                at = np.setdiff1d(np.unique(owners), template_windows(chunk)[1])
                phrases = span_hashes(prefix_sums(hashes), bounds[at], bounds[at + 1]).view(np.int64)
                ids = batch.column(0).take(pa.array(chunk.first + at))
                columns = [ids, pa.array(np.diff(bounds)[at]), pa.array(phrases)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "window"])

    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    return map_batches(rows, whole, "item_id long, words long, window long")


def _phrases_in(docs: DataFrame, lengths: list[int], passing: np.ndarray) -> DataFrame:
    """Hashes of the runs of so many words in every document that ``passing`` lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(passing)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                own, owners = word_hashes(chunk)
                sums = prefix_sums(own)
                for length in lengths:
                    first = np.arange(max(0, len(own) - length + 1))
                    first = first[owners[first] == owners[first + length - 1]]
                    hashes = span_hashes(sums, first, first + length)
                    hit = np.ones(len(hashes), bool)
                    for byte, bit in _bits(hashes):
                        hit &= (shared.value[byte] & bit) != 0
                    ids = batch.column(0).take(pa.array(chunk.first + owners[first[hit]]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[hit].view(np.int64))], ["doc_id", "window"])

    rows = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return map_batches(rows, cut, "doc_id long, window long")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text), one row per document and item.

    ``coverage`` is the share of the item's windows found; ``reworded`` tells whether numbers,
    names or units differ.  Of several occurrences the fullest counts.  Items without a window, as
    those of under eight words or lists of figures, are found word for word only.  Texts that are
    null or without words match nothing; repeated rows with one id count as one text.
    """
    windows = _windows(benchmark, "item_id", None)
    keys = windows.select("item_id", "window").distinct()
    match = F.struct("window", "place", "slots")
    items = windows.groupBy("item_id").agg(F.collect_set(match).alias("item"))
    items = items.withColumn("windows", F.size(F.array_distinct("item.window")))
    found = _windows(docs, "doc_id", _filter(keys)).join(keys, "window")
    per_pair = found.groupBy("doc_id", "item_id").agg(F.collect_set(match).alias("found"))
    hits = F.size(F.array_distinct("found.window"))
    likely = spread_join(per_pair, items, "item_id", "doc_id").where(
        (hits >= COVERAGE * F.col("windows")) | (hits >= ENOUGH_WINDOWS)
    )
    schema = "doc_id long, item_id long, coverage double, reworded boolean"
    leaked = map_batches(likely.select("doc_id", "item_id", "item", "found"), _judge, schema)
    phrases = _phrases(benchmark)
    lengths = sorted(row.words for row in phrases.select("words").distinct().collect())  # one row per length
    if not lengths:
        return leaked
    exact = _phrases_in(docs, lengths, _filter(phrases)).join(phrases.distinct(), "window")
    exact = exact.select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(False).alias("reworded"))
    best = F.max(F.struct("coverage", (~F.col("reworded")).alias("exact"))).alias("best")
    merged = leaked.unionByName(exact).groupBy("doc_id", "item_id").agg(best)
    return merged.select("doc_id", "item_id", "best.coverage", (~F.col("best.exact")).alias("reworded"))
