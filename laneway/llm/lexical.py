"""Ranked lexical search: the best documents for each query, by integer scores in the manner of BM25.

Documents are indexed in segments.  A segment lists for each term the documents that hold it, in
compressed blocks that state the highest count and the shortest document in them, and so the most
that the block can add to a score.

A search runs Block-Max MaxScore in every segment.  Once ten documents are found, the terms whose
bounds together stay below the tenth score cannot lift a document into the result on their own, so
only the other, essential lists give candidates.  For these the block maxima of the remaining lists
are added up, and a candidate that stays below the tenth score is dropped before its blocks are
decompressed.  The best documents of all segments are then merged.  Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from laneway.llm.cluster import map_batches, share_package
from laneway.llm.text import BYTE_CODES, LOWER, WORDS_AND_MARKS, Chunk, chunks, prefix_sums, span_hashes, tokens
from laneway.session import new_run_dir, remove_own_path

#: Text of a segment, about; one longer document makes a segment of its own.
SEGMENT_BYTES = 1 << 24

BLOCK = 128

#: Queries that are searched together.
QUERIES = 256

#: Documents that a search looks at first; each further step takes twice as many.
FIRST_STEP = 256

INDEX = pa.schema([
    ("segment", pa.int64()), ("term", pa.int64()), ("found", pa.int64()), ("words", pa.int64()),
    ("firsts", pa.list_(pa.int32())), ("most", pa.list_(pa.int32())), ("shortest", pa.list_(pa.int32())),
    ("ends", pa.list_(pa.int32())), ("postings", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
])
INDEX_COLUMNS = """segment long, term long, found long, words long, firsts array<int>, most array<int>,
    shortest array<int>, ends array<int>, postings binary, doc_ids array<long>, lengths array<long>"""


def terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term, and its document: runs of ASCII letters, digits and all other characters, A-Z as a-z."""
    found = tokens(chunk, WORDS_AND_MARKS)
    words = found.kinds == 1
    sums = prefix_sums(BYTE_CODES[LOWER[chunk.data]])
    return span_hashes(sums, found.starts[words], found.ends[words]).view(np.int64), found.owners()[words]


def compress(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven-bit groups, lowest first, and where each one's bytes end."""
    sizes = 1 + sum((numbers >> 7 * k > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        has = sizes > k
        out[(ends - sizes)[has] + k] = numbers[has] >> 7 * k & 127 | np.where(sizes[has] > k + 1, 128, 0)
    return out, ends


def decompress(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    starts = np.append(0, last[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, last + 1 - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _cuts(changes: np.ndarray, size: int) -> np.ndarray:
    """Positions where runs start, and the end of the last one."""
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [size]])


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))


def index_segment(segment: int, doc_ids: np.ndarray, found: np.ndarray, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of one segment: its documents, and a list for each term; terms come in the order of their documents."""
    lengths = np.bincount(slots, minlength=len(doc_ids))
    nothing = [None] * 5
    head = [segment, None, np.count_nonzero(lengths), len(slots), *nothing, doc_ids, lengths]
    yield pa.RecordBatch.from_arrays([pa.array([value], kind.type) for value, kind in zip(head, INDEX)], schema=INDEX)
    if not len(found):
        return
    order = np.argsort(found, kind="stable")
    found, slots = found[order], slots[order]
    runs = _cuts((found[1:] != found[:-1]) | (slots[1:] != slots[:-1]), len(found))
    found, slots, counts = found[runs[:-1]], slots[runs[:-1]], np.diff(runs)
    cuts = _cuts(found[1:] != found[:-1], len(found))
    sizes = np.diff(cuts)
    blocks = np.append(0, np.cumsum(-(-sizes // BLOCK)))
    number = np.arange(blocks[-1])
    owner = np.repeat(np.arange(len(sizes)), np.diff(blocks))
    heads = cuts[owner] + (number - blocks[owner]) * BLOCK
    steps = np.diff(slots, prepend=0)
    steps[heads] = 0
    data, ends = compress(np.stack([steps, counts], axis=1).ravel())
    ends = np.append(0, ends[1::2])
    starts = ends[cuts]
    columns = [
        pa.array(np.full(len(sizes), segment)), pa.array(found[cuts[:-1]]), pa.array(sizes), pa.array(np.add.reduceat(counts, cuts[:-1])),
        _lists(slots[heads], blocks), _lists(np.maximum.reduceat(counts, heads), blocks),
        _lists(np.minimum.reduceat(lengths[slots], heads), blocks),
        _lists(ends[np.append(heads[1:], len(slots))] - starts[owner], blocks),
        pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]),
        pa.nulls(len(sizes), INDEX.field("doc_ids").type), pa.nulls(len(sizes), INDEX.field("lengths").type),
    ]
    yield pa.RecordBatch.from_arrays(columns, schema=INDEX)


def index_documents(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """An index of all terms of the documents (doc_id, text).

    A segment has one row for its documents, without a term, and one for each term.  ``found``
    counts documents with a term, ``words`` terms with repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        held, size, slot = [], 0, 0

        def indexed() -> Iterator[pa.RecordBatch]:
            return index_segment(segment, *(np.concatenate(part) for part in zip(*held)))

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                found, owners = terms(chunk)
                held.append((ids[chunk.first : chunk.first + chunk.rows], found, owners + slot))
                size, slot = size + len(chunk.data), slot + chunk.rows
                if size >= segment_bytes:
                    yield from indexed()
                    segment, held, size, slot = segment + 1, [], 0, 0
        if held:
            yield from indexed()

    return map_batches(docs.select("doc_id", "text"), run, INDEX_COLUMNS)


@dataclass
class Gains:
    """Scores by count and length; rises with the count and falls with the length."""

    documents: int
    words: int

    def of(self, weight: int, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = 10 + 90 * lengths * self.documents // self.words
        return weight * (1_000_000_000 * counts // (1000 * counts + 8 * size))


@dataclass
class Postings:
    """One term's documents in a segment, decompressed where needed and kept for the next query."""

    weight: int
    firsts: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    lengths: np.ndarray
    gains: Gains
    open: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def blocks_of(self, slots: np.ndarray) -> np.ndarray:
        """The block that may hold each document, or -1."""
        return np.searchsorted(self.firsts, slots, "right") - 1

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks, in order, and what the term adds to their scores."""
        closed = [block for block in blocks.tolist() if block not in self.open]
        if closed:
            starts = np.append(0, self.ends)
            numbers = decompress(np.concatenate([self.data[starts[b] : starts[b + 1]] for b in closed])).reshape(-1, 2)
            slots = np.cumsum(numbers[:, 0])
            slots += np.repeat(self.firsts[closed] - slots[::BLOCK], BLOCK)[: len(slots)]
            added = self.gains.of(self.weight, numbers[:, 1], self.lengths[slots])
            for k, block in enumerate(closed):
                part = slice(k * BLOCK, (k + 1) * BLOCK)
                self.open[block] = slots[part], added[part]
        slots, added = zip(*(self.open[block] for block in blocks.tolist()))
        return np.concatenate(slots), np.concatenate(added)


def best(lists: list[Postings], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest-scoring documents of a segment and their scores; equal scores by ascending doc_id."""
    lists = sorted(lists, key=lambda postings: postings.bounds.max())
    together = np.cumsum([postings.bounds.max() for postings in lists])
    top, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    needed, lo, step = 1, 0, FIRST_STEP
    while lo < len(doc_ids):
        hi = min(lo + step, len(doc_ids))
        split = int(np.searchsorted(together, needed, "left"))
        sums = np.zeros(hi - lo, np.int64)
        for postings in lists[split:]:
            first, last = postings.blocks_of(np.array([lo, hi - 1]))
            if last >= 0:
                slots, added = postings.read(np.arange(max(first, 0), last + 1))
                inside = (slots >= lo) & (slots < hi)
                sums[slots[inside] - lo] += added[inside]
        slots = np.flatnonzero(sums)
        sums, slots = sums[slots], slots + lo
        rest = lists[:split][::-1]
        blocks = np.array([postings.blocks_of(slots) for postings in rest]).reshape(len(rest), len(slots))
        limits = np.array([np.append(postings.bounds, 0)[at] for postings, at in zip(rest, blocks)]).reshape(blocks.shape)
        upper = sums + limits.sum(axis=0)
        for n, postings in enumerate(rest):
            alive = upper >= needed
            slots, sums, upper, blocks, limits = slots[alive], sums[alive], upper[alive], blocks[:, alive], limits[:, alive]
            read = np.unique(blocks[n][blocks[n] >= 0])
            upper -= limits[n]
            if len(read):
                listed, added = postings.read(read)
                at = np.minimum(np.searchsorted(listed, slots), len(listed) - 1)
                gain = np.where(listed[at] == slots, added[at], 0)
                sums, upper = sums + gain, upper + gain
        top, scores = np.append(top, slots), np.append(scores, sums)
        order = np.lexsort((doc_ids[top], -scores))[:k]
        top, scores = top[order], scores[order]
        if len(top) == k:
            needed = int(scores[-1])
        lo, step = hi, step * 2
    return doc_ids[top], scores


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query (item_id, text) in an index: item_id, rank, doc_id, score.

    Every row of ``queries`` is a query; rows with one item_id are one query with the terms of all.
    A null item_id is one like others.  Queries and documents without terms find nothing.
    """
    documents, words = index.where("term is null").agg(F.sum("found"), F.sum("words")).first()
    gains = Gains(documents or 0, words or 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found, owners = terms(chunk)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners + chunk.first)), pa.array(found)], ["item_id", "term"])

    asked = map_batches(queries.select("item_id", "text"), split, "item_id long, term long").distinct()
    parts = -(-max(1, asked.select("item_id").distinct().count()) // QUERIES)
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")
    wanted = asked.groupBy("term", part.alias("part")).agg(F.collect_list(F.struct("item_id")).alias("items"))
    lists = index.where("term is not null")
    held = lists.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("found").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * gains.documents + 2) / (2 * F.col("held") + 1))).cast("long")
    wanted = wanted.join(held.select("term", weight.alias("weight")), "term")
    heads = index.where("term is null").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rows = lists.join(wanted, "term").unionByName(heads, allowMissingColumns=True)

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        known, asked = {}, {}
        head = rows.column("term").to_pylist().index(None)
        doc_ids, lengths = (rows.column(name)[head].values.to_numpy() for name in ("doc_ids", "lengths"))
        for row in range(rows.num_rows):
            if row == head:
                continue
            firsts, most, shortest, ends = (
                rows.column(name)[row].values.to_numpy().astype(np.int64) for name in ("firsts", "most", "shortest", "ends")
            )
            weight = rows.column("weight")[row].as_py()
            data = np.frombuffer(rows.column("postings")[row].as_buffer(), np.uint8)
            postings = Postings(weight, firsts, gains.of(weight, most, shortest), ends, data, lengths, gains)
            for item in rows.column("items")[row].as_py():
                asked.setdefault(item["item_id"], []).append(postings)
        found = [(item, *best(lists, doc_ids, k)) for item, lists in asked.items()]
        items = [item for item, ids, _ in found for _ in ids]
        ids, scores = (np.concatenate([row[n] for row in found] or [np.zeros(0, np.int64)]) for n in (1, 2))
        return pa.table({"item_id": pa.array(items, pa.int64()), "doc_id": ids, "score": scores})

    share_package(index.sparkSession)
    found = rows.groupBy("segment", "part").applyInArrow(find, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Indexes the documents, searches the index for each query and removes it."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical")
    index_documents(docs, segment_bytes).write.parquet(f"{folder}/index")
    search(spark.read.parquet(f"{folder}/index"), queries, k).write.parquet(f"{folder}/found")
    remove_own_path(spark, f"{folder}/index")
    return spark.read.parquet(f"{folder}/found")
