"""Removes every byte covered by a long string that occurs more than once in a corpus.

A string repeats when two suffixes share its whole length as a prefix.  Sorting all suffixes would
take many times the corpus in storage, so suffixes are kept in runs and only sorted as far as needed:

* Every window of ``LENGTH`` bytes holds one cover position, chosen by its content alone, so equal
  windows have equal cover positions.  Neighbouring windows with the same one form a run.
* A run has a core, the bytes that all its windows share, and a hull, the bytes that they cover.
  Runs are bucketed by core.  A core that occurs once rules out the whole run; a hull that occurs
  twice settles all its windows.
* Runs that are still open are cut into shorter ones, down to single windows.  Of equal hulls only
  one goes on, with its number, so groups of copies never meet in one task.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches, spread_join
from laneway.llm.subwords import ranges
from laneway.llm.text import BYTE_CODES, Chunk, chunks, mix, prefix_sums, span_hashes
from laneway.session import new_run_dir

LENGTH = 400

#: Windows in a run after each cut.
WIDTHS = (16, 1)

_PLACE_BITS = np.uint64(28)
_RUNS = "core long, hull long, text_key long, cover int, low int, high int, weight long"


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def first_runs(chunk: Chunk, length: int) -> tuple[np.ndarray, ...]:
    """Core, hull, document, cover position, first and last window of all runs of a chunk.

    Positions count from the document's first byte.
    """
    size = length // 2
    sums = prefix_sums(BYTE_CODES[chunk.data])
    starts = np.arange(max(0, len(chunk.data) - size + 1))
    codes = span_hashes(sums, starts, starts + size)
    sizes = np.maximum(0, np.diff(chunk.starts) - length + 1)
    window = ranges(chunk.starts[:-1], sizes)
    if not len(window):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    keys = codes >> _PLACE_BITS << _PLACE_BITS | starts.astype(np.uint64)
    least = smallest_in_window(keys, length - size + 1)[window]
    cover = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(chunk.rows), sizes)
    first = np.flatnonzero(np.append(True, (cover[1:] != cover[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(first[1:], len(window)) - 1
    low, high, cover, owner = window[first], window[last], cover[first], owner[first]
    hull = mix(span_hashes(sums, low, high + length) + mix(cover - low))
    begin = chunk.starts[owner]
    return codes[cover].view(np.int64), hull.view(np.int64), owner, cover - begin, low - begin, high - begin


def cut_runs(sums: np.ndarray, cover: np.ndarray, low: np.ndarray, high: np.ndarray, width: int, length: int):
    """Cuts runs into pieces of ``width`` windows, placed alike around equal cover positions.

    Returns the run of each piece, its core, hull, and first and last window.
    """
    near, far = (cover - high) // width, (cover - low) // width
    run = np.repeat(np.arange(len(cover)), far - near + 1)
    top = cover[run] - width * ranges(near, far - near + 1)
    bottom = top - width + 1
    core = span_hashes(sums, top, bottom + length)
    low, high = np.maximum(low[run], bottom), np.minimum(high[run], top)
    hull = mix(span_hashes(sums, low, high + length) + mix((top - low) * width + top - high))
    return run, core.view(np.int64), hull.view(np.int64), low, high


def _first_pieces(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for chunk in chunks(batch.column(1)):
                core, hull, owner, *places = first_runs(chunk, length)
                columns = [core, hull, keys[chunk.first + owner], *(x.astype(np.int32) for x in places)]
                columns.append(np.ones(len(core), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in columns], ["core", "hull", "text_key", "cover", "low", "high", "weight"]
                )

    return map_batches(texts.select("text_key", "text"), cut, _RUNS)


def _finer_pieces(texts: DataFrame, runs: DataFrame, width: int, length: int) -> DataFrame:
    """Pieces of the given runs, cut from the texts they lie in."""
    listed = runs.groupBy("text_key").agg(F.collect_list(F.struct("cover", "low", "high", "weight")).alias("runs"))
    joined = texts.dropDuplicates(["text_key"]).join(listed, "text_key").select("text_key", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for chunk in chunks(batch.column(1)):
                lists = batch.column(2).slice(chunk.first, chunk.rows)
                owner = np.repeat(np.arange(chunk.rows), lists.value_lengths().to_numpy())
                cover, low, high, weight = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
                begin = chunk.starts[owner]
                sums = prefix_sums(BYTE_CODES[chunk.data])
                run, core, hull, low, high = cut_runs(sums, cover + begin, low + begin, high + begin, width, length)
                begin, owner = begin[run], owner[run]
                places = (x.astype(np.int32) for x in (cover[run], low - begin, high - begin))
                columns = [core, hull, keys[chunk.first + owner], *places, weight[run]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in columns], ["core", "hull", "text_key", "cover", "low", "high", "weight"]
                )

    return map_batches(joined, cut, _RUNS)


def _with_text(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts that ``rows`` name, and few others; the filter sent to all tasks has a fixed size."""
    part = F.pmod(F.xxhash64("text_key"), F.lit(1 << 18))
    return texts.join(F.broadcast(rows.select(part.alias("part")).distinct()), part == F.col("part"), "left_semi")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes occurring elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the
    remaining bytes.  Matches may overlap, lie in the same document, and cut characters; they never
    cross documents.  Of a repeated string no occurrence stays.  Null texts are empty; repeated rows
    count as occurrences of their own.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-spans")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("text_key"))
    pieces = kept(_first_pieces(texts, length), "pieces-0")
    found = None
    for step, width in enumerate((*WIDTHS, 0), 1):
        place = [F.first(c).alias(c) for c in ("text_key", "cover", "low", "high")]
        hulls = kept(pieces.groupBy("core", "hull").agg(F.sum("weight").alias("n"), *place), f"hulls-{step}")
        twice = hulls.where("n > 1").select("hull", "n")
        settled = spread_join(pieces.where("weight = 1").drop("core"), twice, "hull", by="text_key")
        settled = kept(settled.select("text_key", "low", "high"), f"settled-{step}")
        found = settled if found is None else found.unionByName(settled)
        if not width:
            break
        cores = hulls.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
        runs = hulls.join(cores, "core").select("text_key", "cover", "low", "high", F.least("n", F.lit(2)).alias("weight"))
        runs = kept(runs, f"runs-{step}")
        pieces = kept(_finer_pieces(_with_text(texts, runs), runs, width, length), f"pieces-{step}")

    spans = found.groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    touched = _with_text(texts, found).join(spans, "text_key", "left").select("doc_id", "text", "spans")
    others = texts.join(
        F.broadcast(found.select(F.pmod(F.xxhash64("text_key"), F.lit(1 << 18)).alias("part")).distinct()),
        F.pmod(F.xxhash64("text_key"), F.lit(1 << 18)) == F.col("part"),
        "left_anti",
    ).select("doc_id", "text", F.lit(None).cast("array<struct<low:int,high:int>>").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                lists = batch.column(2).slice(chunk.first, chunk.rows)
                owner = np.repeat(np.arange(chunk.rows), lists.value_lengths().fill_null(0).to_numpy())
                low, high = (x.to_numpy().astype(np.int64) + chunk.starts[owner] for x in lists.flatten().flatten())
                depth = np.zeros(len(chunk.data) + 1, np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, high + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                edge = gone.copy()
                edge[1:] &= ~gone[:-1]
                inner = chunk.starts[:-1][chunk.starts[:-1] < len(gone)]
                edge[inner] = gone[inner]
                rows = []
                for a, b in zip(chunk.starts, chunk.starts[1:]):
                    rest = chunk.data[a:b][~gone[a:b]].tobytes()
                    rows.append((b - a, b - a - len(rest), edge[a:b].sum(), hashlib.sha256(rest).hexdigest(), rest))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return map_batches(touched.unionByName(others), remove, schema)
