"""Exact top-k search by inner product, pruned by segment statistics from coarse to fine.

Vectors are rounded down to integers, so scores are exact.  Each vector is summarised at several
resolutions by the mean and deviation of its segments.  These bound the distance between two
vectors from below, and with the lengths of both the inner product from above.  A pair is
compared in full only if every bound leaves it a place among the query's best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches

SCALE = 1024
SEGMENTS = (1, 4, 16)

#: Query components sent to the executors at once; more queries take more passes over the data.
BLOCK_VALUES = 1 << 24
ROWS = 4096
QUERY_ROWS = 512


def quantised(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length: the positions and the integer vectors of the usable rows of a batch.

    Rows that are null, empty or hold a null or non-finite component are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows, None] + np.arange(size)]
        usable = np.isfinite(vectors).all(axis=1)
        yield rows[usable], np.floor(SCALE * vectors[usable]).astype(np.int64)


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Segment means and deviations at each resolution, scaled so that their product bounds the inner product."""
    out = []
    for count in SEGMENTS:
        parts = np.array_split(vectors.astype(np.float64), min(count, vectors.shape[1]), axis=1)
        roots = np.sqrt([p.shape[1] for p in parts])
        means = np.stack([p.mean(axis=1) for p in parts], axis=1) * roots
        out.append(np.hstack([means, np.stack([p.std(axis=1) for p in parts], axis=1) * roots]))
    return out


class Best:
    """The k best candidates of every query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = summaries(vectors)
        self.found = np.zeros((3, 0), np.int64)  # query, score, candidate
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares candidates with all queries, a block of each at a time."""
        for a in range(0, len(ids), ROWS):
            block, own = vectors[a : a + ROWS], ids[a : a + ROWS]
            levels = summaries(block)
            added = [self.found]
            for b in range(0, len(self.ids), QUERY_ROWS):
                least = self.least[b : b + QUERY_ROWS]
                slack = 1e-9 * np.abs(least, where=np.isfinite(least), out=np.zeros(len(least))) + 1e-3
                q, c = np.nonzero(self.summaries[0][b : b + QUERY_ROWS] @ levels[0].T >= (least - slack)[:, None])
                for asked, given in zip(self.summaries[1:], levels[1:]):
                    bound = _dots(asked, q + b, given, c)
                    keep = bound * (1 + 1e-9) >= (least - slack)[q]
                    q, c = q[keep], c[keep]
                keep = self.ids[q + b] != own[c]
                q, c = q[keep], c[keep]
                added.append(np.stack([q + b, _dots(self.vectors, q + b, block, c), own[c]]))
            self._keep(np.concatenate(added, axis=1))

    def _keep(self, found: np.ndarray) -> None:
        query, score, candidate = found
        order = np.lexsort((candidate, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = found[:, order[place < self.k]]
        last = place == self.k - 1
        self.least[query[last]] = score[order[last]]


def _dots(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of row pairs, a bounded number at a time."""
    out = np.empty(len(i), left.dtype)
    for a in range(0, len(i), 1 << 16):
        part = slice(a, a + (1 << 16))
        out[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]])
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for every query row, itself excluded.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score.
    Only vectors of one length are compared.  Repeated rows of a query are asked once; repeated
    candidates each take a place.  Unusable vectors (see ``quantised``) take no part.
    """
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    queries = rows.where(is_query)
    total, width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-total * (width or 1) // BLOCK_VALUES))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    parts = [_search(rows, queries.where(share == block), k) for block in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's best candidates for one block of queries."""
    table = queries.toArrow().combine_chunks()  # one block: BLOCK_VALUES components, about
    asked: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in table.to_batches():
        for at, found in quantised(batch.column(1)):
            ids, first = np.unique(batch.column(0).to_numpy()[at], return_index=True)
            asked[found.shape[1]] = ids, found[first]
    shared = rows.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: Best(*block, k) for size, block in shared.value.items()}
        for batch in batches:
            for at, found in quantised(batch.column(1)):
                if found.shape[1] in best:
                    best[found.shape[1]].offer(batch.column(0).to_numpy()[at], found)
        for one in best.values():
            query, score, candidate = one.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.ids[query]), pa.array(candidate), pa.array(score)], ["query_id", "vec_id", "score"]
            )

    return map_batches(rows, search, "query_id long, vec_id long, score long")
