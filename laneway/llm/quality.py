"""Quality scores from random-indexing word vectors and a small network.

Every token has a fixed sparse random index vector, known from its hash alone.  A token's word
vector is the sum of its neighbours' index vectors over the whole corpus, kept for a fixed number
of token buckets.  A document is the weighted mean of its word vectors; a two-layer network turns
it into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches
from laneway.llm.learning import best_temperature, gather_examples, labelled_sample, score_documents, softmax
from laneway.llm.text import BYTE_CODES, WORDS_AND_MARKS, Chunk, chunks, prefix_sums, span_hashes, tokens

BUCKETS = 1 << 14
SIZE = 32

#: Labelled documents that the network is fitted on, about.
SAMPLE_SIZE = 20_000

#: Tokens as frequent as this share of the corpus count half in a document's mean.
HALF_WEIGHT = 1e-3


def hashed_tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and every run of marks, and the positions of the documents' first tokens."""
    found = tokens(chunk, WORDS_AND_MARKS)
    return span_hashes(prefix_sums(BYTE_CODES[chunk.data]), found.starts, found.ends), found.bounds


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def index_entries(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero places of each token's index vector, with their signs."""
    return [
        (
            (hashes >> np.uint64(shift) & np.uint64(SIZE - 1)).astype(np.int64),
            1.0 - 2.0 * (hashes >> np.uint64(shift + 5) & np.uint64(1)).astype(np.float64),
        )
        for shift in (0, 8)
    ]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of all buckets, weighted for pooling, from all documents."""
    names = [f"d{k}" for k in range(SIZE)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(BUCKETS * SIZE), np.zeros(BUCKETS)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                hashes, bounds = hashed_tokens(chunk)
                at = bucket(hashes)
                counts += np.bincount(at, minlength=BUCKETS)
                beside = np.ones(max(0, len(at) - 1), bool)
                inner = bounds[(bounds > 0) & (bounds < len(at))]
                beside[inner - 1] = False
                left = np.flatnonzero(beside)
                for places, signs in index_entries(hashes):
                    for own, other in ((left, left + 1), (left + 1, left)):
                        sums += np.bincount(at[own] * SIZE + places[other], signs[other], minlength=len(sums))
        used = np.flatnonzero(counts)
        columns = [pa.array(x) for x in (used, counts[used], *sums.reshape(BUCKETS, SIZE)[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n", *names])

    schema = "bucket long, n double, " + ", ".join(f"{name} double" for name in names)
    parts = map_batches(docs.select("text"), gather, schema)
    rows = parts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("n", *names))).toPandas()  # BUCKETS rows at most
    vectors = np.zeros((BUCKETS, SIZE))
    n = rows["n"].to_numpy()
    found = rows[names].to_numpy()
    share = n / max(1.0, n.sum())
    weight = HALF_WEIGHT / (HALF_WEIGHT + share)
    vectors[rows["bucket"].to_numpy()] = found / (np.linalg.norm(found, axis=1, keepdims=True) + 1) * weight[:, None]
    return vectors.astype(np.float32)


def pooled(chunk: Chunk, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each document and its length; zeros for a document without tokens."""
    hashes, bounds = hashed_tokens(chunk)
    at = bucket(hashes)
    out = np.zeros((chunk.rows, SIZE + 1), np.float32)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            out[k, :SIZE] = vectors[at[a:b]].mean(axis=0)
    out[:, SIZE] = np.linalg.norm(out[:, :SIZE], axis=1)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((inputs - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, chunk: Chunk) -> np.ndarray:
        return softmax(self.logits(pooled(chunk, self.vectors)) / self.temperature)[:, 1].astype(np.float64)


def fit(inputs: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 48, epochs: int = 40) -> QualityModel:
    """Fits the network by Adam; every fifth row only serves the temperature."""
    random = np.random.default_rng(5)
    mean, scale = (inputs.mean(axis=0), inputs.std(axis=0) + 1e-6) if len(inputs) else (0.0, 1.0)
    layers = [
        random.normal(0, (2 / (SIZE + 1)) ** 0.5, (SIZE + 1, hidden)),
        np.zeros(hidden),
        random.normal(0, (1 / hidden) ** 0.5, (hidden, 2)),
        np.zeros(2),
    ]
    model = QualityModel(vectors, mean, scale, layers)
    order = random.permutation(len(inputs))
    held, used = order[::5], np.delete(order, np.s_[::5])
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 128)) if len(used) else []:
            step += 1
            x = (inputs[batch] - mean) / scale
            inner = x @ layers[0] + layers[1]
            raised = np.maximum(inner, 0)
            miss = (softmax(raised @ layers[2] + layers[3]) - np.eye(2)[labels[batch]]) / len(batch)
            back = miss @ layers[2].T * (inner > 0)
            gradients = (x.T @ back + 1e-4 * layers[0], back.sum(0), raised.T @ miss + 1e-4 * layers[2], miss.sum(0))
            for k, gradient in enumerate(gradients):
                first, second = moments[k]
                moments[k] = first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
                layers[k] -= 0.003 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if len(held):
        model.temperature = best_temperature(model.logits(inputs[held]), labels[held])
    return model


def train(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_SIZE) -> QualityModel:
    """Word vectors from all ``docs``, the network from ``labels`` (doc_id, label 0 or 1)."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = labelled_sample(docs, labels, size)
    examples = gather_examples(sample, lambda chunk: list(pooled(chunk, shared.value)))
    inputs = np.array([np.frombuffer(x, np.float32) for x, _ in examples]).reshape(-1, SIZE + 1)
    return fit(inputs, np.array([y for _, y in examples], np.int64), vectors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """How likely each document is of good quality: columns doc_id, score and predicted.

    One row per input row; null and empty texts get the score of a document without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_documents(docs, lambda chunk: shared.value.score(chunk))
