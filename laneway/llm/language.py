"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters are hashed to a fixed number of features.  Document
frequencies come from every training document.  The weights are fitted by follow-the-regularised-leader
with elastic-net penalties on a bounded sample of each language, and a temperature fitted on
rows kept out of the fit makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.llm.cluster import map_batches
from laneway.llm.learning import best_temperature, bounded_sample, gather_examples, softmax
from laneway.llm.text import Chunk, chunks, mix

UNDETERMINED = "und"
FEATURES = 1 << 15

#: Training documents per language, about; they bound what reaches the driver.
SAMPLE_PER_LANGUAGE = 1500

_letters = np.array([not 0xD800 <= i < 0xE000 and chr(i).isalpha() for i in range(0x110000)])
_folded = np.where(_letters, np.arange(0x110000), 32)
_folded[:0x3000] = [ord(chr(i).lower()[0]) if _letters[i] else 32 for i in range(0x3000)]
_codes = (mix(_folded) >> np.uint64(32)).astype(np.uint32)


def ngrams(chunk: Chunk) -> Iterator[tuple[np.ndarray, bool]]:
    """For each document, the hashed features of its n-grams and whether it has a letter.

    Letters are lower-cased, digits are alike, and runs of other characters count as one space.
    """
    first_bytes = (chunk.data & 0xC0) != 0x80
    cuts = np.append(0, np.cumsum(first_bytes))[chunk.starts]
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    is_letter = _letters[points]
    letters = np.append(0, np.cumsum(is_letter))[cuts]
    kept = is_letter.copy()
    kept[:1] = True
    kept[1:] |= is_letter[:-1]
    cuts = np.append(0, np.cumsum(kept))[cuts]
    grams = [_codes[points[kept]]]
    for _ in range(2):
        grams.append(grams[-1][:-1] * np.uint32(0x9E3779B1) + grams[0][len(grams) :])
    grams = [(g * np.uint32(0x85EBCA6B)) >> np.uint32(33 - FEATURES.bit_length()) for g in grams]
    for k in range(chunk.rows):
        a, b = cuts[k], cuts[k + 1]
        yield np.concatenate([g[a : max(a, b - n)] for n, g in enumerate(grams)]), letters[k + 1] > letters[k]


def counted(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a document and how often each occurs."""
    counts = np.bincount(features, minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def packed(features: np.ndarray) -> np.ndarray:
    """Distinct features and their counts, up to 65,535, in two bytes each."""
    at, counts = counted(features)
    return np.stack([at, np.minimum(counts, 0xFFFF)]).astype(np.uint16)


@dataclass
class LanguageModel:
    """Weights by feature and language, all zero where the penalties removed a feature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def values(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of a document's distinct features, scaled to length one."""
        values = np.log1p(counts) * self.idf[at]
        return values / (np.sqrt(values @ values) or 1.0)

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        at, counts = counted(features)
        logits = self.values(at, counts) @ self.weights[at] + self.bias
        chances = softmax(logits[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                for features, _ in ngrams(chunk):
                    seen = np.zeros(FEATURES, bool)
                    seen[features] = True
                    found += seen
                total += chunk.rows
        at = np.append(np.flatnonzero(found), FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(found, total)[at])], ["feature", "docs"])

    rows = map_batches(docs.select("text"), count, "feature long, docs long").groupBy("feature").agg(F.sum("docs"))
    out = np.zeros(FEATURES + 1)
    for feature, n in rows.collect():  # one row per feature at most
        out[feature] = n
    return out[:-1], int(out[-1])


def fit(
    examples: list[tuple[bytes, str]],
    frequencies: np.ndarray,
    total: int,
    epochs: int = 3,
    alpha: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.001,
) -> LanguageModel:
    """Fits the weights on pairs of packed features and language; every fifth only serves the temperature."""
    languages = sorted({lang for _, lang in examples})
    size = len(languages)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, size)), np.zeros(size))
    order = np.random.default_rng(7).permutation(len(examples))
    held, used = order[::5], np.delete(order, np.s_[::5])
    wanted = np.eye(size)[[languages.index(lang) for _, lang in examples]]
    documents = [np.frombuffer(features, np.uint16).reshape(2, -1) for features, _ in examples]
    vectors = [(at, model.values(at, counts).astype(np.float32)) for at, counts in documents]
    z, n = np.zeros((FEATURES, size)), np.zeros((FEATURES, size))
    for _ in range(epochs):
        for k in used:
            at, values = vectors[k]
            w = _leader(z[at], n[at], alpha, l1, l2)
            miss = softmax((values @ w + model.bias)[None])[0] - wanted[k]
            gradient = values[:, None] * miss
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
            model.bias -= 0.01 * miss
    model.weights = _leader(z, n, alpha, l1, l2)
    if len(held):
        logits = np.array([vectors[k][1] @ model.weights[vectors[k][0]] + model.bias for k in held])
        model.temperature = best_temperature(logits, wanted[held].argmax(axis=1))
    return model


def _leader(z: np.ndarray, n: np.ndarray, alpha: float, l1: float, l2: float) -> np.ndarray:
    """The weights that the sums so far and both penalties lead to."""
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))


def train(docs: DataFrame, label: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from the documents that have a text and a language."""
    labelled = docs.select("doc_id", "text", F.col(label).alias("label")).where("text is not null and label is not null")
    frequencies, total = document_frequencies(labelled)
    sample = bounded_sample(labelled, per_language)
    examples = gather_examples(sample, lambda chunk: [packed(f) for f, _ in ngrams(chunk)])
    return fit(examples, frequencies, total)


def annotate(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with the most likely language, lang_pred, and its probability, score.

    Columns of these two names are replaced, whatever their case.
    One row per input row.  A text that is null, empty or without letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [
                model.predict(features) if lettered and model.languages else (UNDETERMINED, 0.0)
                for chunk in chunks(batch.column(place))
                for features, lettered in ngrams(chunk)
            ]
            languages, scores = zip(*found) if found else ((), ())
            added = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_batches(docs, label, T.StructType([*docs.schema.fields, *added]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and probability of every document: columns doc_id, lang_pred and score."""
    return annotate(docs.select("doc_id", "text"), model).drop("text")
