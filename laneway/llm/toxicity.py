"""Toxicity scores from a factorisation machine over hashed terms.

Each document is the set of its lower-cased words, hashed.  Terms whose share of toxic documents
differs clearly from the average take part, over all documents or among those with such a term; every one has a linear weight and a short vector, and
the products of the vectors give each pair of terms a weight of its own, so an insult can count
for more beside a mention of a group than either does alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from laneway.llm.learning import gather_examples, labelled_sample, score_documents
from laneway.llm.text import BYTE_CODES, LOWER, WORDS_AND_MARKS, Chunk, prefix_sums, span_hashes, tokens

#: Labelled documents that the model is fitted on, about.
SAMPLE_SIZE = 20_000

#: A term takes part from this many sampled documents and this many standard deviations on.
LEAST_DOCUMENTS = 8
LEAST_DEVIATION = 6.0


def terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a chunk, in lower case, and the document that each lies in."""
    found = tokens(chunk, WORDS_AND_MARKS)
    words = found.kinds == 1
    sums = prefix_sums(BYTE_CODES[LOWER[chunk.data]])
    return span_hashes(sums, found.starts[words], found.ends[words]), found.owners()[words]


def distinct_terms(chunk: Chunk) -> list[np.ndarray]:
    hashes, owners = terms(chunk)
    cuts = np.searchsorted(owners, np.arange(chunk.rows + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; row k of ``factors`` and ``weights`` belongs to term k."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """Scores before the logistic function; ``present`` has a row of 0 and 1 for each document."""
        crossed = ((present @ self.factors) ** 2 - present @ self.factors**2).sum(axis=1) / 2
        return self.bias + present @ self.weights + crossed

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of the model, and the numbers of those terms."""
        at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        hit = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        return hit, at[hit]

    def score(self, chunk: Chunk) -> np.ndarray:
        """The probability that each document is toxic; a document without known terms gets the base rate."""
        hashes, owners = terms(chunk)
        hit, at = self.known(hashes)
        present = np.zeros((chunk.rows, len(self.terms)))
        present[owners[hit], at] = 1
        return 1 / (1 + np.exp(-self.logits(present)))


def deviating_terms(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms whose number of toxic documents is far from what their frequency lets expect."""
    if not documents:
        return np.zeros(0, np.uint64)
    found, at = np.unique(np.concatenate(documents), return_inverse=True)
    labels = np.repeat(toxic, [len(x) for x in documents])
    total, bad = np.bincount(at, minlength=len(found)), np.bincount(at, labels, minlength=len(found))
    rate = toxic.mean()
    deviation = np.abs(bad - total * rate) / np.sqrt(total * rate * (1 - rate) + 1e-9)
    return found[(total >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION)]


def choose_terms(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms that deviate on their own, and those that do among the documents with such a term.

    The second kind says little alone but changes what a term of the first kind means.
    """
    alone = deviating_terms(documents, toxic)
    beside = np.array([bool(np.isin(document, alone).any()) for document in documents], bool)
    partners = deviating_terms([document for document, near in zip(documents, beside) if near], toxic[beside])
    return np.union1d(alone, partners)


def fit(
    documents: list[np.ndarray], toxic: np.ndarray, factors: int = 4, steps: int = 1500, penalty: float = 1e-3
) -> FactorizationMachine:
    """Fits the machine by Adam on random batches."""
    random = np.random.default_rng(3)
    chosen = choose_terms(documents, toxic)
    base = float(toxic.mean()) if len(toxic) else 0.5
    base = min(max(base, 1e-3), 1 - 1e-3)
    model = FactorizationMachine(
        chosen, np.log(base / (1 - base)), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), factors))
    )
    if not len(chosen):
        return model
    rows = [model.known(x)[1] for x in documents]
    moments: dict[str, list] = {name: [0.0, 0.0] for name in ("bias", "weights", "factors")}
    for step in range(1, steps + 1):
        batch = random.integers(0, len(rows), 256)
        present = np.zeros((len(batch), len(chosen)))
        for k, row in enumerate(batch):
            present[k, rows[row]] = 1
        miss = (1 / (1 + np.exp(-model.logits(present))) - toxic[batch]) / len(batch)
        pooled = present @ model.factors
        gradients = {
            "bias": miss.sum(),
            "weights": present.T @ miss + penalty * model.weights,
            "factors": present.T @ (miss[:, None] * pooled)
            - (present.T @ miss)[:, None] * model.factors
            + penalty * model.factors,
        }
        for name, gradient in gradients.items():
            first, second = moments[name]
            moments[name] = first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            setattr(model, name, getattr(model, name) - 0.02 * move)
    return model


def train(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_SIZE) -> FactorizationMachine:
    """Learns from ``labels`` (doc_id, label 0 or 1) and the texts of those documents."""
    examples = gather_examples(labelled_sample(docs, labels, size), distinct_terms)
    return fit([np.frombuffer(x, np.uint64) for x, _ in examples], np.array([y for _, y in examples], np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """How likely each document is toxic: columns doc_id, score and predicted.

    One row per input row; null and empty texts get the score of a text without any known term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_documents(docs, lambda chunk: shared.value.score(chunk))
