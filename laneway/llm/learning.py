"""Small shared parts of the trained classifiers: folds, bounded samples of examples, calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches
from laneway.llm.text import Chunk, chunks


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0 to folds - 1, by the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows (doc_id, text, label) of each label, or all where there are fewer.

    A row is chosen by a hash of its id and text, so the choice is the same in every run, copies of
    one text are thinned like other rows, and nothing is shuffled.
    """
    counts = rows.groupBy("label").count().collect()  # one row per label
    share = F.lit(0.0)
    for label, count in counts:
        share = F.when(F.col("label") == label, min(1.0, per_label / count)).otherwise(share)
    place = (F.pmod(F.xxhash64("doc_id", "text", F.lit(7)), F.lit(1 << 30)) / (1 << 30)).cast("double")
    return rows.where(place < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Text and label of about ``size`` rows of ``labels`` (doc_id, label), or of all where there are fewer.

    Rows are chosen by a hash of the id, the same in every run.  Rows without a label are left out.
    """
    labels = labels.where("doc_id is not null and label is not null")
    share = min(1.0, size / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.broadcast(labels.where(place < share).dropDuplicates(["doc_id"]))  # about ``size`` rows
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def gather_examples(sample: DataFrame, features: Callable[[Chunk], list[np.ndarray]]) -> list[tuple[bytes, object]]:
    """Features, as bytes, and label of the rows (text, label) of a bounded sample, in a fixed order."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = pa.array([x.tobytes() for x in features(chunk)], pa.binary())
                labels = batch.column(1).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays([found, labels], ["features", "label"])

    kind = sample.schema["label"].dataType.simpleString()
    rows = map_batches(sample.select("text", "label"), extract, f"features binary, label {kind}").collect()
    return sorted((bytes(x), label) for x, label in rows)


def score_documents(docs: DataFrame, score: Callable[[Chunk], np.ndarray]) -> DataFrame:
    """Applies a chunk scorer to every document: columns doc_id, score and predicted (1 from 0.5 on)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(score(chunk) for chunk in chunks(batch.column(1)))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return map_batches(docs.select("doc_id", "text"), apply, "doc_id long, score double, predicted int")


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels most likely."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
