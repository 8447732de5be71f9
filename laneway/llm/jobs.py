"""Batch jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame.

The classifiers learn only from the folds that a job does not name as held out, so the held-out
rows measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.llm import (
    credentials,
    decontaminate,
    language,
    lexical,
    near_duplicates,
    nearest,
    quality,
    sharding,
    subwords,
    toxicity,
    warc,
)
from laneway.llm import repeated_spans as repeats
from laneway.llm.learning import fold
from laneway.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def subword_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encodes and decodes every document; the model defaults to the one in ``$TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.token_digests(_table(spark, data_dir, "documents"), model_file)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, reworded ones included."""
    return decontaminate.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; remainder 1 of three folds is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; remainder 0 of five folds is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with linked parts of credentials."""
    return credentials.find_secrets(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; remainder 1 of three folds is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to a WARC archive and reads its records back."""
    folder = new_run_dir(spark, "pages-warc")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).drop("url", "payload")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur elsewhere too."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Writes all documents to shards of equal row counts, near each other by language, source and length."""
    docs = _table(spark, data_dir, "documents")
    placed = sharding.write_shards(docs, new_run_dir(spark, "shards"), shards, ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
