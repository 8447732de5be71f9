"""From raw documents to training tokens in five stages, each written as Parquet and read by the next.

Run it with ``run(spark, data_dir)``, where the folder holds ``documents`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.llm import credentials, decontaminate, language, near_duplicates, subwords
from laneway.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any letter, and fills in the language where it is unknown."""
    found = language.annotate(docs.select(COLUMNS), language.train(docs))
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies.

    Of several rows with that id one stays; rows without an id are left out.
    """
    classes = near_duplicates.duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(COLUMNS)


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaked = decontaminate.leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind."""
    return credentials.redact_documents(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, by the SentencePiece model in ``$TOKENIZER_DIR``."""
    return subwords.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark", drop_leaked_benchmark),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
