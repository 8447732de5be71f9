"""The traffic topic: record schema and batch, file-stream and Kafka readers.

A topic record has the columns a Kafka consumer sees, with the payload already decoded to text.
Stored copies of the topic (Parquet landing folders) and a live Kafka subscription yield the same
six columns, so every downstream operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns that identify one record; rows equal in them are re-read copies of it.
RECORD_ID = ["topic", "topic_partition", "record_offset"]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("measurement_time", T.LongType()),
        T.StructField("number_of_vehicles", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of a stored table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the topic, read with the declared record schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_SCHEMA.fieldNames())


def stream_path(path: str) -> str:
    """The file source watches folders; a single stored file is watched through a glob."""
    if path.endswith(".parquet") and not path.endswith("]"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of records from a landing folder of Parquet files.

    The schema is declared, never inferred; new files appearing in the folder are new records.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path)).select(*TOPIC_SCHEMA.fieldNames())


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic from Kafka, shaped like the stored copies.

    ``starting_offsets`` is Kafka's own option: ``latest``, ``earliest`` or a JSON map of
    positions per partition; ``kafka.*`` security options pass through ``options``.
    Requires the spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
