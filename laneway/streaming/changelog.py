"""Streaming application of the people change log.

Each micro-batch of change rows is appended (idempotently, keyed by name and change_id) to a
stored log; the names it touches are then recomputed from the base snapshot plus *all* their
logged changes with the parallel replay of :mod:`laneway.operators.changelog`, and their rows
in the target table are replaced.  Log and snapshot have the target's layout, so a batch reads and
rewrites only the partitions of the names it touches.  Recomputing a touched name from its whole history makes
the result independent of how the log is cut into batches or in which order files arrive,
and makes a replayed batch harmless.  Rows with a NULL name or an unknown op go to a
quarantine folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from laneway.operators import changelog
from laneway.sources.keyed_table import KeyedTable
from laneway.streaming.runner import with_trigger

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("change_id", T.LongType(), nullable=False),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("op_n", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)


def start_change_log_stream(
    spark: SparkSession,
    changes: DataFrame,
    base: KeyedTable,
    target: KeyedTable,
    log_name: str,
    checkpoint: str,
    quarantine_dir: str,
    trigger: dict | None = None,
    then: Callable[[DataFrame], None] | None = None,
):
    """Apply a stream of change rows to ``target``, which starts as a copy of ``base``.

    ``then`` is called with the names that a batch touched once their rows are written, and again
    when the batch is replayed.
    """
    log = KeyedTable.create(spark, log_name, LOG_SCHEMA, ["name", "change_id"], target.layout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Copies go before the rows are kept, so valid and refused rows need no shuffle of their own.
        batch = batch.dropDuplicates(["change_id"]).persist()
        valid, refused = changelog.normalize(batch)
        if not refused.isEmpty():
            refused.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        valid = valid.select(*LOG_SCHEMA.fieldNames()).persist()
        if valid.isEmpty():
            valid.unpersist()
            batch.unpersist()
            return
        log.upsert(valid)
        # The replay reads each of these several times.
        touched = valid.select("name").distinct().persist()
        history = log.lookup_frame(touched, by=["name"]).persist()
        base_touched = base.lookup_frame(touched).persist()
        replayed = changelog.replay(base_touched, history)
        target.replace(touched, changelog.final_table(base_touched, replayed))
        if then:
            then(touched)
        for rows in (base_touched, history, touched, valid, batch):
            rows.unpersist()

    return with_trigger(
        changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger
    ).start()
